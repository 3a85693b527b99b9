"""Test that larger archives are read as more input partitions rather than larger partitions."""

from __future__ import annotations

import pytest

from flowgravity import runtime
from flowgravity.sources.inputs import read_source
from flowgravity.sources.tables import Table
from tests.small_world import record
from tests.support import append_source_file


@pytest.fixture
def n_files(spark) -> int:
    return 3 * spark.sparkContext.defaultParallelism + 8


@pytest.fixture
def archive(tmp_path, monkeypatch, n_files) -> str:
    """Write an archive and lower the split size so that each file gets its own input partition."""
    for i in range(n_files):
        append_source_file(
            tmp_path / "in",
            "trade_records",
            [record(2001, "Export", "A", f"B{i % 5}", i, day=i)],
        )
    monkeypatch.setattr(
        runtime,
        "SPLIT_BYTES",
        min(file.stat().st_size for file in tmp_path.glob("in/*/*.parquet")),
    )
    return str(tmp_path / "in")


def test_small_splits_leave_session_state_unchanged(spark, archive, n_files, tmp_path):
    original_conf = spark.conf.getAll
    table = Table(spark, str(tmp_path / "stored"))
    table.replace(records := read_source(spark, archive, "trade_records"))
    for df in (records, table.read()):
        assert df.sparkSession is spark
        assert df.rdd.getNumPartitions() == df.count() == n_files
    assert spark.conf.getAll == original_conf
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]
