"""Tests for the size limits and shared scratch directory that jobs rely on to run safely on a cluster."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from flowgravity import runtime
from flowgravity.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    run_concurrently,
    new_scratch_dir,
)
from tests.support import rows


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Build a minimal SparkSession stub for resolving the scratch directory."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    scratch_dir = new_scratch_dir(
        make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}),
        "scratch",
    )
    assert scratch_dir.startswith("hdfs:///shared/flowgravity-scratch-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_stub_session("yarn", {}), "scratch")


def test_checkpoint_is_backed_by_files(spark):
    checkpointed_df = checkpoint(spark.range(3))
    assert checkpointed_df.inputFiles()
    assert rows(checkpointed_df) == [(0,), (1,), (2,)]


def test_scratch_scope_releases_only_its_own_checkpoints_across_threads(spark):
    def files_exist(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = checkpoint(spark.range(1))
    with runtime.scratch_scope() as scratch:
        scoped_dfs = run_concurrently(spark, *[lambda: checkpoint(outer_df)] * 2)
        scratch.remove(retained_df := checkpoint(outer_df))
    runtime.release(outer_df.select("id"))
    assert list(map(files_exist, [outer_df, *scoped_dfs, retained_df])) == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("n_rows", "files", "needs_a_job"), [(0, 1, False), (70, 3, False), (70, 20, True)]
)
def test_count_rows_avoids_spark_job_for_small_checkpoints(
    spark, n_rows, files, needs_a_job
):
    checkpointed_df = checkpoint(spark.range(0, n_rows, 1, files))
    with mock.patch.object(
        checkpointed_df, "count", wraps=checkpointed_df.count
    ) as count_spy:
        assert (runtime.count_rows(checkpointed_df), count_spy.called) == (
            n_rows,
            needs_a_job,
        )


def test_only_small_tables_get_broadcast_hint(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, max_rows=2) is df
    assert broadcast_if_small(df, max_rows=3) is not df


@pytest.mark.parametrize("pushed", [1, 500])
def test_filter_by_keys_returns_same_rows_with_in_list_or_range_pushdown(
    spark, monkeypatch, capsys, pushed
):
    monkeypatch.setattr(runtime, "MAX_PUSHED_VALUES", pushed)
    checkpointed_df = checkpoint(
        spark.range(100).selectExpr(
            "string(id div 10) AS product", "id", "-id AS value"
        )
    )
    filtered_df = runtime.filter_by_keys(
        checkpointed_df,
        spark.createDataFrame([("1", 12), ("7", 3)], ["product", "id"]),
        ["product"],
    )
    filtered_df.explain("formatted")
    assert (
        "In(product" if pushed > 1 else "LessThanOrEqual(product,7)"
    ) in capsys.readouterr().out
    assert rows(filtered_df) == [("1", 12, -12)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
