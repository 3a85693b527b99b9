"""Tests that a batch too large to broadcast produces the same tables as a small one, with few shuffles."""

from __future__ import annotations

import pytest

from flowgravity import runtime
from flowgravity.operators import history
from flowgravity.runtime import checkpoint
from flowgravity.sources import tables
from flowgravity.sources.tables import Table
from tests.support import get_plan_nodes, rows


def make_export_reports(spark, *reports: tuple[str, int, float]):
    """Build checkpointed export reports for one country, year and product from (partner, fetch epoch second, value)."""
    reports_df = spark.createDataFrame(
        list(reports), "geo_to string, second int, value double"
    )
    key_exprs = (
        "2001 AS year",
        "'27' AS product",
        "'export' AS direction",
        "'A' AS geo_from",
        "geo_to",
    )
    return checkpoint(
        reports_df.selectExpr(
            *key_exprs, "value", "timestamp_seconds(second) AS fetched_at"
        )
    )


def test_keys_over_row_limit_are_not_broadcast_regardless_of_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 5)
    filtered_df = runtime.filter_by_keys(
        checkpoint(spark.range(100)), checkpoint(spark.range(6)), ["id"]
    )
    assert "BroadcastExchange" not in get_plan_nodes(filtered_df)
    assert filtered_df.count() == 6
