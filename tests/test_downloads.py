"""Tests for planning and resuming downloads."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from flowgravity.plans import downloads
from tests.small_world import FIRST_YEARS, make_json_body, response, build_small_world
from tests.support import append_source_file, rows, write_sources


@pytest.fixture
def nothing_landed(tmp_path) -> str:
    lookup_tables = {
        name: table
        for name, table in build_small_world().items()
        if name in ("code_lists", "country_codes")
    }
    return write_sources(
        tmp_path / "in",
        lookup_tables | {"trade_records": [], "api_responses": [], "world_chunks": []},
    )


def test_reporting_areas_prefer_canonical_name_over_variants(spark, awkward_dir):
    areas = downloads.reporting_areas(spark, awkward_dir).where(
        "geo IN ('ALB', 'BOR', 'world')"
    )
    assert rows(areas.select("area_name", "geo")) == [
        ("Alba", "ALB"),
        ("World", "world"),
    ]


def test_empty_response_completes_request_and_failed_response_leaves_it_pending(
    spark, nothing_landed, tmp_path
):
    def get_pending_requests() -> set[tuple]:
        pending_df = downloads.bilateral_download_resume(
            spark, nothing_landed, str(tmp_path / "out")
        )
        return {row[:3] for row in rows(pending_df)}

    all_requests = get_pending_requests()
    assert (
        len(all_requests) == downloads.request_manifest(spark, nothing_landed).count()
    )
    append_source_file(
        nothing_landed,
        "api_responses",
        [response(1, make_json_body()), response(2, "Try later.", code="39")],
    )
    assert all_requests - get_pending_requests() == {("4", "27", FIRST_YEARS)}


def test_completing_a_batch_does_not_renumber_remaining_batches(spark, nothing_landed):
    first_batch, *remaining_batches = rows(
        downloads.world_download_resume(spark, nothing_landed)
    )
    chunk = {
        "chunk_id": 1,
        "file_name": "all_data1",
        "geos": first_batch[1],
        "area_ids": first_batch[2],
        "request_code": "AG2",
    }
    append_source_file(nothing_landed, "world_chunks", [chunk])
    assert remaining_batches
    assert (
        rows(downloads.world_download_resume(spark, nothing_landed))
        == remaining_batches
    )
