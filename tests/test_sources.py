"""Tests for reading each source format, parsing API responses and storing them as chunks."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowgravity.plans import downloads
from flowgravity.sources.chunks import append_response_chunks
from flowgravity.sources.inputs import read_source
from flowgravity.sources.schemas import SOURCE_SCHEMAS
from flowgravity.sources.tables import Table
from tests.small_world import make_json_body, response
from tests.support import append_source_file, rows

NESTED_CSV_CASE = ("world_chunks", "csv")


@pytest.mark.parametrize(
    ("name", "fmt"),
    [
        (n, f)
        for n in SOURCE_SCHEMAS
        for f in ("csv", "json")
        if (n, f) != NESTED_CSV_CASE
    ],
)
def test_exported_source_round_trips(spark, sample_dir, tmp_path, name, fmt):
    original = read_source(spark, sample_dir, name)
    lossless_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "ignoreNullFields": False,
    }
    writer = original.write.format(fmt).options(
        header=True, escape='"', **lossless_options
    )
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").save(
        str(tmp_path / f"{name}.{fmt}")
    )
    reloaded = read_source(spark, str(tmp_path), name)
    assert reloaded.dtypes == original.dtypes
    # CSV does not distinguish empty strings from nulls.
    expected = original.replace("", None) if fmt == "csv" else original
    assert sorted(map(repr, reloaded.collect())) == sorted(
        map(repr, expected.collect())
    )


def test_headers_are_normalised_and_invalid_values_become_null(spark, tmp_path):
    (tmp_path / "gpr_sheet.csv").write_text(
        "GPRC_USA,Month Start\n0.5,2001-02-01\nnone,2001-03-01\n"
    )
    sheet = read_source(spark, str(tmp_path), "gpr_sheet")
    assert sheet.dtypes == [("month_start", "date"), ("gprc_usa", "double")]
    assert [value for _, value in rows(sheet)] == [0.5, None]


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="cities"):
        read_source(spark, str(tmp_path), "cities")


def is_json_object(body: str) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


# JSON members that match or violate the schema (and may repeat), and fragments to append after an object.
JSON_MEMBERS = [
    '"a":1',
    '"validation":"x"',
    '"validation":{"count":[]}',
    '"dataset":{}',
    '"dataset":[{"yr":1,"yr":2},3]',
]
JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    " ",
    "1",
    "true",
    '"items"',
    '"closed":true',
    "{}",
    "\\",
    *JSON_MEMBERS,
]


def test_csv_records_keep_line_numbers_and_malformed_lines_are_quarantined(
    spark, awkward_dir, tmp_path
):
    records = downloads.csv_response_records(spark, awkward_dir, str(tmp_path)).where(
        "response_id = 30"
    )
    assert rows(records.select("record_no", "rt3iso", "cmd_desc", "trade_value")) == [
        (1, "ALB", 'Oils, "crude"', "800"),
        (5, "NA", None, " 5 "),
        (7, None, None, None),
        (8, "ALB", 'Pipes, "lead" 5in', "9"),
    ]
    quarantined = Table(spark, str(tmp_path / "malformed_csv_lines")).read()
    assert rows(quarantined.select("response_id", "record_no")) == [
        (30, 2),
        (30, 4),
        (30, 6),
    ]


def test_unreadable_code_list_pages_are_reported(spark, awkward_dir, tmp_path):
    downloads.code_list_entries(spark, awkward_dir, str(tmp_path))
    assert rows(
        Table(spark, str(tmp_path / "unreadable_pages")).read().select("page_id")
    ) == [(1,), (2,)]


def test_chunks_are_size_limited_append_only_and_deduplicated(spark, tmp_path):
    def ingest_batch(batch_name: str, responses: list[dict]) -> Table:
        append_source_file(tmp_path, "api_responses", responses)
        responses_df = read_source(spark, str(tmp_path), "api_responses")
        return append_response_chunks(
            responses_df, str(tmp_path / "stored"), batch_name, requests_per_file=3
        )

    def get_chunk_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("stored/*/shelf=chunks/*.parquet")
        }

    body = make_json_body((2001, "Export", "A", "B", 1), (2002, "Export", "A", "B", 2))
    ingest_batch(
        "first",
        [
            *(response(n, body) for n in range(30)),
            response(0, body),
            response(99, "oops"),
        ],
    )
    mtimes_before = get_chunk_mtimes()
    stored = ingest_batch("second", [response(n, body) for n in range(25, 40)]).read()

    assert mtimes_before.items() < get_chunk_mtimes().items()
    assert max(pq.read_metadata(file).num_rows for file in get_chunk_mtimes()) == 3
    assert rows(stored.selectExpr("response_id", "shelf", "size(records)", "body")) == [
        *((n, "chunks", 2, None) for n in range(40)),
        (99, "retry", 0, "oops"),
    ]
