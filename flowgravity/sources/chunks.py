"""Read and write chunk files, which store API requests with their nested response payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, when

from flowgravity.runtime import scratch_scope
from flowgravity.sources.changes import ResponseIndex
from flowgravity.sources.responses import FAILED, decode_responses, distinct_responses
from flowgravity.sources.schemas import CHUNK_RECORD_FIELDS
from flowgravity.sources.tables import Table

REQUESTS_PER_CHUNK = 470

# A chunk's feed is identified by its file name.
WORLD_FEED = "all_data"
TOTALS_FEED = "total"
NON_MAIN_FEED_PATTERN = "all|total"


def select_chunks(
    chunks_df: DataFrame, include: str | None = None, exclude: str | None = None
) -> DataFrame:
    """Filter to rows whose ``file_name`` matches the ``include`` regex and does not match ``exclude``."""
    if include is not None:
        chunks_df = chunks_df.where(col("file_name").rlike(include))
    if exclude is not None:
        chunks_df = chunks_df.where(~col("file_name").rlike(exclude))
    return chunks_df


def flatten_payload(
    chunks_df: DataFrame, fields: Sequence[str] = CHUNK_RECORD_FIELDS
) -> DataFrame:
    """Explode payloads to one row per record, numbered from 1, with request columns. Empty payloads yield no rows.

    Spark cannot prune multiple nested fields through a generator, so only ``fields`` are exploded.
    """
    records = arrays_zip(
        *(col(f"payload.records.{name}").alias(name) for name in fields)
    )
    exploded_df = chunks_df.select(
        "chunk_id", "geos", "request_code", posexplode(records).alias("index", "record")
    )
    return exploded_df.select(
        "chunk_id",
        (col("index") + 1).alias("record_no"),
        "geos",
        "request_code",
        "record.*",
    )


def append_response_chunks(
    responses_df: DataFrame,
    path: str,
    batch_tag: str,
    requests_per_file: int = REQUESTS_PER_CHUNK,
) -> Table:
    """Append responses not yet in the table at ``path``. No-op if ``batch_tag`` is already committed.

    Parsed responses go to the ``shelf=chunks`` partition and failed attempts, with their raw body, to
    ``shelf=retry``. Both are committed in one write, so an interrupted run cannot lose or duplicate a response.
    """
    table = Table(
        responses_df.sparkSession,
        path,
        partition_by=["shelf"],
        rows_per_file=requests_per_file,
    )
    if not table.has(batch_tag):
        is_failed = col("status") == FAILED
        routing_cols = {
            "shelf": when(is_failed, "retry").otherwise("chunks"),
            "body": when(is_failed, col("body")),
        }
        with scratch_scope():
            new_responses_df = ResponseIndex(table).unseen(
                distinct_responses(responses_df), responses_df
            )
            table.append(
                decode_responses(new_responses_df).withColumns(routing_cols), batch_tag
            )
    return table
