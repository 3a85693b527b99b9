"""Download planning: build request manifests and track completed, pending and failing requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    spark_partition_id,
    try_element_at,
    when,
    window,
)

from flowgravity.functions.text import parse_integer
from flowgravity.functions.urls import RECORD_LIMIT
from flowgravity.operators.countries import match_country_names
from flowgravity.operators.reshape import (
    batch_keys,
    bucketed_cross_join,
    explode_values,
)
from flowgravity.runtime import checkpoint
from flowgravity.settings import REQUEST_KEY, REQUESTED_CHAPTERS, WORLD_AREA, YEARS
from flowgravity.sources.chunks import NON_MAIN_FEED_PATTERN, select_chunks
from flowgravity.sources.code_lists import AREAS, COMMODITIES
from flowgravity.sources.responses import EMPTY, FAILED, OK

# The API accepts at most this many years, or reporters, per request.
KEYS_PER_REQUEST = 5
# The area list's name for the world, and its marker for states that no longer exist.
WORLD_NAME, FORMER_STATE = "World", "Fmr "
FAILURES_PER_ALERT = 3


def resolve_areas(entries: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Resolve the areas to request. If several share a country code, keep only those with single-word names."""
    name = col("area_name")
    areas = entries.where(col("list_name") == AREAS).selectExpr(
        "entry_id AS area_id", "entry_text AS area_name"
    )
    matched = match_country_names(
        areas.where(~name.contains(FORMER_STATE)), "area_name", country_codes
    )
    matched = matched.withColumn(
        "geo", when(name == WORLD_NAME, WORLD_AREA).otherwise(col("geo"))
    ).dropna()
    with_counts = matched.withColumn(
        "variants", count("*").over(Window.partitionBy("geo"))
    )
    return with_counts.where((col("variants") == 1) | ~name.contains(" ")).select(
        "area_id", "area_name", "geo"
    )


def filter_reporters(areas: DataFrame) -> DataFrame:
    """Keep the areas that can be reporters by excluding the world aggregate."""
    return areas.where(col("geo") != WORLD_AREA)


def explode_year_batches(df: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Repeat each row for every ``request_years`` batch, a comma-separated list of up to five years."""
    starts = range(0, len(years), KEYS_PER_REQUEST)
    return explode_values(
        df,
        "request_years",
        (",".join(map(str, years[s : s + KEYS_PER_REQUEST])) for s in starts),
    )


def build_chapter_manifest(
    areas: DataFrame,
    entries: DataFrame,
    chapters: Sequence[str] = REQUESTED_CHAPTERS,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Build one request per area, year batch and requested chapter found in the commodity list."""
    chapter_entries = entries.where(
        (col("list_name") == COMMODITIES) & col("entry_id").isin(*chapters)
    )
    descriptions = chapter_entries.selectExpr(
        "entry_id AS request_code", "entry_text AS request_text"
    )
    # Safe to broadcast: the descriptions have at most one row per requested chapter.
    requests = explode_values(areas, "request_code", sorted(set(chapters))).join(
        broadcast(descriptions), "request_code"
    )
    return explode_year_batches(requests, years).select(
        *REQUEST_KEY, "area_name", "geo", "request_text"
    )


def build_code_manifest(
    request_codes: DataFrame, areas: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Build one request per area, year batch and commodity code, for any number of codes."""
    # Repartition first, because each code fans out to hundreds of rows.
    repartitioned = request_codes.repartition(
        areas.sparkSession.sparkContext.defaultParallelism, "request_code"
    )
    return bucketed_cross_join(
        explode_year_batches(repartitioned, years),
        areas.select("area_id", "geo"),
        "area_id",
    )


def get_completed_requests(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the bilateral requests covered by the archive or by a successfully decoded response, even an empty one."""
    archived = select_chunks(records, exclude=NON_MAIN_FEED_PATTERN).select(
        *REQUEST_KEY
    )
    return archived.union(
        responses.where(col("status") != FAILED).select(*REQUEST_KEY)
    ).distinct()


def get_pending_requests(
    manifest: DataFrame, completed: DataFrame, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the requests in the manifest that have not completed."""
    return manifest.join(completed, list(key), "left_anti").select(*manifest.columns)


def batch_reporters(areas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Batch each group's areas five per request, ordered lexicographically by ID."""
    return batch_keys(
        areas, {"area_ids": "area_id", "geos": "geo"}, "area_id", KEYS_PER_REQUEST, by
    )


def get_attempt_outcomes(responses: DataFrame) -> DataFrame:
    """Return one summary row per response, deduplicating repeated deliveries."""
    expected_count = parse_integer(
        try_element_at("validation", lit("count.value"))
    ).alias("n_announced")
    outcomes = responses.select(
        "response_id", *REQUEST_KEY, "fetched_at", "status", "n_records", expected_count
    )
    return outcomes.dropDuplicates(["response_id"])


def summarize_hourly_progress(outcomes: DataFrame) -> DataFrame:
    """Count responses by status and total their records per UTC hour, regardless of the session time zone."""
    counts = (
        count_if(col("status") == status).alias(f"n_{status}")
        for status in (OK, EMPTY, FAILED)
    )
    by_hour = outcomes.groupBy(
        window("fetched_at", "1 hour")["start"].alias("hour_start")
    )
    return by_hour.agg(*counts, F.sum("n_records").alias("n_records"))


def find_truncated_responses(
    outcomes: DataFrame, limit: int = RECORD_LIMIT
) -> DataFrame:
    """Find truncated responses and flag those superseded by a later complete response to the same request."""
    has_missing_records = coalesce(col("n_announced") > col("n_records"), lit(False))
    is_truncated = has_missing_records | (col("n_records") >= limit)
    successful = outcomes.where(col("status") != FAILED)
    last_complete = (
        successful.where(~is_truncated)
        .groupBy(*REQUEST_KEY)
        .agg(F.max("fetched_at").alias("last_whole"))
    )
    is_superseded = coalesce(col("last_whole") > col("fetched_at"), lit(False)).alias(
        "made_good"
    )
    joined = successful.where(is_truncated).join(last_complete, REQUEST_KEY, "left")
    return joined.select(
        "response_id", *REQUEST_KEY, "n_announced", "n_records", is_superseded
    )


def summarize_failure_streaks(
    outcomes: DataFrame, failures_per_alert: int = FAILURES_PER_ALERT
) -> DataFrame:
    """Summarize the attempts, longest failure streak and alert count of each request that has ever failed.

    A streak is identified by the number of preceding successes. A request stuck in a retry loop can heavily skew
    the log, so attempts are sorted only within balanced range partitions, then offset by earlier partitions' totals.
    """
    is_failed = col("status") == FAILED
    order_cols = ["fetched_at", "response_id"]
    partitioned = checkpoint(
        outcomes.repartitionByRange(*REQUEST_KEY, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    partial_streaks = (
        partitioned.withColumn(
            "piece",
            count_if(~is_failed).over(
                Window.partitionBy(*REQUEST_KEY, "range").orderBy(order_cols)
            ),
        )
        .groupBy(*REQUEST_KEY, "range", "piece")
        .agg(count("*").alias("attempts"), count_if(is_failed).alias("failures"))
    )
    success_counts = partial_streaks.groupBy(*REQUEST_KEY, "range").agg(
        F.max("piece").alias("successes")
    )
    offset = F.sum("successes").over(
        Window.partitionBy(*REQUEST_KEY).orderBy("range")
    ) - col("successes")
    streaks = (
        partial_streaks.join(
            success_counts.withColumn("before", offset), [*REQUEST_KEY, "range"]
        )
        .groupBy(*REQUEST_KEY, (col("before") + col("piece")).alias("run"))
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
    )
    return (
        streaks.groupBy(*REQUEST_KEY)
        .agg(
            F.sum("attempts").alias("n_attempts"),
            F.sum("failures").alias("n_failed"),
            F.max("failures").alias("longest_run"),
            F.sum(floor(col("failures") / failures_per_alert)).alias("n_alarms"),
            (max_by("failures", "run") > 0).alias("still_failing"),
        )
        .where(col("n_failed") > 0)
    )
