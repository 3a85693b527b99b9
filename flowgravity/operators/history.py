"""Report version history (SCD Type 2): each value of a report with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
)

from flowgravity.operators.ordering import (
    aggregated_in_order,
    lookup_order,
    network_load,
)
from flowgravity.operators.reports import latest_report
from flowgravity.operators.reshape import with_distributed_row_number
from flowgravity.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint,
    count_rows,
    filter_by_keys,
)
from flowgravity.settings import LOOKUP_ORDER, NETWORK_KEY, REPORT_KEY

SIGHTING_KEY = [*REPORT_KEY, "fetched_at"]
VERSION_KEY = [*REPORT_KEY, "version_no"]
# A report with more snapshots than this is a hot key and is sorted across multiple tasks.
SNAPSHOTS_PER_TASK = 1_000_000


def sightings(reports: DataFrame) -> DataFrame:
    """Deduplicate to one snapshot per report and fetch time, keeping the largest value."""
    grouped = reports.groupBy(*lookup_order(SIGHTING_KEY)).agg(
        latest_report().alias("winner")
    )
    return grouped.select(*SIGHTING_KEY, "winner.value")


def build_sorted_snapshots(reports: DataFrame) -> DataFrame:
    """Return the snapshots from ``sightings``, range-partitioned and sorted in lookup order."""
    return aggregated_in_order(reports, SIGHTING_KEY, sightings)


def _sort_by_lookup_order(versions: DataFrame) -> DataFrame:
    return versions.orderBy(*lookup_order(VERSION_KEY))


def _versions_by_window(snapshots: DataFrame) -> DataFrame:
    window = Window.partitionBy(*lookup_order(REPORT_KEY)).orderBy("fetched_at")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = snapshots.withColumns(
        {"place": row_number().over(window), "count": count("*").over(full_window)}
    )
    changes = numbered.withColumn("before", lag("value").over(window)).where(
        "NOT value <=> before"
    )
    next_change = lead(struct("fetched_at", "place")).over(window)
    return changes.withColumns(
        {"version_no": row_number().over(window), "next": next_change}
    )


def _versions_by_joins(snapshots: DataFrame) -> DataFrame:
    """Distributed ``_versions_by_window``: number rows across range partitions, then self-join for lag and lead."""
    partitions = max(
        snapshots.sparkSession.sparkContext.defaultParallelism,
        snapshots.count() // SNAPSHOTS_PER_TASK,
    )
    numbered = checkpoint(
        with_distributed_row_number(snapshots, REPORT_KEY, ["fetched_at"], partitions)
    )
    previous_values = numbered.selectExpr(
        *REPORT_KEY, "place + 1 AS place", "value AS before"
    )
    changes = numbered.join(previous_values, [*REPORT_KEY, "place"], "left").where(
        "NOT value <=> before"
    )
    versions = checkpoint(
        with_distributed_row_number(
            changes, REPORT_KEY, ["place"], partitions, "version_no"
        )
    )
    next_versions = versions.selectExpr(
        *REPORT_KEY, "version_no - 1 AS version_no", "struct(fetched_at, place) AS next"
    )
    return versions.join(next_versions, VERSION_KEY, "left")


def build_report_versions(
    snapshots: DataFrame,
    snapshots_per_task: int = SNAPSHOTS_PER_TASK,
    repeats: bool = False,
) -> DataFrame:
    """Collapse stored snapshots into one version per run of equal values; the current version has a null ``valid_to``.

    With ``repeats``, duplicate snapshots are allowed and the largest value is kept. The result is in lookup order.
    """

    def select_output(versions: DataFrame) -> DataFrame:
        validity = "fetched_at AS valid_from", "next.fetched_at AS valid_to"
        snapshot_count = "coalesce(next.place, count + 1) - place AS n_sightings"
        return versions.selectExpr(
            *REPORT_KEY,
            "int(version_no) AS version_no",
            "value",
            *validity,
            snapshot_count,
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        return sightings(df) if repeats else df

    num_partitions, max_network_rows = network_load(snapshots)
    if max_network_rows <= snapshots_per_task:
        partitioned = deduplicate(
            snapshots.repartitionByRange(num_partitions, *LOOKUP_ORDER)
        )
        return select_output(_versions_by_window(partitioned)).sortWithinPartitions(
            *lookup_order(REPORT_KEY)
        )

    snapshots = checkpoint(deduplicate(snapshots)) if repeats else snapshots
    hot_keys = checkpoint(
        snapshots.groupBy(*REPORT_KEY).count().where(col("count") > snapshots_per_task)
    )
    if hot_keys.isEmpty():
        return _sort_by_lookup_order(select_output(_versions_by_window(snapshots)))
    hot_keys = broadcast_if_small(hot_keys)
    unskewed = select_output(
        _versions_by_window(snapshots.join(hot_keys, REPORT_KEY, "left_anti"))
    )
    return _sort_by_lookup_order(
        unskewed.union(
            select_output(_versions_by_joins(snapshots.join(hot_keys, REPORT_KEY)))
        )
    )


def compute_snapshot_upserts(
    stored_snapshots: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the stored snapshots for new reports, in lookup order.

    Only snapshots with the same fetch time can conflict with a report, and there are far fewer fetches than records.
    """
    fetch_keys = checkpoint(reports.select(*NETWORK_KEY, "fetched_at").distinct())
    if count_rows(fetch_keys) > MAX_BROADCAST_ROWS:
        fetched_micros = unix_micros("fetched_at")
        fetch_keys = fetch_keys.where(
            fetched_micros
            <= lit(stored_snapshots.agg(F.max(fetched_micros)).first()[0])
        )
    existing = checkpoint(filter_by_keys(stored_snapshots, fetch_keys, NETWORK_KEY))
    return build_sorted_snapshots(
        existing.unionByName(reports.select(*existing.columns))
    )


def compute_version_upserts(
    stored_versions: DataFrame, snapshots: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute all versions of the reports that appear in ``updates``, in lookup order.

    Obsolete stored versions are returned with a null value. ``snapshots`` may contain duplicates.
    """
    updated_keys = checkpoint(updates.select(*REPORT_KEY).distinct())
    versions = build_report_versions(
        checkpoint(filter_by_keys(snapshots, updated_keys, NETWORK_KEY)), repeats=True
    )
    return _sort_by_lookup_order(
        versions.join(
            filter_by_keys(stored_versions, updated_keys, NETWORK_KEY).select(
                *VERSION_KEY
            ),
            VERSION_KEY,
            "full",
        )
    )
