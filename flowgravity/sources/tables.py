"""Versioned Parquet tables that stay readable when a job fails mid-write.

Spark's overwrite mode deletes the old data before writing the new. Here every write goes to a new version directory,
e.g. ``version=000000003``, which is committed only once Spark has written its ``_SUCCESS`` marker. Data is never
modified or deleted, so readers always see the last committed state. Each version's metadata lists the earlier versions
that are still live (in an append-only log, just the previous one), so write cost does not grow with the table's
history. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from flowgravity.runtime import hadoop_path, read_file, scan_in_small_splits

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
REWRITE = "rewrite"
COMPACT = "compact"
# Writes since the last full snapshot are merged on read. Compaction runs once they exceed the snapshot's size or
# reach this count, so a large table that receives only small writes is fully rewritten every hundred writes.
MAX_PENDING_WRITES = 100

_DELETED_COLUMN = "is_deleted"
_LAYOUT_FILE = "_layout.json"
# Holds a recent version number to avoid listing every version directory. The table is readable without it.
_HINT_FILE = "_recent"


class Version(NamedTuple):
    """Metadata for one write. The tag identifies its input, so a restarted job can detect that it already committed.

    Compaction does not change any rows, so it inherits the ``tag`` and ``revision`` of the preceding write.
    """

    number: int
    kind: str
    tag: str
    revision: int


class Table:
    """A versioned table stored at ``path``. The other arguments only affect writes; ``key`` must be non-null.

    Each write is range-partitioned and sorted by ``cluster_by``, so lookups on those columns skip most files. With
    ``presorted``, the input is assumed to be clustered already and is written as is. A table with neither a key nor
    clustering columns is an append-only log and is never compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        cluster_by: Sequence[str] = (),
        presorted: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_file = rows_per_file
        self.presorted = presorted
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)

    def history(self, after_revision: int = 0) -> list[Version]:
        """Return the live versions with a revision greater than ``after_revision``, oldest first."""
        layouts = [self._current()]
        while layouts[-1].get("previous", 0) > after_revision:
            layouts.append(self._layout(layouts[-1]["previous"]))
        live_versions = (
            Version(*version)
            for layout in reversed(layouts)
            for version in layout.get("live", [])
        )
        return [
            version for version in live_versions if version.revision > after_revision
        ]

    def latest(self) -> Version:
        """Return the last committed version."""
        return Version(*self._current()["live"][-1])

    def exists(self) -> bool:
        return bool(self._current())

    def has(self, tag: str) -> bool:
        """Return whether ``tag`` is the table's origin tag or that of a live version (in a log, only the latest)."""
        current = self._current()
        return bool(current) and tag in (
            current["origin"],
            *(Version(*version).tag for version in current["live"]),
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        if not (live_versions := self.history()):
            raise FileNotFoundError(f"{self.path} holds no finished table")
        base_df = self.written_in(
            [version for version in live_versions if version.kind != UPSERT]
        )
        if not (
            upserts := [version for version in live_versions if version.kind == UPSERT]
        ):
            return base_df
        changes_df = latest_df = self._scan(upserts)
        layout = self._layout(upserts[-1].number)
        key = layout["key"]
        if len(upserts) > 1:
            latest_row = max_by(
                struct(*changes_df.drop(*key, "version").columns), "version"
            )
            latest_df = (
                latest_df.groupBy(*key)
                .agg(latest_row.alias("row"))
                .select(*key, "row.*")
            )
        upserted_df = latest_df.where(~col(_DELETED_COLUMN)).select(*base_df.columns)
        # A change table starts with an empty base, which the join would only detect after shuffling all upserted keys.
        base_size, *pending_sizes = self._sizes(layout)
        if sum(pending_sizes) > base_size and base_df.isEmpty():
            return upserted_df
        return (
            base_df.join(changes_df, key, "left_anti")
            .select(*base_df.columns)
            .unionByName(upserted_df)
        )

    def written_in(self, versions: Sequence[Version]) -> DataFrame:
        """Return the rows written in ``versions`` without scanning the rest of the table."""
        return self._scan(versions).drop("version", _DELETED_COLUMN)

    def unmerged(self) -> DataFrame:
        """Return all rows of the live versions, even superseded ones. Saves a shuffle when aggregating by key."""
        return self.written_in(self.history())

    def replace(self, df: DataFrame, tag: str = "manual") -> None:
        """Overwrite the table with ``df``."""
        self._write(df, REPLACE, tag)

    def rewrite(self, df: DataFrame, tag: str = "manual") -> None:
        """Overwrite the table with ``df``, preserving the origin tag it was created with."""
        self._write(df, REWRITE, tag)

    def append(self, df: DataFrame, tag: str = "manual") -> None:
        """Append ``df`` as new files."""
        if self.key:
            raise ValueError(
                f"{self.path} has a key, which appending could repeat; upsert instead"
            )
        if self.cluster_by:
            self._compact_if_due()
        self._write(df, APPEND, tag)

    def upsert(
        self, df: DataFrame, tag: str = "manual", delete: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete`` delete their key instead."""
        if not self.key:
            raise ValueError(f"{self.path} was opened without a key to upsert on")
        delete = lit(False) if delete is None else delete
        if not self.exists():
            self._write(df.where(~delete), REPLACE, tag)
            return
        self._compact_if_due()
        self._write(df.withColumn(_DELETED_COLUMN, delete), UPSERT, tag)

    def superseded_folders(self) -> list[str]:
        """Return the version directories that readers no longer need, for retention cleanup."""
        live = [version.number for version in self.history()]
        return [
            self._folder(number)
            for number in self._listed()
            if live and number < live[-1] and number not in live
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number:09d}"

    def _is_there(self, location: str) -> bool:
        file_system, path = hadoop_path(self.spark, location)
        return file_system.exists(path)

    def _save(self, location: str, text: str) -> None:
        file_system, path = hadoop_path(self.spark, location)
        stream = file_system.create(path)
        stream.write(text.encode())
        stream.close()

    def _layout(self, number: int) -> dict:
        return json.loads(
            read_file(self.spark, f"{self._folder(number)}/{_LAYOUT_FILE}")
        )

    def _listed(self) -> list[int]:
        file_system, pattern = hadoop_path(
            self.spark, f"{self.path}/version={'[0-9]' * 9}"
        )
        return sorted(
            int(status.getPath().getName()[-9:])
            for status in file_system.globStatus(pattern) or []
        )

    def _last_started(self) -> int:
        hint = f"{self.path}/{_HINT_FILE}"
        try:
            number = (
                int(read_file(self.spark, hint))
                if self._is_there(hint)
                else max(self._listed(), default=0)
            )
        except (ValueError, Py4JJavaError):
            # The writer is overwriting the hint file right now, or was interrupted while doing so.
            number = max(self._listed(), default=0)
        while self._is_there(self._folder(number + 1)):
            number += 1
        return number

    def _current(self) -> dict:
        """Return the layout of the last committed version, or an empty dict if there is none."""
        committed = (
            n
            for n in range(self._last_started(), 0, -1)
            if self._is_there(f"{self._folder(n)}/_SUCCESS")
        )
        return next(map(self._layout, committed), {})

    def _sizes(self, layout: dict) -> list[int]:
        """Return each live version's size in bytes. A layout is saved before its data, so it lacks its own size."""
        file_system, folder = hadoop_path(
            self.spark, self._folder(Version(*layout["live"][-1]).number)
        )
        return [*layout["sizes"], file_system.getContentSummary(folder).getLength()]

    def _compact_if_due(self) -> None:
        base_size, *pending_sizes = (
            self._sizes(current) if (current := self._current()) else [0]
        )
        if len(pending_sizes) >= MAX_PENDING_WRITES or sum(pending_sizes) > base_size:
            df = self.read() if self.cluster_by else self.read().orderBy(*self.key)
            self._write(df, COMPACT, Version(*current["live"][-1]).tag)

    def _write(self, df: DataFrame, kind: str, tag: str) -> None:
        number = self._last_started() + 1
        prev_layout = {} if kind == REPLACE else self._current()
        revision = (
            Version(*prev_layout["live"][-1]).revision if kind == COMPACT else number
        )
        layout = {
            "live": [(number, kind, tag, revision)],
            "sizes": [],
            "origin": prev_layout.get("origin", tag),
        }
        if prev_layout and kind == APPEND and not self.cluster_by:
            layout["previous"] = Version(*prev_layout["live"][-1]).number
        elif prev_layout and kind not in (REWRITE, COMPACT):
            layout |= {
                "live": prev_layout["live"] + layout["live"],
                "sizes": self._sizes(prev_layout),
            }
        # Store the schema: the files alone give neither partition column types nor the columns of an empty table.
        layout |= {"schema": df.schema.jsonValue(), "key": self.key}
        self._save(f"{self._folder(number)}/{_LAYOUT_FILE}", json.dumps(layout))
        if number > 1:
            self._save(f"{self.path}/{_HINT_FILE}", str(number))

        if self.cluster_by and (kind == COMPACT or not self.presorted):
            sort_cols = list(
                dict.fromkeys([*self.partition_by, *self.cluster_by, *self.key])
            )
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        options = {
            "maxRecordsPerFile": self.rows_per_file,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        partition_by = self.partition_by if kind != UPSERT else None
        df.write.options(**options).parquet(
            self._folder(number), "append", partition_by, compression="zstd"
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType.fromJson(self._layout(versions[-1].number)["schema"]).add(
            "version", "string"
        )
        folders = [self._folder(version.number) for version in versions]

        def read_parquet(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )

        return scan_in_small_splits(self.spark, folders, read_parquet).select(
            *schema.names
        )
