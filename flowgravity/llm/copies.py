"""Remove exact duplicates before a similarity search, then assign them to components afterwards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from flowgravity.llm.components import connected_components
from flowgravity.llm.joins import skew_join
from flowgravity.runtime import checkpoint


def content_digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the given columns."""
    return struct(
        xxhash64(*cols).alias("high"), xxhash64(lit("low"), *cols).alias("low")
    )


@dataclass(frozen=True)
class ExactDuplicates:
    """Records grouped by content digest.

    ``rows`` has (id, digest, size) per id; ``originals`` has (digest, id, size, copies) per distinct digest, with the
    smallest id as its representative. Records of size 0 are never matched and are excluded from ``originals``.
    """

    rows: DataFrame
    originals: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> ExactDuplicates:
        """Group (id, digest, size) rows by digest. If an id has multiple rows, keep the one with the lowest digest."""
        min_content = F.min(struct("digest", "size")).alias("content")
        rows = checkpoint(df.groupBy("id").agg(min_content).select("id", "content.*"))
        groups = rows.where("size > 0").groupBy("digest")
        originals = groups.agg(
            F.min("id").alias("id"),
            F.min("size").alias("size"),
            count("*").alias("copies"),
        )
        return cls(rows, checkpoint(originals))

    def classes(self, links: DataFrame) -> DataFrame:
        """Return (id, size, n_links, component_id) per id, given ``find_links_in_cells`` output for the originals."""
        components = connected_components(links.select("id", "root"))
        link_counts = (
            links.groupBy("id")
            .agg(F.sum("n_links").alias("n_links"))
            .join(components, "id")
        )
        duplicated = self.originals.join(link_counts, "id", "left").where(
            "copies > 1 OR n_links > 0"
        )
        n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
        component_id = coalesce("component_id", "id").alias("component_id")
        digest_components = checkpoint(
            duplicated.select("digest", "copies", n_links, component_id)
        )
        all_rows = skew_join(self.rows, digest_components, "digest", "copies")
        return all_rows.select(
            "id", "size", zeroifnull("n_links").alias("n_links"), component_id
        )
