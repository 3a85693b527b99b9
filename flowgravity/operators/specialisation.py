"""Revealed comparative advantage, economic complexity and export opportunity ranking.

A *market* is one year's exports at one commodity code level. There are millions of commodities but only a few hundred
countries, so commodity pairs are never materialised. Complexity and density both use a small co-occurrence table
instead: the number of commodities that two countries both specialise in, by ubiquity (number of specialised countries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgravity.functions.text import parse_amount, parse_year
from flowgravity.kernels import product_space
from flowgravity.runtime import broadcast_if_small, checkpoint
from flowgravity.settings import WORLD

MARKET_KEY = ["year", "code_length"]
RECORD_FIELDS = ("yr", "rg_desc", "rt3iso", "pt3iso", "cmd_code", "trade_value")
COMMODITIES_PER_TASK = 10_000

_TILE_KEY = [*MARKET_KEY, "ubiquity", "block"]


def compute_revealed_advantage(records: DataFrame) -> DataFrame:
    """Compute the Balassa index ``rca`` for each country's exports of each commodity to the world.

    RCA is the commodity's share of the country's exports divided by its share of the market; ``specialised`` is true
    when RCA >= 1. Only positive values are kept. Duplicates are resolved by latest chunk, then by largest value.
    """
    parsed = records.where(
        (col("rg_desc") == "Export") & (col("pt3iso") == WORLD)
    ).select(
        parse_year(col("yr")).alias("year"),
        col("rt3iso").alias("geo"),
        "cmd_code",
        struct("chunk_id", parse_amount(col("trade_value")).alias("value")).alias(
            "report"
        ),
    )
    grouped = (
        parsed.dropna().where("report.value > 0").groupBy("year", "geo", "cmd_code")
    )
    exports = checkpoint(
        grouped.agg(
            length("cmd_code").alias("code_length"),
            F.max("report")["value"].alias("value"),
        )
    )

    totals = exports.groupBy(*MARKET_KEY, "geo").agg(F.sum("value").alias("total"))
    weights = totals.withColumn(
        "weight", col("total") / F.sum("total").over(Window.partitionBy(*MARKET_KEY))
    )
    # Each commodity has one row per country, so the window partitions stay small.
    share = col("value") / F.sum("value").over(Window.partitionBy("year", "cmd_code"))
    weighted = exports.withColumn("share", share).join(
        broadcast_if_small(checkpoint(weights)), [*MARKET_KEY, "geo"]
    )
    rca = try_divide("share", "weight")
    return weighted.select(
        *exports.columns, rca.alias("rca"), (F.round(rca, 9) >= 1).alias("specialised")
    )


def _build_tiles(exports: DataFrame, per_task: int) -> tuple[GroupedData, DataFrame]:
    """Return commodities and their ``specialists`` hashed into tiles, and the tile count per market and ubiquity."""
    specialists = (
        exports.where("specialised")
        .groupBy(*MARKET_KEY, "cmd_code")
        .agg(collect_list("geo").alias("specialists"))
    )
    commodities = checkpoint(specialists.withColumn("ubiquity", size("specialists")))
    block_counts = commodities.groupBy(*MARKET_KEY, "ubiquity").agg(
        ceil(count("*") / per_task).alias("blocks")
    )
    block_lookup = broadcast_if_small(checkpoint(block_counts))
    block_id = pmod(xxhash64("cmd_code"), col("blocks"))
    bucketed = commodities.join(block_lookup, [*MARKET_KEY, "ubiquity"]).withColumn(
        "block", block_id
    )
    return bucketed.toDF(*bucketed.columns).groupBy(*_TILE_KEY), block_lookup


def _count_cooccurrences(tiles: GroupedData) -> DataFrame:
    """Count shared commodities (``in_common``) per market, ubiquity and country pair, including self-pairs."""
    partial_counts = tiles.applyInArrow(
        product_space.count_overlaps, from_arrow_schema(product_space.OVERLAPS_SCHEMA)
    )
    return partial_counts.groupBy(*MARKET_KEY, "ubiquity", "geo", "partner").agg(
        F.sum("in_common").alias("in_common")
    )


def compute_complexity_scores(
    exports: DataFrame, per_task: int = COMMODITIES_PER_TASK
) -> DataFrame:
    """Compute the complexity index of each market's countries and commodities (Hidalgo and Hausmann, 2009).

    Country scores are the standardised second eigenvector of the country-commodity-country random walk over
    specialisations, signed to correlate positively with ``n_links``. A commodity's score is the mean over its
    specialised countries. Scores are undefined for markets with a single country or a repeated second eigenvalue.
    """
    tiles, _ = _build_tiles(exports, per_task)
    n_links = F.sum(
        when(col("geo") == col("partner"), col("in_common")).otherwise(0)
    ).alias("n_links")
    edges = (
        _count_cooccurrences(tiles)
        .groupBy(*MARKET_KEY, "geo", "partner")
        .agg(expr("sum(in_common / ubiquity) AS weight"), n_links)
    )
    scored = edges.groupBy(*MARKET_KEY).applyInArrow(
        product_space.score_countries, from_arrow_schema(product_space.SCORES_SCHEMA)
    )
    countries = checkpoint(scored)

    links = exports.where("specialised").join(
        broadcast_if_small(countries), [*MARKET_KEY, "geo"]
    )
    commodities = links.groupBy(*MARKET_KEY, "cmd_code").agg(
        count("*"), avg("complexity")
    )
    combined = countries.withColumn("kind", lit("country")).union(
        commodities.withColumn("kind", lit("commodity"))
    )
    return combined.select(
        *MARKET_KEY, "kind", col("geo").alias("code"), "n_links", "complexity"
    )


def rank_commodities_by_density(
    exports: DataFrame, n: int = 20, per_task: int = COMMODITIES_PER_TASK
) -> DataFrame:
    """Return each country's top ``n`` commodities by ``density``, excluding those it already specialises in.

    The proximity of two commodities is the number of countries specialised in both, divided by the larger ubiquity.
    Density is the share of a commodity's total proximity that falls on the country's specialisations (Hidalgo et al.,
    2007). It depends only on the commodity's specialists and ubiquity, so each specialist's term is computed once.
    """
    tiles, block_counts = _build_tiles(exports, per_task)
    by_specialist = _count_cooccurrences(tiles).groupBy(*MARKET_KEY, "geo")
    contributions = by_specialist.applyInArrow(
        product_space.weigh_overlaps, from_arrow_schema(product_space.PROXIMITY_SCHEMA)
    )
    block_id = explode(sequence(lit(0), col("blocks") - 1))
    replicated = (
        checkpoint(contributions)
        .join(block_counts, [*MARKET_KEY, "ubiquity"])
        .withColumn("block", block_id)
    )
    candidates = tiles.cogroup(replicated.groupBy(*_TILE_KEY)).applyInArrow(
        lambda tile, proximity: product_space.top_candidates_by_density(
            tile, proximity, n
        ),
        from_arrow_schema(product_space.CANDIDATES_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy(*MARKET_KEY, "geo").orderBy(desc("rounded"), "cmd_code")
    )
    top_n = checkpoint(candidates.withColumn("place", rank).where(col("place") <= n))
    join_key = ["year", "geo", "cmd_code"]
    existing_rca = exports.join(
        broadcast_if_small(top_n), join_key, "left_semi"
    ).select(*join_key, "rca")
    rca = coalesce("rca", lit(0.0)).alias("rca")
    return top_n.join(existing_rca, join_key, "left").select(
        *MARKET_KEY, "geo", "place", "cmd_code", "density", rca
    )
