"""Build clean covariate tables from indicator downloads, gazetteers and manually maintained spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    lead,
    lit,
    max_by,
    month,
    struct,
    substr,
    trim,
    upper,
    year,
)

from flowgravity.functions.dates import month_start
from flowgravity.functions.geography import great_circle_km, is_valid_coordinate
from flowgravity.functions.numeric import nan_to_null
from flowgravity.functions.text import parse_header_name, parse_year
from flowgravity.operators.countries import (
    convert_country_code,
    country_name_to_code,
    match_country_names,
)
from flowgravity.operators.reshape import (
    explode_values,
    melt_sheet,
    merge_header_row,
    build_ordered_pairs,
)
from flowgravity.settings import AGREEMENTS, YEARS

COUNTRY_YEAR = ["year", "geo"]
UNCERTAINTY_IDS = ("row_no", "yr", "mon")
RISK_PREFIX = "gprc_"
NATIONAL_CAPITAL = 1


def as_lookup(covariate: DataFrame) -> DataFrame:
    """Prepare a covariate table for joining, with a lazy assertion that fails the job on a duplicate join key.

    Duplicate keys would silently fan out the panel's rows. Rows with a null key cannot match and are dropped.
    """
    join_key = [
        column
        for column in ("year", "geo", "geo_from", "geo_to")
        if column in covariate.columns
    ]
    counted = covariate.dropna(subset=join_key).withColumn(
        "rows", count("*").over(Window.partitionBy(*join_key))
    )
    message = format_string(
        f"a covariate table with columns {covariate.columns} has a key %d times", "rows"
    )
    return counted.where(assert_true(col("rows") == 1, message).isNull()).drop("rows")


def prepare_gdp(
    indicator: DataFrame, codes: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return GDP per area for the given years. Regional totals are kept, with a null ``geo``."""
    filtered = indicator.withColumn("year", parse_year(col("yr"))).where(
        col("year").isin(*years)
    )
    with_geo = convert_country_code(filtered, "iso2c", codes)
    return with_geo.select(
        "iso2c", "year", "geo", nan_to_null(col("gdp_value")).alias("gdp")
    )


def prepare_spreads(sheet: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one credit default swap spread per country and year, keeping the last row as corrections are appended."""
    quotes = country_name_to_code(
        sheet.dropna(subset=["yr", "spread"]), "country", codes
    )
    return (
        quotes.where(col("geo").isNotNull())
        .groupBy(col("yr").alias("year"), "geo")
        .agg(max_by("spread", "row_no").alias("spread"))
    )


def unpivot_membership(sheet: DataFrame) -> DataFrame:
    """Unpivot the sheet to one flag per country, year and attribute. Any non-blank cell is true, even ``0``."""
    flag_cols = [column for column in sheet.columns if column.startswith("is_")]
    cells = merge_header_row(sheet, ["geo_to_1"], flag_cols, parse_header_name)
    return (
        cells.dropna(subset=["geo_to_1", "year", "attribute"])
        .groupBy(col("geo_to_1").alias("geo"), "year", "attribute")
        .agg(bool_or(coalesce(trim("cell") != "", lit(False))).alias("member"))
    )


def landlocked_flags(membership: DataFrame) -> DataFrame:
    """Return the ``landlocked`` flag per country and year."""
    landlocked = membership.where(col("attribute") == "landlocked")
    return landlocked.select(*COUNTRY_YEAR, col("member").alias("landlocked"))


def agreement_members(
    membership: DataFrame, agreements: Sequence[str] = AGREEMENTS
) -> DataFrame:
    """Return one row per year, agreement and member country."""
    members = membership.where(col("member") & col("attribute").isin(*agreements))
    return members.select("year", col("attribute").alias("agreement"), "geo")


def country_blocs(membership: DataFrame) -> DataFrame:
    """Collect each country's agreements per year into the ``blocs`` array."""
    return (
        agreement_members(membership)
        .groupBy(*COUNTRY_YEAR)
        .agg(collect_set("agreement").alias("blocs"))
    )


def shared_agreements(
    membership: DataFrame, agreements: Sequence[str] = AGREEMENTS
) -> DataFrame:
    """Return one flag per agreement for each year and ordered country pair that shares at least one agreement."""
    pairs = build_ordered_pairs(
        agreement_members(membership, agreements), "geo", within=["year", "agreement"]
    )
    flags = (bool_or(col("agreement") == name).alias(name) for name in agreements)
    return pairs.groupBy("year", "geo_from", "geo_to").agg(*flags)


def get_uncertainty_columns(sheet: DataFrame) -> list[str]:
    """Return the value columns of the policy uncertainty sheet, each named after its country."""
    return [column for column in sheet.columns if column not in UNCERTAINTY_IDS]


def prepare_monthly_uncertainty(sheet: DataFrame, codes: DataFrame) -> DataFrame:
    """Return monthly policy uncertainty per country, rescaled from an index base of 100 to 1."""
    cells = melt_sheet(sheet, UNCERTAINTY_IDS, get_uncertainty_columns(sheet), "double")
    readings = country_name_to_code(cells, "sheet_column", codes).select(
        "row_no",
        "sheet_column",
        "geo",
        month_start(col("yr"), col("mon")).alias("month_start"),
        (col("cell") / 100).alias("epu"),
        "column_no",
    )
    return readings.dropna()


def yearly_uncertainty(sheet: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute yearly uncertainty as the mean of the year's January reading and the next January reading."""
    january_df = prepare_monthly_uncertainty(sheet, codes).where(
        month("month_start") == 1
    )
    next_epu = lead("epu").over(
        Window.partitionBy("geo").orderBy("month_start", "row_no", "column_no")
    )
    epu = (col("epu") + next_epu) / 2
    return january_df.select(
        "row_no",
        "sheet_column",
        "geo",
        year("month_start").alias("year"),
        epu.alias("epu"),
    )


def risk_readings(sheet: DataFrame) -> DataFrame:
    """Return monthly geopolitical risk per country, excluding the world index. Missing readings are kept as nulls."""
    country_cols = [
        column for column in sheet.columns if column.startswith(RISK_PREFIX)
    ]
    return melt_sheet(sheet, ["month_start"], country_cols, "double").select(
        "month_start",
        upper(substr("sheet_column", lit(len(RISK_PREFIX) + 1))).alias("geo"),
        year("month_start").alias("year"),
        nan_to_null(col("cell")).alias("gprc"),
    )


def _distance_km() -> Column:
    return great_circle_km(
        *map(col, ("lat_from", "lon_from", "lat_to", "lon_to"))
    ).alias("distance_km")


def distances_between_centroids(centroids: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute pairwise distances in kilometres between area centroids, with both two- and three-letter codes."""
    points = centroids.selectExpr(
        "country AS iso2", "latitude AS lat", "longitude AS lon"
    )
    pairs = build_ordered_pairs(convert_country_code(points, "iso2", codes), "iso2")
    return pairs.select("iso2_from", "iso2_to", "geo_from", "geo_to", _distance_km())


def _first_city_per_group(cities: DataFrame, group_col: str) -> DataFrame:
    return (
        cities.groupBy(group_col)
        .agg(F.min(struct("row_no", "lat", "lon")).alias("city"))
        .select(group_col, "city.*")
    )


def get_capital_coordinates(cities: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the coordinates of the first capital listed under each country's name, if they are valid."""
    capitals = _first_city_per_group(
        cities.where(col("capital") == NATIONAL_CAPITAL), "country_etc"
    )
    matched = match_country_names(
        capitals.where(is_valid_coordinate(col("lat"), col("lon"))),
        "country_etc",
        codes,
    )
    return _first_city_per_group(matched.where(col("geo").isNotNull()), "geo").drop(
        "row_no"
    )


def distances_between_capitals(cities: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute pairwise distances in kilometres between national capitals."""
    return build_ordered_pairs(get_capital_coordinates(cities, codes), "geo").select(
        "geo_from", "geo_to", _distance_km()
    )


def build_country_risks(
    codes: DataFrame,
    spreads: DataFrame,
    uncertainty: DataFrame,
    geopolitical_risk: DataFrame,
    landlocked: DataFrame,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Join credit, policy and geopolitical risk and the landlocked flag for each year and country in ``codes``."""
    return (
        explode_values(codes.select(col("iso3").alias("geo")), "year", years, "int")
        .join(spreads, COUNTRY_YEAR, "left")
        .join(
            uncertainty.groupBy(*COUNTRY_YEAR).agg(avg("epu").alias("epu")),
            COUNTRY_YEAR,
            "left",
        )
        .join(
            geopolitical_risk.groupBy(*COUNTRY_YEAR).agg(avg("gprc").alias("gprc")),
            COUNTRY_YEAR,
            "left",
        )
        .join(landlocked, COUNTRY_YEAR, "left")
    )


def build_country_overview(
    risks: DataFrame,
    gdp: DataFrame,
    agreements: DataFrame,
    capital_distances: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Enrich ``build_country_risks`` output with GDP, agreement partner counts and nearest-neighbour distances."""
    origin = col("geo_from").alias("geo")
    joined = (
        risks.join(gdp, COUNTRY_YEAR, "left")
        .join(agreements.groupBy("year", origin).count(), COUNTRY_YEAR, "left")
        .join(
            capital_distances.groupBy(origin).agg(
                F.min("distance_km").alias("nearest_capital_km")
            ),
            "geo",
            "left",
        )
        .join(
            centroids.groupBy(origin).agg(
                F.min("distance_km").alias("nearest_centroid_km")
            ),
            "geo",
            "left",
        )
    )
    n_partners = coalesce("count", lit(0)).alias("n_agreement_partners")
    metrics = (
        "gdp",
        "spread",
        "epu",
        "gprc",
        "landlocked",
        n_partners,
        "nearest_capital_km",
        "nearest_centroid_km",
    )
    return joined.select(*COUNTRY_YEAR, *metrics)
