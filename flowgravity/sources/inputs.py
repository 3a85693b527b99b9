"""Read sources from a data directory: ``NAME.parquet``, ``NAME.csv`` or ``NAME.json``, as a file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import json_object_keys, posexplode

from flowgravity.functions.names import to_schema_ddl, quoted, normalize_column_names
from flowgravity.runtime import collect_bounded, hadoop_path, scan_in_small_splits
from flowgravity.sources.schemas import SHEET_CELL_TYPES, SOURCE_SCHEMAS

FORMATS = ("parquet", "csv", "json")
# The column limit of common spreadsheet applications.
MAX_SHEET_COLUMNS = 16_384


def locate_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return the path and file format of a source."""
    for fmt in FORMATS:
        location = f"{str(data_dir).rstrip('/')}/{name}.{fmt}"
        fs, path = hadoop_path(spark, location)
        if fs.exists(path):
            return location, fmt
    raise FileNotFoundError(
        f"{data_dir} holds no {name} in any of the formats {', '.join(FORMATS)}"
    )


def source_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a source's files are added, removed or replaced."""
    location, _ = locate_source(spark, data_dir, name)
    fs, path = hadoop_path(spark, location)
    summary = fs.getContentSummary(path)
    status = fs.getFileStatus(path)
    return f"{location}:{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"


def source_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a source's files in bytes."""
    fs, path = hadoop_path(spark, locate_source(spark, data_dir, name)[0])
    return fs.getContentSummary(path).getLength()


def clean_column_names(df: DataFrame) -> DataFrame:
    """Normalize the column names to unique lowercase snake_case."""
    return df.toDF(*normalize_column_names(df.columns))


def _csv_options(name: str, fmt: str) -> dict[str, str]:
    if fmt != "csv":
        return {}
    # multiLine makes files unsplittable, so it is disabled for trade_records, the only large flat table.
    return {"header": "true", "escape": '"', "multiLine": str(name != "trade_records")}


def _infer_json_sheet_schema(spark: SparkSession, location: str) -> str:
    """Infer an all-string schema for a JSON sheet, preserving key order. Spark's inference would sort by name."""
    keys_df = spark.read.text(location).select(
        posexplode(json_object_keys("value")).alias("place", "name")
    )
    positions_df = (
        keys_df.groupBy("name")
        .agg(F.max("place").alias("place"))
        .select("place", "name")
    )
    columns = sorted(collect_bounded(positions_df, MAX_SHEET_COLUMNS, "sheet columns"))
    return to_schema_ddl({name: "string" for _, name in columns})


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema, regardless of file format.

    Columns of exported files are matched by normalized header, so ``country.etc`` resolves to ``country_etc``.
    Values that cannot be cast to the declared type become null.
    """
    location, fmt = locate_source(spark, data_dir, name)
    column_types = SOURCE_SCHEMAS[name]
    if fmt == "parquet" and name not in SHEET_CELL_TYPES:
        schema = to_schema_ddl(column_types)
        return scan_in_small_splits(
            spark,
            [location],
            lambda session: session.read.schema(schema).parquet(location),
        )
    reader = spark.read.format(fmt).options(**_csv_options(name, fmt))
    if fmt == "json" and name not in SHEET_CELL_TYPES:
        return reader.schema(to_schema_ddl(column_types)).load(location)

    if fmt == "json":
        reader = reader.schema(_infer_json_sheet_schema(spark, location))
    raw_df = (
        reader.load(location)
        if fmt == "parquet"
        else clean_column_names(reader.load(location))
    )
    if name in SHEET_CELL_TYPES:
        column_types = column_types | {
            column: SHEET_CELL_TYPES[name]
            for column in raw_df.columns
            if column not in column_types
        }
    if raw_df.dtypes == list(column_types.items()):
        return raw_df
    return raw_df.selectExpr(
        *(
            f"try_cast({quoted(c)} AS {dtype}) AS {quoted(c)}"
            for c, dtype in column_types.items()
        )
    )


def stream_source(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a source as a file stream. ``options`` are passed to Spark's file source."""
    location, fmt = locate_source(spark, data_dir, name)
    parent_dir, _, basename = location.rpartition("/")

    def scan(session: SparkSession) -> DataFrame:
        reader = session.readStream.format(fmt).schema(
            to_schema_ddl(SOURCE_SCHEMAS[name])
        )
        # The file source treats a plain path as a directory; a glob pattern can also match a single file.
        return reader.options(**_csv_options(name, fmt), **options).load(
            f"{parent_dir}/{{{basename}}}"
        )

    return (
        scan_in_small_splits(spark, [location], scan)
        if fmt == "parquet"
        else scan(spark)
    )
