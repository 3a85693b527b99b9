"""Jobs that plan download requests and decode landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, inline, row_number

from flowgravity.functions.literals import literal_array
from flowgravity.functions.urls import WORLD_PARTNER, build_request_url
from flowgravity.operators import requests
from flowgravity.operators.countries import match_country_names
from flowgravity.operators.covariates import get_uncertainty_columns
from flowgravity.plans.workspace import Workspace
from flowgravity.runtime import checkpoint
from flowgravity.settings import ALL_GOODS_CODE, REQUEST_KEY, YEARS
from flowgravity.sources.chunks import WORLD_FEED, append_response_chunks, select_chunks
from flowgravity.sources.code_lists import AREAS, parse_code_lists, unreadable_pages
from flowgravity.sources.inputs import read_source
from flowgravity.sources.responses import (
    decode_distinct,
    decode_responses,
    response_records,
    validation_leaves,
)
from flowgravity.sources.tables import Table

# Commodity code that requests all chapters in a single API call.
ALL_CHAPTERS_CODE = "AG2"


def _load_areas(work: Workspace) -> DataFrame:
    return requests.resolve_areas(
        parse_code_lists(work.source("code_lists")), work.source("country_codes")
    )


def _build_manifest(work: Workspace) -> DataFrame:
    return requests.build_chapter_manifest(
        _load_areas(work), parse_code_lists(work.source("code_lists"))
    )


def _load_completed_requests(work: Workspace) -> DataFrame:
    return requests.get_completed_requests(
        work.source("trade_records"), decode_responses(work.source("api_responses"))
    )


def _read_responses(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    return read_source(spark, data_dir, "api_responses").where(col("fmt") == fmt)


def ingest_responses(work: Workspace) -> Table:
    """Append the responses that landed since the last write to the decoded responses table, and return the table."""
    # Compute the tag before listing the files, so a file that lands in between is never marked as ingested.
    source_tag = work.tag("api_responses")
    return append_response_chunks(
        work.source("api_responses"), work.path("responses"), source_tag
    )


def code_list_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the area and commodity code lists. Unparseable pages are written to ``unreadable_pages``."""
    work = Workspace(spark, data_dir, out_dir)
    pages = work.source("code_lists")
    work.store("unreadable_pages", unreadable_pages(pages))
    return parse_code_lists(pages)


def country_name_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every country name in the inputs to its code, to identify unmatched and ambiguous names."""
    work = Workspace(spark, data_dir)
    epu_columns = literal_array(get_uncertainty_columns(work.source("epu_sheet")))
    names = (
        parse_code_lists(work.source("code_lists"))
        .where(col("list_name") == AREAS)
        .select(col("entry_text").alias("country_name"))
        .union(work.source("cities").select("country_etc"))
        .union(work.source("cds_sheet").select("country"))
        .union(spark.tvf.explode(epu_columns))
    )
    return match_country_names(
        names.dropna().distinct(), "country_name", work.source("country_codes")
    )


def reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the few hundred areas to download, excluding non-countries, former states and ambiguous variants."""
    return _load_areas(Workspace(spark, data_dir)).withColumn(
        "place", row_number().over(Window.orderBy("area_id"))
    )


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all required bilateral requests, one per area, chapter and five-year batch."""
    return _build_manifest(Workspace(spark, data_dir))


def bilateral_download_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pending bilateral requests and their URLs to ``bilateral_work_list``."""
    work = Workspace(spark, data_dir, out_dir)
    url = build_request_url(col("request_years"), col("area_id"), col("request_code"))
    pending = requests.get_pending_requests(
        _build_manifest(work), _load_completed_requests(work)
    )
    return work.store(
        "bilateral_work_list", pending.select(*REQUEST_KEY, "geo", url.alias("url"))
    )


def world_download_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pending world-partner requests for the final study year to ``world_work_list``.

    Reporters are batched before completed batches are filtered out, so batch numbers are stable across runs.
    """
    work = Workspace(spark, data_dir, out_dir)
    batches = requests.batch_reporters(requests.filter_reporters(_load_areas(work)))
    completed = select_chunks(work.source("world_chunks"), WORLD_FEED).where(
        col("request_code") == ALL_CHAPTERS_CODE
    )
    url = build_request_url(
        str(YEARS[-1]), col("area_ids"), ALL_CHAPTERS_CODE, WORLD_PARTNER
    )
    pending = requests.get_pending_requests(
        batches, completed.select("geos", "area_ids").distinct(), ["geos", "area_ids"]
    )
    return work.store(
        "world_work_list",
        pending.select("batch_no", "geos", "area_ids", url.alias("url")),
    )


def detail_request_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pending requests for previously requested commodity codes to ``detail_work_list``, five reporters each."""
    work = Workspace(spark, data_dir, out_dir)
    archived, attempted = (
        work.source(name).select("request_code")
        for name in ("trade_records", "api_responses")
    )
    requested_codes = (
        archived.union(attempted)
        .where(col("request_code") != ALL_GOODS_CODE)
        .distinct()
    )
    pending = requests.get_pending_requests(
        requests.build_code_manifest(
            requested_codes, requests.filter_reporters(_load_areas(work))
        ),
        _load_completed_requests(work),
    )
    return work.store(
        "detail_work_list",
        requests.batch_reporters(pending, by=["request_code", "request_years"]),
    )


def response_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode new responses into chunk files under ``responses`` and return the status of every stored response."""
    responses_table = ingest_responses(Workspace(spark, data_dir, out_dir))
    return responses_table.read().select(
        "response_id", *REQUEST_KEY, "status", "n_records"
    )


def json_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of parseable JSON responses, with fields as strings."""
    return response_records(
        decode_distinct(_read_responses(spark, data_dir, "json")), "request_code"
    )


def csv_response_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the records of parseable CSV responses as strings, writing malformed lines to ``malformed_csv_lines``."""
    decoded = decode_distinct(_read_responses(spark, data_dir, "csv"))
    decoded = checkpoint(
        decoded.select("response_id", "request_code", "records", "malformed_lines")
    )
    malformed = decoded.select("response_id", inline("malformed_lines"))
    Workspace(spark, data_dir, out_dir).store("malformed_csv_lines", malformed)
    return response_records(decoded, "request_code")


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API validation metadata of each JSON response into (dotted path, value) pairs."""
    return validation_leaves(
        decode_responses(_read_responses(spark, data_dir, "json"))
    ).distinct()


def truncated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses truncated by the API, and whether each has since been resolved."""
    decoded = decode_responses(read_source(spark, data_dir, "api_responses"))
    return requests.find_truncated_responses(
        checkpoint(requests.get_attempt_outcomes(decoded))
    )
