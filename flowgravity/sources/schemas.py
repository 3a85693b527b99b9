"""Declared schemas for all sources."""

from __future__ import annotations

from flowgravity.functions.names import to_struct_ddl


def _texts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


CHUNK_RECORD_FIELDS = (
    "yr",
    "rg_desc",
    "rt3iso",
    "pt3iso",
    "cmd_code",
    "cmd_desc",
    "trade_value",
)

_CHUNK_LEAF_TYPE = to_struct_ddl(_texts("leaf", "leaf_value"))
_CHUNK_RECORD_TYPE = to_struct_ddl(_texts(*CHUNK_RECORD_FIELDS))

SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "trade_records": {
        "response_id": "bigint",
        "file_name": "string",
        "fetched_at": "timestamp",
        **_texts("area_id", "request_code", "request_text", "request_years"),
        **_texts("yr", "rg_desc", "rt3iso", "pt3iso", "cmd_desc", "trade_value"),
    },
    "api_responses": {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        **_texts(
            "area_id",
            "area_name",
            "geo",
            "request_code",
            "request_text",
            "request_years",
            "fmt",
            "body",
        ),
    },
    "world_chunks": {
        "chunk_id": "bigint",
        **_texts("file_name", "geos", "area_ids", "request_code"),
        "payload": to_struct_ddl(
            {
                "validation": f"array<{_CHUNK_LEAF_TYPE}>",
                "records": f"array<{_CHUNK_RECORD_TYPE}>",
            }
        ),
    },
    "code_lists": {"page_id": "bigint", **_texts("list_name", "body")},
    "country_codes": _texts("iso3", "iso2", "name_pattern"),
    "gdp_indicator": {**_texts("iso2c", "country", "yr"), "gdp_value": "double"},
    "centroids": {
        "country": "string",
        "latitude": "double",
        "longitude": "double",
        "country_name": "string",
    },
    "cities": {
        "row_no": "bigint",
        **_texts("city_name", "country_etc"),
        "pop": "bigint",
        "lat": "double",
        "lon": "double",
        "capital": "int",
    },
    "membership_sheet": {"row_no": "bigint", "geo_to_1": "string"},
    "epu_sheet": {"row_no": "bigint", "yr": "int", "mon": "int"},
    "gpr_sheet": {"month_start": "date"},
    "cds_sheet": {
        "row_no": "bigint",
        "yr": "int",
        "country": "string",
        "spread": "double",
    },
}

# Wide-format sheets have one column per country or year. Columns not declared above use this type.
SHEET_CELL_TYPES = {
    "membership_sheet": "string",
    "epu_sheet": "double",
    "gpr_sheet": "double",
}
