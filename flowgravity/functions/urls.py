"""Request URLs for the statistics API. This package only builds the URLs and never fetches them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit

SERVICE_URL = "https://stats.example/api/get"
# Maximum number of records that the API returns per request.
RECORD_LIMIT = 50_000
ALL_PARTNERS = "all"
WORLD_PARTNER = "0"

# Query parameters follow the order in the API documentation.
_URL_TEMPLATE = "%s?max=%s&type=%s&freq=%s&px=%s&ps=%s&r=%s&p=%s&rg=%s&cc=%s&fmt=%s"


def build_request_url(
    years: Column | str,
    reporters: Column | str,
    commodity: Column | str,
    partners: Column | str = ALL_PARTNERS,
    *,
    base: str = SERVICE_URL,
    max_records: int = RECORD_LIMIT,
    trade_type: str = "C",
    frequency: str = "A",
    classification: str = "HS",
    directions: str = "all",
    fmt: str = "json",
) -> Column:
    """Build an unescaped request URL, by default for annual trade in goods. Strings are treated as literals."""
    common_args = (base, max_records, trade_type, frequency, classification)
    return format_string(
        _URL_TEMPLATE,
        *map(
            lit, (*common_args, years, reporters, partners, directions, commodity, fmt)
        ),
    )
