"""Study scope and table keys. Operators use these as overridable defaults."""

YEARS = tuple(range(2000, 2020))

# The most traded chapters of the Harmonized System.
STUDIED_CHAPTERS = tuple(
    "26 27 29 30 38 39 40 61 62 71 72 73 76 84 85 87 88 90 94".split()
)
# Chapter 99 (goods not specified by kind) is downloaded but excluded from the study.
REQUESTED_CHAPTERS = (*STUDIED_CHAPTERS, "99")

# The all-goods aggregate: its product value in the panel and its commodity code in API requests.
ALL_GOODS = "total"
ALL_GOODS_CODE = "TOTAL"

# The world aggregate: its partner code in reports and its area in API requests.
WORLD = "WLD"
WORLD_AREA = "world"

# The trade agreements that the membership sheet tracks.
AGREEMENTS = ("gcc", "mercosur", "eu", "eurozone", "efta", "comesa", "afta", "nafta")

NETWORK_KEY = ["year", "product"]
FLOW_KEY = ["year", "product", "geo_from", "geo_to"]
PAIR_KEY = ["year", "product", "geo_low", "geo_high"]
SCORE_KEY = ["year", "product", "geo_omit"]
REPORT_KEY = ["year", "product", "direction", "geo_from", "geo_to"]
REQUEST_KEY = ["area_id", "request_code", "request_years"]
# New responses affect few products and years, so the tables they are merged into are clustered by these columns.
LOOKUP_ORDER = ["product", "year"]
