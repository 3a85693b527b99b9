"""A small, complete set of test inputs. All countries, values and malformed response bodies are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from itertools import permutations, product

import numpy as np

from flowgravity.settings import AGREEMENTS, YEARS

START = datetime(2022, 1, 1, tzinfo=timezone.utc)
CSV_HEADER = "yr,rgDesc,rt3ISO,pt3ISO,ptTitle,cmdCode,cmdDescE,TradeValue"
FIRST_YEARS = "2000,2001,2002,2003,2004"

# Three-letter code, two-letter code, name, latitude and longitude.
COUNTRIES = [
    ("ALB", "AL", "Alba", 10.0, 20.0),
    ("BOR", "BO", "Bora", -15.0, 35.0),
    ("CIR", "CI", "Cirénia", 48.0, -3.0),
    ("DUN", "DU", "Dunmark", 55.0, 12.0),
    ("ELM", "EL", "Elmland", -33.0, 150.0),
    ("FAR", "FA", "Farrow", 35.0, 179.5),
    ("GOL", "GO", "Goland", 5.0, -75.0),
    ("NAM", "NA", "Namora", -22.0, 17.0),
    ("HUX", "HU", "Huxia", 62.0, -150.0),
    ("IVO", "IV", "Ivoria", 10.0, 20.0),
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1,234",
    " 77 ",
    "\t5",
    "5\n",
    "5d",
    "0x1p3",
    "1.5e+03",
]
EDGE_CASE_AMOUNTS += ["-0", "+12", ".5", "5.", "-40", "1e", "1 2", "٣"]


def record(
    year, direction, reporter, partner, value, code="27", day=0, **overrides
) -> dict:
    """Build an archived trade record. A ``code`` of ``total`` assigns it to the all-commodities feed."""
    request = {
        "area_id": "4",
        "request_code": code,
        "request_text": f"{code} - Goods {code}",
    }
    feed = (
        {"file_name": "data_total"}
        if code == "total"
        else {"file_name": "data1", **request}
    )
    return {
        "response_id": day,
        "fetched_at": START + timedelta(days=day),
        "request_years": FIRST_YEARS,
        "yr": None if year is None else str(year),
        "rg_desc": direction,
        "rt3iso": reporter,
        "pt3iso": partner,
        "trade_value": None if value is None else str(value),
        **feed,
        **overrides,
    }


def make_json_body(*records: tuple, announced=None) -> str:
    """Build a JSON response body from (year, direction, reporter, partner, value) tuples."""
    dataset = [
        dict(zip(("yr", "rgDesc", "rt3ISO", "pt3ISO", "TradeValue"), row, strict=True))
        for row in records
    ]
    count = {
        "value": len(records) if announced is None else announced,
        "timer": {"millis": 7},
    }
    validation = {
        "status": {"name": "Ok", "code": 0},
        "message": "",
        "count": count,
        "cached": False,
    }
    return json.dumps({"validation": validation, "dataset": dataset})


def response(response_id, body, fmt="json", code="27", minute=None, area="4") -> dict:
    """Build an API response row. By default, fetch times are later than the archive and increase with the ID."""
    return {
        "response_id": response_id,
        "fetched_at": START
        + timedelta(days=200, minutes=17 * response_id if minute is None else minute),
        "area_id": area,
        "area_name": "Alba",
        "geo": "ALB",
        "request_code": code,
        "request_years": FIRST_YEARS,
        "fmt": fmt,
        "body": body,
    }


def _make_regular_trade_records(rng: np.random.Generator) -> list[dict]:
    records = []
    for code, year, (origin, destination) in product(
        ("27", "840530", "total"), YEARS, permutations(COUNTRIES, 2)
    ):
        if rng.random() < 0.25 or (code, year) == ("840530", 2003):
            continue
        size = 1e6 * (1 + COUNTRIES.index(origin)) * (1 + COUNTRIES.index(destination))
        value = int(
            size / (20 + math.dist(origin[3:], destination[3:])) * rng.lognormal(0, 0.7)
        )
        if origin[0] != "HUX":
            records.append(
                record(year, "Export", origin[0], destination[0], value, code)
            )
        if destination[0] != "HUX" and rng.random() < 0.8:
            import_value = int(value * rng.uniform(0.8, 1.3))
            records.append(
                record(year, "Import", destination[0], origin[0], import_value, code)
            )
        if origin[0] != "HUX" and rng.random() < 0.01:
            records.append(
                record(year, "Re-Export", origin[0], destination[0], 3 * value, code)
            )
    return records


def _make_edge_case_trade_records() -> list[dict]:
    years = [
        None,
        "n/a",
        "1999",
        "2020",
        "0000",
        " 2001",
        "2001\n",
        "20011",
        "+200",
        "٢٠٠١",
    ]
    return [
        *(
            record(2000 + n % 20, "Import", "ALB", "ÖX", text, "84", day=n // 20)
            for n, text in enumerate(EDGE_CASE_AMOUNTS)
        ),
        *(record(year, "Export", "ALB", "BOR", 9) for year in years),
        *(
            record(2001, "EXPORT", "ALB", "BOR", value, day=day)
            for value, day in [(5, 3), (7, 3), ("7.0", 3), (9, 1)]
        ),
        *[record(2002, "export", "BOR", "ALB", 11, day=2)] * 400,
        record(2001, "Export", "ALB", "ALB", 40),
        record(2001, "Import", "ALB", "ALB", 60),
        record(2002, "Import", "BOR", "BOR", 30),
        record(2001, "Export", "ALB", "WLD", 10**9),
        record(2001, "Import", "BOR", "WLD", 0),
        record(2001, "Import", "WLD", "HUX", 500),
        record(2001, "Export", "ALB", None, 3),
        record(2001, None, "ALB", "BOR", 3),
        record(2001, "Export", None, None, "n/a"),
        record(2004, "Transit", "HUX", "ALB", 8),
        record(2001, "Export", "A", "", 4),
        record(2001, "Export", "ALB", "OUT", 4, "01"),
        record(2001, "Export", "ALB", "BOR", 4, "99", request_text="99"),
        record(
            2001,
            "Export",
            "ALB",
            "BOR",
            4,
            "027",
            request_text="027 - Also goods - dried",
        ),
        record(
            2001,
            "Export",
            "ALB",
            "BOR",
            4,
            None,
            file_name="data_5_10",
            request_text=None,
        ),
        record(2001, "Export", "ALB", "BOR", 4, "85", file_name="all_data1"),
        record(1999, "Export", "ALB", "WLD", 4, "30"),
        # An importer whose flows net to zero, a cycle, and two disconnected components with the same eigenvalue.
        record(2005, "Export", "ALB", "CIR", 50, "85"),
        record(2005, "Re-Export", "BOR", "CIR", 50, "85"),
        *(
            record(2006, "Export", *link, 10, "85")
            for link in [("ALB", "BOR"), ("BOR", "DUN"), ("DUN", "ALB")]
        ),
        *(
            record(2007, "Export", *link, 10, "85")
            for link in [*permutations(["ELM", "FAR"]), ("GOL", "GOL")]
        ),
        record(2008, "Export", "NAM", "IVO", 10, "85"),
        record(2008, "Export", "ALB", "NAM", 30, "85"),
        record(2008, "Re-Export", "IVO", "NAM", 10, "85"),
    ]


def make_edge_case_responses() -> list[dict]:
    """Build API responses covering updates, duplicates, new records and failed downloads."""
    valid_body = make_json_body(
        (2001, "Export", "ALB", "BOR", 1000), ("2001", "Import", "ALB", "DUN", "12.5")
    )
    malformed_bodies = [
        None,
        "",
        "Try later.",
        valid_body[:-9],
        valid_body + " x",
        valid_body + "}",
        f"[{valid_body}]",
        "null",
        "{'a': 1}",
    ]
    wrong_schema_bodies = [
        "{}",
        '{"dataset": 5}',
        '{"dataset": "[{}]", "validation": {"status": "x", "message": " m "}}',
    ]
    csv_lines = [
        '2002,Export,ALB,CIR,"Cirénia, ""the""",27,"Oils, ""crude""",800',
        "2002,Export,ALB",
        "",
        '2002,Export,ALB,DUN,"open,27,Oils,1',
        '2002,Import,NA,ALB,,27,"", 5 ',
        "2002,Export,ALB,ELM,Elmland,27,Oils,1,2",
        ",,,,,,,",
        '2002,Export,ALB,FAR,Farrow,27,"Pipes, ""lead""" 5in,9',
    ]
    return [
        *[response(1, valid_body)] * 3,
        response(2, make_json_body((2003, "Export", "ALB", "BOR", 1)), minute=-(10**6)),
        response(
            3,
            make_json_body(
                (2010, "Transit", "HUX", "BOR", 1), (2010, "Export", "ALB", None, 1)
            ),
            code="TOTAL",
        ),
        response(
            4,
            make_json_body(
                (2011, "Export", "ALB", "BOR", 5), (2011, "Export", "BOR", "ALB", 6)
            ),
            code="61",
        ),
        response(
            5,
            make_json_body((2006, "Re-Export", "ALB", "BOR", 10), announced=9),
            code="85",
        ),
        response(6, make_json_body(announced="n/a"), code="85"),
        response(7, make_json_body(announced=2), code="94", area="10"),
        response(
            8,
            '{"dataset": [{"YR": 1, "extra": [1], "cmdDescE": "a\\u00e9\\n"}, null, 7]}',
            code="99",
        ),
        *(response(10 + n, body, code="39") for n, body in enumerate(malformed_bodies)),
        *(
            response(20 + n, body, code="39", minute=17 * 13)
            for n, body in enumerate(wrong_schema_bodies)
        ),
        response(30, "\r\n".join([CSV_HEADER, *csv_lines]), "csv"),
        response(31, "\n".join([CSV_HEADER, csv_lines[0], csv_lines[0], ""]), "csv"),
        response(32, CSV_HEADER, "csv", code="40"),
        response(33, f"{CSV_HEADER},more\n{csv_lines[0]}", "csv", code="40"),
        response(34, valid_body, "csv", code="72"),
        response(35, valid_body, "xml", code="72"),
    ]


def _make_chunks() -> list[dict]:
    def make_export_record(description, value, direction="Export") -> dict:
        return {
            "yr": "2019",
            "rg_desc": direction,
            "cmd_desc": description,
            "trade_value": value,
        }

    regular_records = [
        make_export_record(f"Goods {n:02d}", str(10**9 * (n // 2))) for n in range(18)
    ]
    edge_cases = [
        make_export_record("Withheld", "5"),
        make_export_record("Withheld", None),
        make_export_record("Unread", "n/a"),
        make_export_record(None, "3e9"),
    ]
    payloads = [
        (
            "all_data1",
            {
                "records": [
                    *regular_records,
                    regular_records[3],
                    make_export_record("Goods 01", "1", "EXPORT"),
                ]
            },
        ),
        ("all_data1", {"records": [*edge_cases, None]}),
        ("all_data2", {"records": []}),
        ("all_data2", {"records": None}),
        ("all_data2", None),
        ("trial1", {"records": regular_records}),
    ]
    request = {
        "geos": "CIR,DUN,ELM,FAR,GOL",
        "area_ids": "10,13,16,19,22",
        "request_code": "AG2",
    }
    return [
        {"chunk_id": n, "file_name": file, "payload": data, **request}
        for n, (file, data) in enumerate(payloads)
    ]


def _make_code_lists() -> list[dict]:
    areas = [
        (str(4 + 3 * n), country[2])
        for n, country in enumerate(COUNTRIES)
        if country[0] != "BOR"
    ]
    areas += [
        ("0", "World"),
        ("all", "All"),
        ("90", "North Alba"),
        ("91", "Fmr Alba"),
        ("92", "East Bora"),
    ]
    areas += [
        ("93", "West Bora"),
        ("94", "Alba-Goland"),
        ("95", None),
        (None, "Huxia"),
        ("4", "Alba Minor"),
    ]
    commodities = [
        (code, f"{code} - Goods")
        for code in ("01", "1", "27", "2701", "39", "85", "94", "99", "ALL", "TOTAL")
    ]

    def make_page(entries: list[tuple]) -> str:
        return json.dumps(
            {"results": [{"id": code, "text": text} for code, text in entries]}
        )

    pages = [
        ("areas", make_page(areas)),
        ("areas", make_page([("77", "Cut")])[:-2]),
        ("areas", None),
        ("areas", "{}"),
    ]
    pages += [
        ("commodities", make_page(commodities)),
        ("commodities", make_page([("27", None), ("26", None)])),
    ]
    return [
        {"page_id": n, "list_name": name, "body": body}
        for n, (name, body) in enumerate(pages)
    ]


def _make_membership_sheet() -> list[dict]:
    headers = product(YEARS, (*AGREEMENTS, "landlocked"))
    columns = {f"is_{name}_{n}": (year, name) for n, (year, name) in enumerate(headers)}
    members = {
        "gcc": "ALB BOR CIR DUN",
        "efta": "DUN ELM FAR GOL NAM",
        "eu": "CIR DUN",
        "landlocked": "BOR GOL",
    }
    members["nafta"] = members["gcc"]
    sheet = [
        {
            "geo_to_1": "code",
            **{column: f"{year}.0" for column, (year, _) in columns.items()},
            "is_eu_999": "n/a",
        }
    ]
    for n, (code, *_) in enumerate(COUNTRIES):
        member_flag, blank = ("1", "0", "x")[n % 3], (None, "", "  ")[n % 3]
        cells = {
            column: member_flag if code in members.get(name, "") else blank
            for column, (_, name) in columns.items()
        }
        sheet.append({"geo_to_1": code, **cells, "is_eu_999": "1", "is_note": "1"})
    sheet += [{"geo_to_1": "ALB", "is_eu_2": "\t"}, {"geo_to_1": None, "is_gcc_0": "1"}]
    return _add_row_numbers(sheet)[::-1]


def _add_row_numbers(sheet: list[dict]) -> list[dict]:
    return [{"row_no": n, **row} for n, row in enumerate(sheet, start=5)]


def _make_cities_sheet() -> list[dict]:
    capitals = [(name, lat, lon, 1) for _, _, name, lat, lon in COUNTRIES]
    leading_rows = [
        ("Alba", 0.0, 0.0, 2),
        ("Old Bora", math.nan, 1.0, 1),
        ("Old Bora", 1.0, 1.0, 1),
        (None, 1.0, 1.0, 1),
    ]
    trailing_rows = [
        ("Alba", 3.0, 3.0, 1),
        ("DUNMARK", 4.0, 4.0, 1),
        ("Nowhere", 5.0, 5.0, 1),
        ("Zembla", 91.0, 0.0, 1),
    ]
    columns = ("country_etc", "lat", "lon", "capital")
    return _add_row_numbers(
        [
            dict(zip(columns, city, strict=True))
            for city in (*leading_rows, *capitals, *trailing_rows)
        ]
    )


def build_small_world() -> dict[str, list[dict]]:
    """Return the rows of every source table, keyed by table name."""
    rng = np.random.default_rng(7)
    patterns = [
        (iso3, iso2, name.lower().replace("é", "."))
        for iso3, iso2, name, *_ in COUNTRIES
    ]
    patterns += [("ZEM", "ZE", "zembla|^old.?land"), ("BAD", "BD", "?broken")]
    gdp = {
        (c[1], str(year)): 1e9 * (n + 1) * rng.uniform(1, 2)
        for n, c in enumerate(COUNTRIES)
        for year in YEARS
    }
    gdp |= {
        ("AL", "2001"): None,
        ("BO", "2002"): math.nan,
        ("CI", "2003"): 0.0,
        ("DU", "2004"): -1.0,
    }
    gdp |= {("EL", "2005"): math.inf, ("XW", "2001"): 5.0, ("al", "2001"): 5.0}
    gdp |= {("AL", "1999"): 5.0, ("AL", " 2001"): 5.0}
    spreads = [
        (year, c[2], rng.uniform(0.001, 0.05))
        for c in COUNTRIES
        if c[0] != "FAR"
        for year in YEARS[1:]
    ]
    spreads += [(2005, " ALBA (revised)", 0.2), (2005, "Alba", None)]
    spreads += [(2006, "Bora", math.nan), (2007, "Bora", math.inf)]
    spreads += [
        (None, "Alba", 0.1),
        (2001, None, 0.1),
        (2001, "Average", 0.1),
        (1990, "Oldland", -0.1),
    ]
    centroids = [(c[1], c[3] + 1, c[4]) for c in COUNTRIES]
    centroids += [
        ("XN", None, 0.0),
        ("XP", 90.0, 0.0),
        ("XQ", -11.0, -160.0),
        ("ZE", 0.0, 181.0),
        ("BD", math.nan, 0.0),
    ]
    months = [
        (2000, 1),
        (2000, 2),
        (2001, 1),
        (2001, 1),
        (2003, 1),
        (2003, 13),
        (0, 1),
        (None, None),
        (2004, 1),
    ]
    epu_columns = ("goland", "global_index", "mainland_alba", "alba", "st. bora")
    return {
        "trade_records": _make_regular_trade_records(rng)
        + _make_edge_case_trade_records(),
        "api_responses": make_edge_case_responses(),
        "world_chunks": _make_chunks(),
        "code_lists": _make_code_lists(),
        "country_codes": [
            {"iso3": iso3, "iso2": iso2, "name_pattern": pattern}
            for iso3, iso2, pattern in patterns
        ],
        "gdp_indicator": [
            {"iso2c": code, "yr": year, "gdp_value": value}
            for (code, year), value in gdp.items()
        ],
        "centroids": [
            {"country": code, "latitude": lat, "longitude": lon}
            for code, lat, lon in centroids
        ],
        "cities": _make_cities_sheet(),
        "membership_sheet": _make_membership_sheet(),
        "epu_sheet": _add_row_numbers(
            [
                {
                    "yr": year,
                    "mon": month,
                    **{
                        c: rng.choice([None, math.nan, *range(80, 90)])
                        for c in epu_columns
                    },
                }
                for year, month in months
            ]
        ),
        "gpr_sheet": [
            {
                "month_start": date(2000 + n // 2, 1 + n, 1),
                "gpr": 1.0,
                "gprc_alb": cell,
                "gprc_xyz": 0.5,
            }
            for n, cell in enumerate([0.25, 0.75, None, math.nan, 2.0])
        ],
        "cds_sheet": _add_row_numbers(
            [
                {"yr": year, "country": name, "spread": value}
                for year, name, value in spreads
            ]
        ),
    }
