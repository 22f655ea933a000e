"""Small tables sampled from a few edge-case values to produce many nulls, ties and duplicates.

All data is synthetic, and much of it is deliberately invalid.
"""

import json
import math
import random
from datetime import date, datetime
from decimal import Decimal

from reportflow.schemas import RECORD_COLUMNS
from reportflow.specs import GAS, OIL
from tests.builders import make_delivery, sheet_rows
from tests.compare import write_table

SOURCES = [OIL.source_name, GAS.source_name]
NAMES = ["A", "A", "B", "B", "a", " A", "Stra\xdfe", "", "\u2003\x1c", "\u200b", None]
NAMES += ["\U0001f6e2" * 200, "L" * 201]
DATES = ["2024-01-01"] * 4 + [
    "2023-01-01",
    "2024-01-01T00:00:00",
    "2024-01-01 23:59:59",
]
DATES += [
    "1900-01-01",
    "2100-12-31",
    "1899-12-31",
    "0001-01-01",
    "1582-10-10",
    "2024-02-30",
    None,
]
VOLUMES = [
    "5",
    "5.0",
    "2.675",
    "0.005",
    " 1e3\t",
    "-0",
    "7.",
    "9999999999999.99",
    "1e-400",
]
VOLUMES += ["9999999999999.995", "+INF", "-1", "1d", "NaN", "", None]
LABELS = [
    "Light",
    "light ",
    "Gas",
    "Gasa",
    "gasa",
    "Lighta",
    "Total",
    "Total",
    "Tight\xa0oil",
]
LABELS += ["Heavy", "Sour", "\u2003", "L" * 201, 7, None, {"text": None, "num": 1.0}]
YEARS = [2021, 2022, 2023, 2023.7, " 2024 ", "+2025", 1900, 2100] * 2
YEARS += [1899, 1e300, "9" * 30, "2023.0", math.inf, None]
NUMBERS = [
    1,
    1,
    2,
    0.002675,
    0.000125,
    0.000015,
    " 1.5 ",
    0,
    -0.0,
    -1e-9,
    -1,
    9e9,
    1e10,
    math.inf,
]
NUMBERS += [
    "-inf",
    "2f",
    math.nan,
    None,
    {"text": None},
    {"text": "3", "num": math.nan},
]
DETAILS = ['{"field_name": "A", "operator": "B", "volume_m3": NaN}'] * 3
DETAILS += [
    json.dumps({"field_name": "\xc9\n", "volume_m3": v})
    for v in (-math.inf, " 7.", 2.5)
]
DETAILS += [
    '{"operator": 5, "Field_Name": "A", "volume_m3": true}',
    " {} ",
    "[]",
    "null",
    "",
]
DETAILS += ['{"field_name": "A"', '{"field_name": "A"} x', "{'field_name': 'A'}", None]
# 02:30 on 10 March 2024 falls in the DST gap of the test time zone.
TIMES = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3)] + [
    datetime(2023, 5, 5, 0, 0, 0, 1)
]
TIMES += [datetime(2024, 1, 1), datetime(2025, 12, 1), datetime(2025, 12, 31)]


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    pick = rng.choice

    def pick_or_null(values):
        return pick([*values, None])

    def make_run_result():
        counters = [pick_or_null([0, 1, 2, 3]) for _ in range(3)]
        error_rate = pick_or_null(
            [Decimal(text) for text in ("0", "0", "0", "0.1", "0.1001", "0.9")]
        )
        message = pick_or_null(
            ["", " \n", "Row 12 of 'a''b' in 'c", "Row 7 of 'x1''' in 'c\r\nat 3"]
        )
        return *counters, error_rate, message

    def make_grid(spec):
        title = pick(
            [[spec.title_marker]] * 6
            + [spec.title_marker.split(), ["Table", None, "S"]]
        )
        body = [
            [pick(LABELS), *rng.choices(NUMBERS, k=rng.randint(0, 5))] for _ in range(9)
        ]
        body.insert(rng.randint(0, 30), [f"\xa0{spec.stop_prefix.upper()} "])
        rows = [
            [spec.stop_prefix],
            title,
            [pick_or_null(["Stream"]), *rng.choices(YEARS, k=4)],
            [],
            *body,
        ]
        return rows[pick([0, 1]) : pick([0, 2, 4, 9, *[99] * 9])]

    def make_production_rows():
        dates = [
            date(year, 1, 1) for year in (1900, 1904, *range(2014, 2026), 2100, 2101)
        ]
        volumes = [
            Decimal(text) for text in ("0", "-5", "0.05", "5", "5", "5", "5.01", "500")
        ]
        return [
            (row_id, pick_or_null(["A", "A", "LIGHT SWEET", ""]), pick(NAMES[:11]))
            + (pick_or_null([*dates, date(2021, 12, 31)]), pick_or_null(volumes))
            + (pick_or_null(["AB", "ab"]), pick_or_null(TIMES))
            for row_id in rng.sample(range(-50, 10**12), 400)
        ]

    specs = {doc_id: pick([OIL, GAS]) for doc_id in range(-3, 90)}
    statuses = [
        "success",
        "success",
        "success",
        "failed",
        "failed",
        "running",
        "Failed",
        "",
    ]
    events = [
        (
            n,
            rng.randint(190, 230),
            pick(["start", "finish", "ping"]),
            pick(TIMES),
            pick_or_null(SOURCES),
        )
        + (pick_or_null(statuses), *make_run_result())
        for n in range(150)
    ]
    aliases = [{"label": "Light", "replacement": r} for r in (None, "Heavy", "Sour")]
    aliases += [
        None,
        {"label": "Heavy", "replacement": ""},
        {"label": "", "replacement": "Blank"},
    ]
    rename_dates = [date(2020, 1, 1), date(1960, 1, 1)]
    tables = {
        "workbooks": [
            make_delivery(n, pick_or_null([b"", b"a", b"b"]), delivered_at=pick(TIMES))
            for n in range(20)
        ],
        "sheets": [
            (
                n,
                pick([spec.source_name] * 9 + ["coal"]),
                pick_or_null("PPPPp"),
                pick_or_null(TIMES),
                pick(TIMES),
            )
            for n, spec in specs.items()
            if n != 5
        ],
        "sheet_rows": [
            row
            for n, spec in specs.items()
            for row in sheet_rows(n, make_grid(spec))
            if rng.random() < 0.95
        ],
        "report_specs": [
            ("plain", OIL.source_name, OIL.title_marker, OIL.stop_prefix, 1000.0, None),
            ("aliased", OIL.source_name, "Table S", None, 1.0, aliases),
            ("nothing", GAS.source_name, "e nan S", "total", 0.0, []),
            ("inverted", GAS.source_name, GAS.title_marker, "Total", -0.5, []),
            ("literal", "coal", "Table.S", ".*", 1.0, []),
        ],
        "record_batches": [
            (n, pick(SOURCES), [None, *RECORD_COLUMNS[pick([0] * 9 + [1, 4]) :]])
            for n in range(40)
        ],
        "raw_records": [
            (
                row_id,
                pick([rng.randint(3, 44), 7]),
                pick(SOURCES),
                pick(NAMES),
                pick(NAMES),
            )
            + (
                pick(DATES),
                pick(VOLUMES),
                pick_or_null(['"quoted"\n']),
                pick_or_null(TIMES),
            )
            for row_id in rng.sample(range(-(10**15), 10**15), 1500)
        ],
        "oil_production": make_production_rows(),
        "gas_production": make_production_rows(),
        "operator_aliases": [
            (
                pick("ABCDEFGHIJa"),
                pick_or_null("ABCDEFGHIJKLM"),
                pick_or_null(rename_dates),
            )
            for _ in range(25)
        ]
        + [("X", "Y", None), ("Y", "X", None), ("W", "X", None)],
        "etl_runs": [
            (
                n,
                pick([*SOURCES, *SOURCES, f"feed {n % 9}"]),
                pick_or_null(TIMES),
                pick_or_null(TIMES),
            )
            + (pick(statuses), *make_run_result())
            for n in rng.sample(range(200), 180)
        ],
        "run_events": events + rng.sample(events, 30),
        "quality_issues": [
            (
                n * 3,
                pick_or_null([rng.randint(0, 220), rng.randint(0, 9)]),
                pick(SOURCES),
                pick_or_null("012"),
            )
            + (pick(["invalid_volume", ""]), pick(DETAILS), pick_or_null(TIMES))
            for n in range(500)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows[::2])
        write_table(data_dir, name, rows[1::2])
    return str(data_dir)
