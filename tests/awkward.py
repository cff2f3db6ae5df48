"""Small edge-case extracts that still conform to the source schemas.

All data is synthetic, including the corrupted text. Columns are skewed so that one key holds a third of the
rows, many rows are exact duplicates, and timestamps include ties and daylight saving transitions.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from millrace.sources import schemas
from tests.support import make_arrow_extract

MANUFACTURED_MATERIALS = [
    "M-1",
    *(f"M-{n}" for n in range(2, 14)),
    "m-1",
    " M-1",
    "M‑2",
    "𝐌-3",
    "ﬃ",
    "",
    "#",
    None,
]
PURCHASED_MATERIALS = [
    "P-1",
    *(f"P-{n}" for n in range(2, 16)),
    "M-2",
    "p-1",
    "",
    "#",
    None,
]
ORDERS = [
    "700",
    *(str(41_000_000_000 + n) for n in range(40)),
    "0700",
    "700-R",
    "1" * 19,
    "٧٠٠",
    "",
    "#",
    None,
]
OPERATIONS = [
    "0010",
    "0020",
    "0030",
    "0040",
    "0130",
    "20",
    "0020A",
    "20\n",
    "",
    "#",
    None,
]
OUTSIDE_OPERATIONS = [
    "0020",
    "0030",
    "20",
    "20.0",
    "30.9",
    "Not assigned",
    "not assigned",
    "0020A",
    "1e1",
    "#",
    None,
]
WORK_CENTERS = ["WC-1", "WC-2", "WC-3", "WC-4", "wc-1", "WC-é", "", "#", None]
TEXT_KEYS = [
    "11-1",
    "12-1",
    "13-2",
    "14-1",
    "19-1",
    "21-1",
    "21-2",
    "121-1",
    " 21-1",
    "#",
    None,
]
FISCAL_PERIODS = [
    *(
        f"Period {month:02d} {year}"
        for year in (2022, 2023)
        for month in (1, 3, 4, 8, 12, 13)
    ),
    *(
        "Period 00 1999",
        "Period 3 2023",
        "003.2023",
        "PERIOD 04 2023",
        "Period 04 2023 ",
        "Period\t05\t2023",
    ),
    *("07", "", "#", None),
]
PERIOD_KEYS = [
    *(
        f"{quarter:02d}{year}"
        for year in (2023, 2022, 2021)
        for quarter in (1, 2, 3, 4)
    ),
    *("132022", "041999", "DRAFT", "012022_OLD", "12023", "#", None),
]
PRICES = [
    *(
        "$5.00",
        "5.00",
        "$5.25",
        "$4.75",
        "$6.10",
        "$7.00",
        "$9.50",
        "$0.07",
        "$0.70",
        "$0.0425",
        "$50",
        "$1,234.50",
    ),
    *(
        "$2.675",
        "$0.00",
        "-$5.00",
        " $5.50 ",
        "($5.00)",
        "€5.00",
        "1e3",
        "NaN",
        "*",
        "",
        "#",
        None,
    ),
]
VENDORS = [
    "Acme Co.",
    "ACME CO",
    "Acne Co",
    "Acne Cox",
    "Bolt 精密",
    "Bolt 精",
    "Éclair",
    "éclair",
    "Zinc",
    ".",
    "",
    None,
]
NOTES = [
    *(
        "Mill hub",
        "MILL HUB",
        "Weld tray",
        "QN rework",
        "qn",
        "",
        " padded ",
        '"',
        '""',
        'say "3/8"", then',
        "a\\",
    ),
    *(
        '\\"',
        "a,b",
        "one\ntwo",
        "one\r\ntwo",
        "lone\rreturn",
        "\t検査 🔧",
        "#",
        "null",
        "\\N",
        None,
    ),
]


def write_edge_case_extracts(
    output_dir: Path, empty: bool = False, seed: int = 0
) -> str:
    rng = random.Random(seed)

    def sample_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_timestamp() -> datetime | None:
        start = rng.choice(
            [
                datetime(2022, 1, 1),
                datetime(2022, 11, 6, 1, 30),
                datetime(2023, 3, 12, 2, 30),
            ]
        )
        offset = timedelta(
            hours=12 * sample_skewed(list(range(160))),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        return None if rng.random() < 0.03 else start + offset

    def sample_date() -> date | None:
        return (
            None
            if rng.random() < 0.2
            else date(2022, 1, 1) + timedelta(days=rng.randrange(700))
        )

    def generate_rows(count: int, *column_specs) -> list[tuple]:
        rows = [
            tuple(
                spec() if callable(spec) else sample_skewed(spec)
                for spec in column_specs
            )
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 10) + [rows[0]] * (count // 20)
        rng.shuffle(rows)
        return rows

    amounts = [1.0, 0.25, 2.5, 7.75, 40.0, 0.0, -1.0, None]
    quantities = [10.0, 1.0, 4.0, 25.0, 0.0, -2.0, None]
    units = ["H", "MIN", "h", "HR", "#", None]
    assemblies = MANUFACTURED_MATERIALS[:13]
    bom_edges = [
        (parent, rng.choice(assemblies[n + 1 :]))
        for n, parent in enumerate(assemblies[:-1])
        for _ in range(2)
    ]
    bom_edges += [
        (
            sample_skewed(MANUFACTURED_MATERIALS),
            sample_skewed(PURCHASED_MATERIALS[:15] + PURCHASED_MATERIALS[-3:]),
        )
        for _ in range(90)
    ]
    bom_edges += [
        ("TOP", "L-1"),
        ("L-1", "L-2"),
        ("L-2", "L-1"),
        ("L-2", "MID"),
        ("MID", "S"),
        ("S", "S"),
        ("S", "P-3"),
    ]
    rows_by_layout = {
        schemas.LABOR: generate_rows(
            1500,
            FISCAL_PERIODS,
            MANUFACTURED_MATERIALS,
            NOTES,
            ORDERS,
            OPERATIONS,
            WORK_CENTERS,
            TEXT_KEYS,
            NOTES,
            sample_timestamp,
            quantities,
            *[amounts] * 5,
        ),
        schemas.ROUTING: generate_rows(
            160,
            [*MANUFACTURED_MATERIALS, "NEW-1", "NEW-2"],
            [20, 10, 30, 40, 130, None],
            TEXT_KEYS,
            [10.0, 3.0, 0.0, None],
            [0.5, 0.1, 0.0, None],
            units,
            [30.0, 1.983, 0.0, None],
            units,
        ),
        schemas.BURDEN_RATES: [
            *generate_rows(14, TEXT_KEYS, WORK_CENTERS, [40.0, 55.5, 0.0, None]),
            ("19-1", "WC-4", 0.0),
            (None,) * 3,
        ],
        schemas.OVS_ORDERS: generate_rows(
            900,
            FISCAL_PERIODS,
            MANUFACTURED_MATERIALS,
            OUTSIDE_OPERATIONS,
            NOTES,
            amounts,
            amounts,
        ),
        schemas.QUARTER_CALENDAR: [
            *((f"Q{(month + 2) // 3} 22", 2022, month) for month in range(12, 0, -1)),
            *(
                ("Q1 23", 2023, None),
                ("Q2 23", None, 4),
                ("Q3 23", None, 7),
                ("Q3 23", 2023, 9),
                (None, None, None),
            ),
        ],
        schemas.PURCHASE_HISTORY: generate_rows(
            1200, PERIOD_KEYS, PURCHASED_MATERIALS, PRICES
        ),
        schemas.VENDOR_HISTORY: generate_rows(
            600, [*PERIOD_KEYS, "042019"], PURCHASED_MATERIALS, VENDORS
        ),
        schemas.FRAMES: [("P-2",), ("P-2",), ("032021",), (None,)],
        schemas.EXTRA_EXCLUSIONS: [("P-4",), ("P-2",), ("unknown",), (None,)],
        schemas.COST_OVERRIDES: [("P-5", 99.5), ("P-2", 1.0), ("unknown", 2.0)],
        schemas.BOM_LINES: [
            (
                *edge,
                (
                    2.0
                    if edge[0] not in MANUFACTURED_MATERIALS
                    else sample_skewed([2.0, 0.5, 1.0, 0.0, -1.0, None])
                ),
            )
            for edge in bom_edges
        ],
        schemas.SALES_ORDERS: generate_rows(
            500,
            ORDERS,
            [*MANUFACTURED_MATERIALS, "TOP", "P-1"],
            VENDORS,
            sample_date,
            sample_date,
            sample_date,
            quantities,
            amounts,
        ),
    }
    for layout, rows in rows_by_layout.items():
        columns = " ".join(name for name in layout.columns if name != "row_seq")
        table = make_arrow_extract(layout, columns, rows)
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(
            shuffled.slice(0, 0) if empty else shuffled,
            output_dir / f"{layout.name}.parquet",
        )
    return str(output_dir)
