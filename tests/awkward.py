"""A small export in which nearly every row is an edge case. All data, including the corrupted text, is synthetic.

The order, customer, product and transaction ids are skewed: each has a hot key in about a third of the transactions.
"""

import random

from tests.support import (
    HEADER,
    make_csv_line,
    make_raw_row,
    make_registry_row,
    make_sale,
    write_parquet,
)
from tillroll import schema

SCHEMAS = {
    "loaded_transactions": schema.TRANSACTIONS,
    "quarantined_rows": schema.QUARANTINE_EXPORT,
    "raw_transactions": schema.RAW_ROWS,
    "landing_files": schema.LANDING_FILES,
    "landing_lines": schema.LANDING_LINES,
    "batch_registry": schema.REGISTRY,
    "registry_updates": schema.REGISTRY_UPDATES,
    "table_partitions": schema.TABLE_PARTITIONS,
    "stored_paths": schema.STORED_PATHS,
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "Pen",
    "pen",
    'a,"b"',
    "\\N",
    "C:\\u0009\\",
    "two\nlines\tand\r",
    "é" * 3000,
    "\uff5e",
    "🌿",
]

_LOADED_BATCH_IDS = [
    "2025-W52",
    "2026-W01",
    "2026-W02",
    "2026-W04",
    "2026-W05",
    "2026-W07",
]
_PRODUCTS = [
    "p1",
    "P1",
    "p2",
    "p3",
    "p4",
    "p5",
    "p6",
    "p 7",
    "\uff5e",
    "🌿",
    "a-product-id-wider-than-its-column",
]
_DATES = [
    "2025-12-28",
    "2025-12-29",
    "2026-01-05",
    "2026-02-30",
    "2027-01-01",
    "2024-02-29",
    "1582-10-10",
]
_MALFORMED_VALUES = [
    None,
    "",
    " ",
    "\t5\x01",
    '""2""',
    '" 2 "',
    "\u00a05",
    "0",
    "-1",
    "+2",
    "1e3",
    "5.",
    "٢",
    "9" * 12,
    "10.01",
]


def write_export(output_dir, tables):
    """Write all export tables as Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    for name, table_schema in SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet", tables.get(name, []), table_schema
        )
    return str(output_dir)


def generate_edge_case_tables(seed=1):
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)
    files, lines = _generate_landing_data(rng)
    return {
        "loaded_transactions": _transactions(rng),
        "quarantined_rows": _generate_quarantined_rows(rng),
        "raw_transactions": _generate_raw_rows(rng),
        "landing_files": files,
        "landing_lines": lines,
        "batch_registry": _REGISTRY,
        "registry_updates": _generate_updates(rng),
        "table_partitions": [
            {"batch_id": batch, "folder_path": "/old"}
            for batch in [*_LOADED_BATCH_IDS[1:], "2026-W06"]
        ],
        "stored_paths": [
            {"stored_path": path, "is_folder": is_folder}
            for path, is_folder in _STORED_PATHS.items()
        ],
    }


_REGISTRY = [
    make_registry_row("2025-W52", input_records=9, clean_records=7, rejected_records=2),
    make_registry_row("2026-W01", end_time=""),
    make_registry_row("2026-w01", end_time=None, error_message=None),
    make_registry_row("2026-W02", "FAILED", rejected_records=3),
    make_registry_row("2026-W03", clean_records=5),
    make_registry_row("2026-W05"),
    make_registry_row("2026-W06", "success"),
    make_registry_row("2026-W07", "RUNNING", end_time="-"),
    make_registry_row("2026-W08", ""),
    make_registry_row("2026-W30", "FAILED", input_records=4),
]

_STORED_PATHS = {
    **{
        f"/lake/clean/{batch}": True
        for batch in ("2025-W52", "2026-W01", "2026-W02", "2026-W03", "2026-W07")
    },
    "/lake/clean/2026-W04.bak": True,
    "/lake/clean/2026-W05": False,
    "/lake/reports/weekly/2026-W01/weekly_summary.txt": False,
    "/lake/reports/weekly/2025-W52.staging/weekly_summary.txt": False,
    "/lake/reports/evaluation/2025-W52/evaluation.csv": False,
    "/lake/reports/recommendations/2025-W52/recommendations.txt": False,
}


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _make_ids(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def _transactions(rng):
    rows = [
        make_sale(
            batch_id=_skewed_choice(rng, "2026-W01", _LOADED_BATCH_IDS),
            order_id=_skewed_choice(rng, "unknown", _make_ids("o", 25)),
            transaction_id=_skewed_choice(rng, "0", _make_ids("t", 900)),
            customer_id=_skewed_choice(rng, "GUEST", _make_ids("c", 40)),
            transaction_date=rng.choice(_DATES),
            product_id=_skewed_choice(rng, "p1", _PRODUCTS * 4 + _make_ids("rare", 12)),
            quantity=rng.choice([1, 2, 2**31 - 1]),
            total_amount=rng.choice(
                [0.005, 0.1, 1.005, 2.675, 19.99, 20.0, 12345678.9]
            ),
            customer_age=rng.choice([None, -3, 999]),
            rating=rng.choice([None, 0.0, 1.0, 3.5, 5.0, 77.0]),
            **{
                name: rng.choice(TEXTS)
                for name in ("category", "payment_method", "city", "customer_gender")
            },
            product_name=_skewed_choice(rng, rng.choice(TEXTS), ["Pen"]),
            order_status=rng.choice(
                [
                    *TEXTS[:3],
                    "Completed",
                    "Shipped",
                    "Cancelled",
                    "Returned",
                    "returned",
                ]
            ),
        )
        for _ in range(600)
    ]
    single_item_orders = [
        make_sale(batch_id="2026-W09", order_id=order, product_id="voucher")
        for order in _make_ids("o", 3)
    ]
    return rows + rows[:30] + single_item_orders


def _generate_raw_fields(rng):
    """Generate the fields of a raw row, with up to two set to malformed values."""
    fields = {
        "order_id": _skewed_choice(rng, "order_id", _make_ids("o", 9)),
        "transaction_id": _skewed_choice(
            rng, "0", [*_make_ids("t", 30), " t1\t", "T1"]
        ),
        "product_id": rng.choice(_PRODUCTS),
        "product_name": rng.choice(
            [text for text in TEXTS if "\n" not in (text or "")]
        ),
        "transaction_date": rng.choice([*_DATES, "2026-13-01"]),
        "customer_age": rng.choice(["34", "", "old", "9" * 12]),
        "rating": rng.choice(["4.5", "0", "", "4."]),
    }
    return fields | {
        name: rng.choice(_MALFORMED_VALUES)
        for name in rng.sample(schema.FIELDS, rng.randrange(3))
    }


def _generate_raw_rows(rng):
    rows = [
        make_raw_row(
            batch_id=rng.choice(["2026-W02", "2026-W03", "2026-W10"]),
            **_generate_raw_fields(rng),
        )
        for _ in range(400)
    ]
    rows += [
        {"batch_id": "2026-W04"},
        make_raw_row(
            batch_id="2026-W10", order_id="ORDER_ID", transaction_id=" transaction_id\t"
        ),
        make_raw_row(
            batch_id="2026-W11", order_id="order_id", transaction_id="transaction_id"
        ),
    ]
    row_numbers = rng.sample(range(-100, 10**12, 997), len(rows))
    return [
        {**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers, strict=True)
    ]


def _generate_landing_data(rng):
    def generate_lines(count):
        lines = [make_csv_line(**_generate_raw_fields(rng)) for _ in range(count)]
        truncated_lines = [line[: rng.randrange(len(line))] for line in lines[:8]]
        return [
            *lines,
            *truncated_lines,
            "",
            HEADER.upper(),
            '"order_id","transaction_id"',
            f"{lines[0]},x,y",
            "# end",
        ]

    lines_by_path = {
        "/lake/raw/2026-W01/again.csv": [HEADER, *generate_lines(3)],
        "/lake/raw/2026-W02/b.csv": [HEADER, *generate_lines(60)],
        "/lake/raw/2026_w2.csv": [f"\ufeff{HEADER}", *generate_lines(60)],
        "/lake/raw/2026-W02/a.csv": [HEADER, *generate_lines(60)],
        "/lake/raw/2026-W05/again.csv": [HEADER, *generate_lines(3)],
        "/lake/raw/2026-W07/nothing_valid.csv": [
            HEADER,
            " ",
            make_csv_line(quantity="0"),
        ],
        "/lake/raw/2026-W08/week.csv": [HEADER, *generate_lines(60)],
        "/lake/raw/2026-W12/week.csv": [HEADER, *generate_lines(60)],
        "/lake/raw/2026-W13/only_headers.csv": [HEADER, HEADER],
        "/lake/raw/2026-W12/empty.csv": [],
        "/lake/raw/2026-W12/short.csv": [HEADER, "", make_csv_line()],
        "/lake/raw/2026-W12/headless.csv": generate_lines(3),
        "/lake/raw/2026-W12/../week.csv": [HEADER, make_csv_line()],
        "/lake/raw/2026-W12/week.csv\n": [HEADER, make_csv_line()],
        "/lake/raw/2026-W12/2026-W14.csv": [HEADER, make_csv_line()],
        "/lake/raw/": [HEADER, make_csv_line()],
        "": [HEADER, make_csv_line()],
    }
    files = [
        {"file_id": file_id, "file_path": path}
        for file_id, path in enumerate(lines_by_path)
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(
            [*lines_by_path.values(), ["a line of a file that is not listed"]]
        )
        for line_no, text in enumerate(file_lines, 1)
    ]
    return files, rng.sample(lines, len(lines))


def _generate_quarantined_rows(rng):
    return [
        {
            "batch_id": rng.choice(["2026-W01", "2026-W03", "2026-W04"]),
            "reject_kind": rng.choice(
                ["invalid", "duplicates", "duplicates", "Invalid"]
            ),
            "transaction_id": _skewed_choice(
                rng, "0", [None, "", " t1", *_make_ids("t", 20)]
            ),
        }
        for _ in range(90)
    ]


def _generate_updates(rng):
    rows = [
        make_registry_row(
            rng.choice(["2026-W01", "2026-w01", "2026-W40"]),
            rng.choice(["RUNNING", "FAILED", "SUCCESS"]),
            update_no=update_no,
            input_records=update_no,
            error_message=rng.choice(TEXTS),
        )
        for update_no in range(20)
    ]
    return rng.sample(rows + rows[::3], len(rows + rows[::3]))
