"""Generate a synthetic extract with a wide range of data quality issues.

Values are sampled from small pools to produce duplicate and colliding IDs, tied timestamps and nulls. All malformed
lines and contact details are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from aftersale import codes
from aftersale.plans.support.lookups import LOOKUPS
from aftersale.sources.extract import INPUT_SCHEMAS
from aftersale.sources.feeds import FEEDS, Feed
from tests.builders import make_arrow_table

ROW_COUNTS = {
    "customers": 45,
    "products": 22,
    "orders": 150,
    "order_items": 300,
    "invoices": 120,
    "payments": 200,
    "returns": 260,
    "return_policy": 14,
    "shipping_tracking": 120,
    "support_requests": 900,
    "policy_proposals": 60,
}
NULL_FRACTION = 0.07


def _make_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}-{i}" for i in range(count)] + [f"{prefix.lower()}-1", ""]


CUSTOMERS = _make_ids("CUST", 22)
ORDERS = _make_ids("ORD", 90)
RETURNS = _make_ids("RET", 150)
INVOICE_NUMBERS = [*_make_ids("INV-2026", 5), "INV-26-1", "INV-2026-1\n"]
EMAILS = [f" User{i}@Shop.example" for i in range(40)] + [
    "É@b.c",
    "a@@b.c",
    "a@.c",
    "a@b.c\t",
    "cust-1",
    "",
]
CATEGORIES = [
    "Electronics",
    "Electronics",
    "Clothing",
    "Clothing",
    " pet  SUPPLIES",
    "Élan",
    "ALL",
    "",
]
AMOUNTS = [
    0.0,
    1.005,
    19.99,
    19.99,
    49.995,
    -3.125,
    250.0,
    1234.5,
    2.675,
    1e11,
    float("nan"),
]
DATES = [
    date(2026, 4, 17) - timedelta(days=days_ago)
    for days_ago in (-3, 0, 1, 2, 16, 17, 30, 31, 47, 75, 106, 182, 183, 198)
]
TIMESTAMP_STRINGS = [
    f"{day}{time}"
    for day in DATES
    for time in ("T00:00:00", " 06:00:00", "T23:59:59", "")
] + ["n/a", "2026-02-30"]
TIMESTAMPS = [datetime(2026, 4, day) for day in (1, 2, 12)]
BOOLEAN_VALUES = [True, True, False]

VALUES_BY_COLUMN = {
    "customer_id": CUSTOMERS,
    "customer_ref": [
        *CUSTOMERS,
        " CUST-2 ",
        " ",
        *(email.upper() for email in EMAILS[:8]),
        "é@B.c",
    ],
    "email": EMAILS,
    "phone": [f"+1 (555) 010-{i:04}" for i in range(150)]
    + ["15550100001", "0", "n/a"] * 9,
    "shipping_address": [f"{i} Elm St" for i in range(150)]
    + ["1 ELM ST ", 'The "Old" Mill, Ö\\', " "] * 4,
    "product_id": _make_ids("PROD", 13),
    "product_name": ["Blue Kettle", "KETTLE 100%", "Crème Scarf", "Scarf_2"],
    "search_text": ["kettle", " CRÈME ", "%", "_", " "],
    "order_id": ORDERS,
    "order_item_id": _make_ids("OI", 180),
    "invoice_id": _make_ids("INV", 80),
    "invoice_number": INVOICE_NUMBERS,
    "payment_id": _make_ids("PAY", 60),
    "return_id": RETURNS,
    "tracking_id": _make_ids("TRK", 70),
    "policy_id": _make_ids("POL", 12),
    "record_ref": [f" {ref} " for ref in ORDERS + RETURNS + INVOICE_NUMBERS * 12],
    "status": [*codes.ORDER_STATUSES, "delivered", "delivered", "Shipped"],
    "payment_status": [*codes.PAYMENT_STATUSES, "completed "],
    "return_status": [*codes.RETURN_STATUSES, "lost"],
    "refund_method": [*codes.REFUND_MESSAGES_BY_METHOD, "cheque"],
    "intent": list(LOOKUPS),
    "entry_kind": ["proposal", "review"],
    "review_status": ["approved", "rejected", "implemented", "maybe"],
    "quantity": [1, 1, 2, 3, 0, -1, 2**33],
    "is_final_sale": [False, False, False, True],
    **dict.fromkeys(["category", "product_category"], CATEGORIES),
    **dict.fromkeys(["return_reason", "reason_code"], [*codes.REASON_LABELS, "other"]),
    **dict.fromkeys(
        [
            "order_date",
            "invoice_date",
            "paid_at",
            "requested_at",
            "completed_at",
            "last_update",
        ],
        TIMESTAMP_STRINGS,
    ),
    **dict.fromkeys(["due_date", "estimated_delivery"], [*map(str, DATES), "soon"]),
}
VALUES_BY_TYPE = {
    "string": ["a", "B", "é", ""],
    "double": AMOUNTS,
    "int": [0, 15, 16, 30, 30, 31],
    "boolean": BOOLEAN_VALUES,
    "date": DATES,
    "timestamp": TIMESTAMPS,
}
NON_NULLABLE_COLUMNS = {
    "source_file",
    "file_mod_time",
    "ingested_at",
    "asked_at",
    "entered_at",
    "entry_kind",
    "policy_id",
}
SEQUENTIAL_ID_COLUMNS = {"request_id", "entry_id"}


def write_extract(folder: Path, seed: int, empty: bool = False) -> None:
    rng = random.Random(seed)
    lineage_ddl = ", source_file string, file_mod_time timestamp, ingested_at timestamp"
    schemas = {
        f"raw_{name}": feed.schema + lineage_ddl for name, feed in FEEDS.items()
    } | INPUT_SCHEMAS
    for name, schema in schemas.items():
        rows = (
            _generate_landing_lines(rng)
            if name == "landing_lines"
            else _rows(rng, schema, ROW_COUNTS[name.removeprefix("raw_")])
        )
        table = make_arrow_table(
            schema.replace("timestamp", "timestamp_ntz"), [] if empty else rows
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _rows(rng: random.Random, schema: str, count: int) -> list[dict]:
    def generate_value(name: str, type_name: str, row_index: int) -> object:
        if name in SEQUENTIAL_ID_COLUMNS:
            return row_index
        if name not in NON_NULLABLE_COLUMNS and rng.random() < NULL_FRACTION:
            return None
        return rng.choice(VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[type_name])

    columns = [column.split() for column in schema.split(",")]
    rows = [
        {name: generate_value(name, type_name, i) for name, type_name in columns}
        for i in range(count)
    ]
    return (
        rows
        if columns[0][0] in SEQUENTIAL_ID_COLUMNS
        else rows + rng.sample(rows, count // 10)
    )


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    lines = [("newsletters", "n.json", "{}")]
    for name, feed in FEEDS.items():
        for file_name in ("_first 100%.txt", "a+b/é=1.gz"):
            header = ["", ",".join(feed.columns)] if feed.file_format == "csv" else []
            records = [
                _generate_landing_line(rng, feed, row)
                for row in _rows(rng, feed.schema, ROW_COUNTS[name] // 2)
            ]
            lines += [(name, file_name, text) for text in header + records + header]
    return [
        (7 * i, name, file_name, TIMESTAMPS[0], text)
        for i, (name, file_name, text) in enumerate(lines)
    ]


def _generate_landing_line(rng: random.Random, feed: Feed, row: dict) -> str:
    record = {name: "NaN" if value != value else value for name, value in row.items()}
    corruption_type = rng.randrange(20)
    if corruption_type == 0:
        record[rng.choice(["Order_ID", "source_file"])] = rng.choice(
            [None, 7, 2.5, True, "x"]
        )
    elif corruption_type == 1:
        del record[rng.choice(list(record))]
    elif corruption_type == 2:
        record[rng.choice(list(record))] = rng.choice(["12", "1,5", "1d", 1.5, False])
    if feed.file_format == "csv":
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record.values())
        return buffer.getvalue().removesuffix("\r\n")
    json_line = json.dumps(record)
    return {
        3: json_line[:25],
        4: f"[{json_line}]",
        5: f"{json_line} {json_line}",
        6: " ",
    }.get(corruption_type, json_line)
