"""Builders for small test inputs. All people, addresses and numbers in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftersale import Shop
from aftersale.sources.feeds import FEEDS
from aftersale.tables import LazyTables

TODAY = datetime(2026, 4, 17, tzinfo=UTC)
INGESTED_AT = datetime(2026, 4, 16, tzinfo=UTC)

# One consistent purchase and its return. Tests override only the fields that differ from these defaults.
DEFAULT_ROWS = {
    "customers": {
        "customer_id": "C1",
        "customer_name": "Ada",
        "email": "ada@shop.example",
    },
    "products": {
        "product_id": "P1",
        "product_name": "Blue Kettle",
        "category": "Kitchen",
        "subcategory": "Kettle",
        "brand": "Acme",
        "return_window_days": 30,
    },
    "orders": {
        "order_id": "ORD-1",
        "customer_id": "C1",
        "order_date": "2026-04-01T09:00:00",
        "status": "delivered",
        "total_amount": 100.0,
    },
    "order_items": {
        "order_item_id": "L1",
        "order_id": "ORD-1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 100.0,
    },
    "invoices": {
        "invoice_id": "I1",
        "order_id": "ORD-1",
        "customer_id": "C1",
        "invoice_number": "INV-2026-1",
        "invoice_date": "2026-04-01T10:00:00",
        "total": 100.0,
        "due_date": "2026-05-01",
    },
    "payments": {
        "payment_id": "Y1",
        "invoice_id": "I1",
        "order_id": "ORD-1",
        "payment_status": "completed",
        "amount": 100.0,
        "paid_at": "2026-04-01T11:00:00",
    },
    "returns": {
        "return_id": "RET-1",
        "order_id": "ORD-1",
        "customer_id": "C1",
        "order_item_id": "L1",
        "product_id": "P1",
        "return_reason": "DEFECTIVE",
        "return_status": "requested",
        "refund_amount": 100.0,
        "requested_at": "2026-04-10T09:00:00",
    },
    "return_policy": {
        "product_category": "Kitchen",
        "return_window_days": 30,
        "restocking_fee_pct": 0,
    },
    "shipping_tracking": {
        "tracking_id": "T1",
        "order_id": "ORD-1",
        "status": "delivered",
    },
}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_bronze_df(
    spark: SparkSession, feed: str, overrides: Iterable[dict]
) -> DataFrame:
    lineage = {
        "source_file": "a",
        "file_mod_time": INGESTED_AT,
        "ingested_at": INGESTED_AT,
    }
    return table(
        spark,
        FEEDS[feed].bronze_schema,
        [DEFAULT_ROWS[feed] | lineage | override for override in overrides],
    )


def make_shop(spark: SparkSession, **feeds: list[dict]) -> Shop:
    """Build a Shop from per-feed row overrides. Unspecified feeds get a single default row."""
    return Shop.from_bronze(
        LazyTables(
            FEEDS, lambda name: make_bronze_df(spark, name, feeds.get(name, [{}]))
        ),
        TODAY,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as scalars for a single column. Nulls sort first and timestamps are UTC."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_feed_file(
    landing_dir: Path, feed: str, file_name: str, lines: Iterable[str | dict]
) -> Path:
    """Write a file to the landing zone. Each dict is merged into the feed's default row and serialized as JSON."""
    path = landing_dir / feed / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(DEFAULT_ROWS[feed] | line)
        for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")
    return path


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def remove_last_commit(checkpoint_location: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = local_path(checkpoint_location) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. After an action, this is the plan that was actually executed."""
    return df._jdf.queryExecution().executedPlan().toString()
