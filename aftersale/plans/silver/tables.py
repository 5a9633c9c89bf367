"""Definitions of the eight silver tables and their twelve drop rules.

Values that cannot be cast become null; a row is dropped only if it fails a rule. Only the customers feed is deduplicated
to the latest record per key. All other feeds retain duplicate rows and ids from the source.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    lit,
    right,
    timestamp_diff,
    when,
)

from aftersale import codes
from aftersale.functions.convert import parse_date, to_money, parse_timestamp
from aftersale.functions.display import map_code_to_text
from aftersale.functions.periods import as_of_timestamp, as_of_date
from aftersale.functions.text import normalize_text
from aftersale.operators.expectations import Rule, filter_valid
from aftersale.operators.latest import get_latest_per_key
from aftersale.tables import LazyTables, Tables

PHONE_MASK = "***-***-"

Columns = list[Column | str]


@dataclass(frozen=True)
class SilverTable:
    """Specification for transforming a bronze feed into a silver table."""

    name: str
    feed: str
    key: str
    comment: str
    columns: Callable[[datetime], Columns]
    rules: tuple[Rule, ...]
    version_order: tuple[str, ...] = ()

    def candidates(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows to validate: the latest per key if ``version_order`` is set, otherwise all rows.

        Deduplication runs before validation, so an invalid latest version drops the key with no fallback to an older one.
        """
        return (
            get_latest_per_key(bronze_df, self.key, self.version_order)
            if self.version_order
            else bronze_df
        )

    def clean(self, candidates: DataFrame, as_of: datetime) -> DataFrame:
        """Drop rows that fail a rule and transform the rest. Also supports streaming DataFrames."""
        return filter_valid(candidates, self.rules).select(
            *self.columns(as_of), "ingested_at"
        )

    def build(self, bronze_df: DataFrame, as_of: datetime) -> DataFrame:
        return self.clean(self.candidates(bronze_df), as_of)


def _customer_columns(_as_of: datetime) -> Columns:
    return [
        "customer_id",
        "customer_name",
        normalize_text("email").alias("email"),
        concat(lit(PHONE_MASK), right("phone", lit(4))).alias("phone_masked"),
        "shipping_address",
        "billing_address",
        "signup_date",
        "loyalty_tier",
        "region",
    ]


def _product_columns(_as_of: datetime) -> Columns:
    return [
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        to_money("price", 10).alias("price"),
        "sku",
        "return_window_days",
        "is_returnable",
    ]


def _order_columns(as_of: datetime) -> Columns:
    placed_at = parse_timestamp("order_date")
    return [
        "order_id",
        "customer_id",
        placed_at.alias("order_date"),
        "status",
        to_money("total_amount", 12).alias("total_amount"),
        to_money("shipping_cost", 10).alias("shipping_cost"),
        to_money("tax_amount", 10).alias("tax_amount"),
        "channel",
        datediff(as_of_date(as_of), placed_at).alias("days_since_order"),
    ]


def _order_item_columns(_as_of: datetime) -> Columns:
    # Use the raw amounts: rounding the price first would multiply its rounding error by the quantity.
    line_total = col("quantity") * col("unit_price") - coalesce(
        "discount_amount", lit(0.0)
    )
    return [
        "order_item_id",
        "order_id",
        "product_id",
        col("quantity").try_cast("int").alias("quantity"),
        to_money("unit_price", 10).alias("unit_price"),
        to_money("discount_amount", 10).alias("discount_amount"),
        to_money(line_total, 12).alias("line_total"),
        "item_status",
    ]


def _invoice_columns(as_of: datetime) -> Columns:
    due_date = parse_date("due_date")
    return [
        "invoice_id",
        "order_id",
        "customer_id",
        "invoice_number",
        parse_timestamp("invoice_date").alias("invoice_date"),
        to_money("subtotal", 12).alias("subtotal"),
        to_money("tax", 10).alias("tax"),
        to_money("shipping", 10).alias("shipping"),
        to_money("total", 12).alias("total"),
        due_date.alias("due_date"),
        "pdf_url",
        coalesce(due_date < as_of_date(as_of), lit(False)).alias("is_overdue"),
    ]


def _payment_columns(_as_of: datetime) -> Columns:
    return [
        "payment_id",
        "invoice_id",
        "order_id",
        "payment_method",
        "payment_status",
        "transaction_ref",
        to_money("amount", 12).alias("amount"),
        parse_timestamp("paid_at").alias("paid_at"),
    ]


def _return_columns(as_of: datetime) -> Columns:
    requested_at = parse_timestamp("requested_at")
    completed_at = parse_timestamp("completed_at")
    # Check the raw column so an unparseable completion time gives a null duration instead of counting as still open.
    end_time = when(col("completed_at").isNull(), as_of_timestamp(as_of)).otherwise(
        completed_at
    )
    whole_hours = timestamp_diff("HOUR", requested_at, end_time).cast("decimal(10,0)")
    return [
        "return_id",
        "order_id",
        "customer_id",
        "order_item_id",
        "product_id",
        "return_reason",
        coalesce(
            map_code_to_text("return_reason", codes.REASON_LABELS), "return_reason"
        ).alias("reason_label"),
        "return_status",
        to_money("refund_amount", 12).alias("refund_amount"),
        "refund_method",
        requested_at.alias("requested_at"),
        completed_at.alias("completed_at"),
        (whole_hours / 24).cast("decimal(10,1)").alias("days_in_process"),
    ]


def _shipping_columns(as_of: datetime) -> Columns:
    estimated_delivery = parse_date("estimated_delivery")
    is_delayed = (estimated_delivery < as_of_date(as_of)) & (
        col("status") != "delivered"
    )
    return [
        "tracking_id",
        "order_id",
        "return_id",
        "carrier",
        "tracking_number",
        "status",
        estimated_delivery.alias("estimated_delivery"),
        parse_timestamp("last_update").alias("last_update"),
        coalesce(is_delayed, lit(False)).alias("is_delayed"),
    ]


_TABLES = (
    SilverTable(
        name="customers",
        feed="customers",
        key="customer_id",
        comment="The newest version of each customer, with a normalised email and a masked phone number",
        columns=_customer_columns,
        rules=(
            Rule.present("valid_customer_id", "customer_id"),
            Rule.present("valid_email", "email"),
        ),
        version_order=("ingested_at", "source_file", "customer_name", "email"),
    ),
    SilverTable(
        name="products",
        feed="products",
        key="product_id",
        comment="The catalog, with exact prices",
        columns=_product_columns,
        rules=(Rule.present("valid_product_id", "product_id"),),
    ),
    SilverTable(
        name="orders",
        feed="orders",
        key="order_id",
        comment="Orders with a known status, and their age on the day of the refresh",
        columns=_order_columns,
        rules=(
            Rule.present("valid_order_id", "order_id"),
            Rule.one_of("valid_status", "status", codes.ORDER_STATUSES),
        ),
    ),
    SilverTable(
        name="order_items",
        feed="order_items",
        key="order_item_id",
        comment="Order lines and their totals",
        columns=_order_item_columns,
        rules=(Rule.present("valid_item", "order_item_id", "order_id"),),
    ),
    SilverTable(
        name="invoices",
        feed="invoices",
        key="invoice_id",
        comment="Invoices, flagged once their due date has passed",
        columns=_invoice_columns,
        rules=(Rule.present("valid_invoice", "invoice_id", "order_id"),),
    ),
    SilverTable(
        name="payments",
        feed="payments",
        key="payment_id",
        comment="Payment attempts and refunds with a known status",
        columns=_payment_columns,
        rules=(
            Rule.present("valid_payment", "payment_id"),
            Rule.one_of("valid_pay_status", "payment_status", codes.PAYMENT_STATUSES),
        ),
    ),
    SilverTable(
        name="returns",
        feed="returns",
        key="return_id",
        comment="Returns with a known status, their reason in words and their time in process",
        columns=_return_columns,
        rules=(
            Rule.present("valid_return", "return_id", "order_id"),
            Rule.one_of("valid_ret_status", "return_status", codes.RETURN_STATUSES),
        ),
    ),
    SilverTable(
        name="shipping",
        feed="shipping_tracking",
        key="tracking_id",
        comment="Outbound and return parcels, flagged when they are late",
        columns=_shipping_columns,
        rules=(Rule.present("valid_tracking", "tracking_id"),),
    ),
)

SILVER_TABLES = {table.name: table for table in _TABLES}


def build_silver(bronze: Tables, as_of: datetime) -> Tables:
    """Lazily build the silver layer from bronze, using the same ``as_of`` for all tables."""
    return LazyTables(
        SILVER_TABLES,
        lambda name: SILVER_TABLES[name].build(bronze[SILVER_TABLES[name].feed], as_of),
    )
