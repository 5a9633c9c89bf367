"""Billing transformations: order totals, invoices, payment timing and overdue invoices."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    lit,
    split_part,
    when,
)

from aftersale.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum, coalesce_zero
from aftersale.functions.display import concat_phrase
from aftersale.functions.periods import as_of_date
from aftersale.operators.joins import skew_safe_left_join, join_lookup
from aftersale.operators.shapes import select_columns

TAX_RATE = Decimal("0.08")
SHIPPING_FEE = Decimal("5.99")
FREE_SHIPPING_THRESHOLD = Decimal("50")
PAYMENT_TERM_DAYS = 30
INVOICE_SERIES = "2025"


def compute_order_totals(
    order_items: DataFrame,
    tax_rate: Decimal = TAX_RATE,
    shipping_fee: Decimal = SHIPPING_FEE,
    free_shipping_threshold: Decimal = FREE_SHIPPING_THRESHOLD,
) -> DataFrame:
    """Compute each order's subtotal, tax, shipping and total from its items. Null line totals count as zero."""
    subtotal = col("subtotal")
    tax = (subtotal * lit(tax_rate)).cast(MONEY_TOTAL_TYPE)
    shipping = (
        when(subtotal < lit(free_shipping_threshold), lit(shipping_fee))
        .otherwise(0)
        .cast("decimal(10,2)")
    )
    total = (subtotal + tax + shipping).cast(MONEY_TOTAL_TYPE)
    return (
        order_items.groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            coalesce_zero(money_sum("line_total")).alias("subtotal"),
        )
        .withColumns(
            {"tax_amount": tax, "shipping_cost": shipping, "total_amount": total}
        )
    )


def derive_invoices(
    orders: DataFrame, term_days: int = PAYMENT_TERM_DAYS, series: str = INVOICE_SERIES
) -> DataFrame:
    """Derive an invoice for each order. Invoices reuse the order's serial number, so reruns are idempotent."""
    serial_number = split_part("order_id", lit("-"), lit(2))
    return orders.select(
        concat_phrase("INV-", serial_number).alias("invoice_id"),
        "order_id",
        "customer_id",
        concat_phrase(f"INV-{series}-", serial_number).alias("invoice_number"),
        col("order_date").alias("invoice_date"),
        (col("total_amount") - col("tax_amount") - col("shipping_cost"))
        .cast("decimal(14,2)")
        .alias("subtotal"),
        col("tax_amount").alias("tax"),
        col("shipping_cost").alias("shipping"),
        col("total_amount").alias("total"),
        date_add("order_date", term_days).alias("due_date"),
        concat_phrase("/invoices/", col("order_id"), "/invoice.pdf").alias("pdf_url"),
    )


def compute_payment_timing(
    payments: DataFrame, invoices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the calendar days from invoice to payment and from payment to ``as_of`` for each payment."""
    return skew_safe_left_join(
        payments, select_columns(invoices, "invoice_id", "invoice_date"), "invoice_id"
    ).select(
        "payment_id",
        "invoice_id",
        "payment_status",
        "paid_at",
        "invoice_date",
        datediff(as_of_date(as_of), "paid_at").alias("days_since_payment"),
        datediff("paid_at", "invoice_date").alias("days_to_payment"),
    )


def find_overdue_unpaid_invoices(
    invoices: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Find past-due invoices with no completed payment. The ``is_overdue`` column, by contrast, only checks the date."""
    status = col("payment_status")
    payment_summary = payments.groupBy("invoice_id").agg(
        bool_or(status == "completed").alias("settled"),
        bool_or(status == "pending").alias("pending"),
        count_distinct(when(status == "failed", col("payment_id"))).alias("failures"),
    )
    past_due = invoices.filter(col("due_date") < as_of_date(as_of))
    return (
        join_lookup(past_due, payment_summary, "invoice_id", "left")
        .filter("settled IS NOT TRUE")
        .select(
            "invoice_id",
            "invoice_number",
            "order_id",
            "customer_id",
            "total",
            "due_date",
            datediff(as_of_date(as_of), "due_date").alias("days_overdue"),
            coalesce_zero("failures").alias("failed_attempts"),
            coalesce("pending", lit(False)).alias("has_pending_payment"),
        )
    )
