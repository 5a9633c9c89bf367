"""Definitions of the seven gold tables materialized by a refresh."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aftersale.plans.gold import abuse, eligibility, orders, patterns, returns
from aftersale.tables import LazyTables, Tables


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its build function, comment, control total column for reconciliation and lookup key."""

    build: Callable[[Tables], DataFrame]
    comment: str
    control_column: str
    lookup_column: str = "customer_id"


GOLD_TABLES = {
    "customer_orders": GoldTable(
        orders.customer_orders,
        "Order history: a row per order and invoice, with the customer, the payment and a summary of the lines",
        control_column="order_total",
    ),
    "customer_returns": GoldTable(
        returns.customer_returns,
        "Return tracking: a row per return and return parcel, with the product, the order and the status in words",
        control_column="refund_amount",
    ),
    "return_eligibility": GoldTable(
        eligibility.return_eligibility,
        "A row per line of a shipped or delivered order: whether it can still be returned, and why",
        control_column="estimated_refund_amount",
    ),
    "invoice_details": GoldTable(
        orders.invoice_details,
        "A row per invoice line; the amounts of the whole invoice repeat on each of its lines",
        control_column="line_total",
    ),
    "refund_status": GoldTable(
        returns.refund_status,
        "Refund tracking: a row per return, with the refund, the original payment and what happens next",
        control_column="refund_amount",
    ),
    "return_analysis": GoldTable(
        patterns.return_analysis,
        "Return volumes, reasons and costs per category, brand, return window and month",
        control_column="total_refund_cost",
        lookup_column="product_category",
    ),
    "abuse_signals": GoldTable(
        abuse.abuse_signals,
        f"A row per customer with at least {abuse.MIN_RETURNS} returns, rated for return abuse",
        control_column="total_refund_value",
    ),
}


class LazyGold(LazyTables):
    """Gold tables built lazily from ``silver``."""

    def __init__(self, silver: Tables):
        super().__init__(GOLD_TABLES, lambda name: GOLD_TABLES[name].build(silver))
        self.silver = silver


def build_gold(silver: Tables) -> Tables:
    """Build the gold layer lazily from the silver layer."""
    return LazyGold(silver)
