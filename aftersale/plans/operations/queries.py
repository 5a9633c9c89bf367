"""Back-office reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.plans.operations import (
    audit,
    backlog,
    billing,
    labels,
    parcels,
    reconciliation,
)
from aftersale.shop import open_shop


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's subtotal, tax, shipping and total from its items."""
    return billing.compute_order_totals(
        open_shop(spark, data_dir).silver["order_items"]
    )


def derive_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an invoice for each order, with its number, amounts, due date and document path."""
    return billing.derive_invoices(open_shop(spark, data_dir).silver["orders"])


def payment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from invoice to payment and the days elapsed since each payment."""
    shop = open_shop(spark, data_dir)
    return billing.compute_payment_timing(
        shop.silver["payments"], shop.silver["invoices"], shop.as_of
    )


def overdue_unpaid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past-due invoices with no completed payment."""
    shop = open_shop(spark, data_dir)
    return billing.find_overdue_unpaid_invoices(
        shop.silver["invoices"], shop.silver["payments"], shop.as_of
    )


def shipment_transit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days in transit for each outbound or return parcel."""
    shop = open_shop(spark, data_dir)
    return parcels.compute_transit_days(shop.silver, shop.as_of)


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each return's reason label in the policy table."""
    shop = open_shop(spark, data_dir)
    return labels.label_reasons(shop.silver["returns"], shop.bronze["return_policy"])


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parcel counts, delays and average days to deliver per carrier, leg and month."""
    return parcels.compute_carrier_performance(shipment_transit_days(spark, data_dir))


def stalled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open returns past their SLA and whether each is waiting for the shop, the customer or the carrier."""
    shop = open_shop(spark, data_dir)
    return backlog.find_stalled_returns(shop.silver, shop.as_of)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose items, invoices, payments or refunds do not reconcile, and list the discrepancies."""
    return reconciliation.reconcile_orders(open_shop(spark, data_dir).silver)


def audit_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each return against the policy in effect at request time and report refunds that violated it."""
    shop = open_shop(spark, data_dir)
    return audit.audit_returns(shop.silver, shop.bronze["return_policy"])
