"""Queries for the gold tables of a data directory and their enriched variants, which are computed on demand."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.plans.gold import (
    abuse,
    eligibility,
    linked_accounts,
    orders,
    patterns,
    payments,
)
from aftersale.shop import open_shop


def latest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the latest completed or pending payment for each invoice."""
    return payments.get_latest_payment(open_shop(spark, data_dir).silver["payments"])


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the order history: each order with its customer, invoice, payment and item totals."""
    return open_shop(spark, data_dir).gold["customer_orders"]


def customer_orders_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the order history with items nested in an array, so an order can be served as a single record."""
    shop = open_shop(spark, data_dir)
    return orders.nest_line_items(shop.gold["customer_orders"], shop.silver)


def invoice_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get each invoice line item with its customer, product, invoice amounts and payment."""
    return open_shop(spark, data_dir).gold["invoice_details"]


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get each return with its customer, product, order, order item, shipment and status description."""
    return open_shop(spark, data_dir).gold["customer_returns"]


def refund_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get each return with its refund, original payment and refund timeline message."""
    return open_shop(spark, data_dir).gold["refund_status"]


def return_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the current return eligibility and reason for each item of a shipped or delivered order."""
    return open_shop(spark, data_dir).gold["return_eligibility"]


def policy_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return eligibility under the category's policy: final sales, fallback windows, prior returns and fees."""
    shop = open_shop(spark, data_dir)
    return eligibility.apply_return_policy(
        shop.gold["return_eligibility"],
        shop.bronze["return_policy"],
        shop.silver["returns"],
    )


def return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get return volumes, reasons, cost and processing time by category, brand, return window and month."""
    return open_shop(spark, data_dir).gold["return_analysis"]


def return_analysis_with_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return analysis with each category's policy terms and the mean days from order to request."""
    shop = open_shop(spark, data_dir)
    return patterns.return_analysis_with_policy(
        shop.silver, shop.bronze["return_policy"]
    )


def abuse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the return abuse risk of customers with three or more returns."""
    return open_shop(spark, data_dir).gold["abuse_signals"]


def abuse_signals_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abuse signals with counts of very recent requests and each customer's returned categories."""
    return abuse.abuse_signals_extended(open_shop(spark, data_dir).silver)


def linked_account_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group-level return abuse risk for accounts that share an email, phone or address."""
    shop = open_shop(spark, data_dir)
    return linked_accounts.linked_account_abuse(shop.bronze["customers"], shop.silver)
