"""Silver table queries for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.shop import open_shop


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, with a normalized email and a masked phone number."""
    return open_shop(spark, data_dir).silver["customers"]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have an id, with prices cast to decimal."""
    return open_shop(spark, data_dir).silver["products"]


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders that have an id and a valid status, with their age in days."""
    return open_shop(spark, data_dir).silver["orders"]


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines that have item and order ids, with line totals."""
    return open_shop(spark, data_dir).silver["order_items"]


def silver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed invoices that have invoice and order ids, flagged if their due date has passed."""
    return open_shop(spark, data_dir).silver["invoices"]


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payment attempts and refunds that have an id and a valid status."""
    return open_shop(spark, data_dir).silver["payments"]


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List returns that have a valid status, with their reason label and days in process."""
    return open_shop(spark, data_dir).silver["returns"]


def silver_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed shipments that have a tracking id, flagged if delayed."""
    return open_shop(spark, data_dir).silver["shipping"]
