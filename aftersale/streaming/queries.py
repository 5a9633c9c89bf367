"""Trial loads of the files captured in a data directory's ``landing_lines``, each into an isolated warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from aftersale.plans.quality import deliveries
from aftersale.sources.extract import read_input
from aftersale.sources.feeds import FEEDS
from aftersale.sources.landing import write_landing_files
from aftersale.sources.warehouse import Warehouse
from aftersale.streaming.inferred import describe_columns, load_inferred
from aftersale.streaming.ingest import read_without_load_timestamps, load_bronze


def _prepare_landing_zone(
    spark: SparkSession, data_dir: str, feeds: Collection[str] = FEEDS
) -> tuple[Warehouse, str]:
    warehouse = Warehouse.for_trial(spark)
    landing = f"{warehouse.folder}/landing"
    write_landing_files(read_input(spark, data_dir, "landing_lines"), landing, feeds)
    return warehouse, landing


def _load_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_without_load_timestamps(
        load_bronze(*_prepare_landing_zone(spark, data_dir, [name]), feeds=[name]),
        FEEDS[name],
    )


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customer profiles from CSV and return the bronze table."""
    return _load_feed(spark, data_dir, "customers")


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product catalog from CSV and return the bronze table."""
    return _load_feed(spark, data_dir, "products")


def bronze_return_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load return policy rules from CSV and return the bronze table."""
    return _load_feed(spark, data_dir, "return_policy")


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders from JSON and return the bronze table."""
    return _load_feed(spark, data_dir, "orders")


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order line items from JSON and return the bronze table."""
    return _load_feed(spark, data_dir, "order_items")


def bronze_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoices from JSON and return the bronze table."""
    return _load_feed(spark, data_dir, "invoices")


def bronze_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payment attempts from JSON and return the bronze table."""
    return _load_feed(spark, data_dir, "payments")


def bronze_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load return requests from JSON and return the bronze table."""
    return _load_feed(spark, data_dir, "returns")


def bronze_shipping_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shipment tracking records from JSON and return the bronze table."""
    return _load_feed(spark, data_dir, "shipping_tracking")


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine feeds and count the loaded and rescued rows per file."""
    return deliveries.count_rows_per_file(
        load_bronze(*_prepare_landing_zone(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine feeds and report schema drift per field, with its frequency and the first affected file."""
    return deliveries.detect_schema_drift(
        load_bronze(*_prepare_landing_zone(spark, data_dir))
    )


def ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds with schema inference and report the inferred columns and value types."""
    return describe_columns(load_inferred(*_prepare_landing_zone(spark, data_dir)))
