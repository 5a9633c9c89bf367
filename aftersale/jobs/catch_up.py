"""Incrementally update customers and the return analysis between refreshes, without rebuilding any layer."""

from pyspark.sql import DataFrame

from aftersale.shop import Shop
from aftersale.sources.warehouse import Warehouse
from aftersale.streaming.customers import (
    DEFAULT_SHARDS,
    compact_customers,
    read_current_customers,
    upsert_customers,
)
from aftersale.streaming.ingest import load_bronze, stream_table
from aftersale.streaming.return_analysis import (
    read_current_return_analysis,
    update_return_analysis,
)


def run_incremental_load(
    warehouse: Warehouse, customer_shards: int = DEFAULT_SHARDS, compact: bool = False
) -> dict[str, DataFrame]:
    """Ingest new customer and return files, and return the updated live ``customers`` and ``return_analysis`` tables.

    Each live table's path includes its source release version. A full refresh therefore resets both tables, and any
    refresh resets the analysis, which then picks up returns that arrived before their orders. ``compact`` also
    rewrites the live customers table to drop superseded versions.
    """
    spark = warehouse.spark
    shop = Shop.from_warehouse(warehouse)
    bronze = load_bronze(
        warehouse, **warehouse.read("bronze").facts, feeds=["customers", "returns"]
    )
    customers_path = f"{warehouse.folder}/live/customers/bronze-{bronze.version}"
    analysis_path = f"{warehouse.folder}/live/return_analysis/bronze-{bronze.version}-silver-{shop.silver.version}"
    upsert_customers(stream_table(bronze, "customers"), customers_path, customer_shards)
    if compact:
        compact_customers(spark, customers_path, customer_shards)
    update_return_analysis(
        stream_table(bronze, "returns"), shop.silver, analysis_path, shop.as_of
    )
    return {
        "customers": read_current_customers(spark, customers_path, shop.as_of),
        "return_analysis": read_current_return_analysis(spark, analysis_path),
    }
