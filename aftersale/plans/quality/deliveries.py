"""Row counts and schema drift reports for ingested source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, from_json, inline, lit

from aftersale.operators.shapes import union_by_name
from aftersale.sources.records import PROBLEMS_SCHEMA
from aftersale.tables import Tables


def count_rows_per_file(bronze: Tables) -> DataFrame:
    """Count ingested rows and rows with rescued data, per feed and source file."""
    return (
        _union_ingestion_metadata(bronze)
        .groupBy("feed", "source_file")
        .agg(
            count("*").alias("row_count"), count("_rescued_data").alias("rescued_count")
        )
    )


def count_order_lines_per_file(order_items: DataFrame) -> DataFrame:
    """Count rows and distinct item and order ids per file, for reconciliation with the source system."""
    return order_items.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_distinct("order_item_id").alias("item_ids"),
        count_distinct("order_id").alias("order_ids"),
    )


def detect_schema_drift(bronze: Tables) -> DataFrame:
    """Count affected rows and files per feed, field and problem, and report the first and last affected file."""
    rescued = _union_ingestion_metadata(bronze).filter("_rescued_data IS NOT NULL")
    return (
        rescued.select(
            "feed", "source_file", inline(from_json("_rescued_data", PROBLEMS_SCHEMA))
        )
        .groupBy("feed", "field_name", "problem")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )


def _union_ingestion_metadata(bronze: Tables) -> DataFrame:
    return union_by_name(
        bronze[feed].select(lit(feed).alias("feed"), "source_file", "_rescued_data")
        for feed in bronze
    )
