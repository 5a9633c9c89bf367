"""Queries that export an extract's feeds and preview parsing problems in lines not yet loaded."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.session import new_staging_path
from aftersale.sources import exports
from aftersale.sources.extract import read_bronze, read_input
from aftersale.sources.feeds import FEEDS
from aftersale.sources.records import find_json_problems


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer feed as CSV files and read them back."""
    feed = FEEDS["customers"]
    export_path = new_staging_path(spark, "export")
    exports.write_csv(
        read_bronze(spark, data_dir)[feed.name].select(*feed.columns), export_path
    )
    return exports.read_csv(spark, export_path, feed.schema)


def export_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the returns feed as JSON Lines files with explicit nulls and read them back."""
    feed = FEEDS["returns"]
    export_path = new_staging_path(spark, "export")
    exports.write_json_lines(
        read_bronze(spark, data_dir)[feed.name].select(*feed.columns), export_path
    )
    return exports.read_json_lines(spark, export_path, feed.schema)


def rescue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed line, unknown field and type mismatch in the JSON feeds of ``landing_lines``."""
    return find_json_problems(read_input(spark, data_dir, "landing_lines"))
