"""Read extracts: directories of Parquet tables, each named ``<table>.parquet``.

An extract holds feeds that were ingested elsewhere, as ``raw_<feed>``, and the inputs that do not arrive as feeds.
Schemas are explicit, so opening a table does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession

from aftersale.session import configure
from aftersale.sources.feeds import FEEDS, Feed
from aftersale.tables import LazyTables, Tables

INPUT_SCHEMAS = {
    "landing_lines": "line_id bigint, feed string, file_name string, landed_at timestamp, line_text string",
    "support_requests": (
        "request_id bigint, asked_at timestamp, customer_ref string, question string, intent string, "
        "record_ref string, search_text string, period_start date, period_end date"
    ),
    "policy_proposals": (
        "entry_id bigint, policy_id string, entry_kind string, entered_at timestamp, author string, "
        "product_category string, proposed_return_window_days int, proposed_restocking_fee_pct double, "
        "proposed_is_final_sale boolean, rationale string, estimated_return_reduction_pct double, "
        "estimated_cost_savings double, estimated_customer_impact string, policy_document_url string, "
        "review_status string"
    ),
}


def raw_table_name(feed: Feed) -> str:
    """Return the file or directory name of a feed's raw table."""
    return f"raw_{feed.name}.parquet"


def read_bronze(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the extract's ``raw_`` tables as a bronze layer."""
    configure(spark)

    def read_table(feed_name: str) -> DataFrame:
        return spark.read.schema(FEEDS[feed_name].bronze_schema).parquet(
            f"{folder}/{raw_table_name(FEEDS[feed_name])}"
        )

    return LazyTables(FEEDS, read_table)


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the tables declared in ``INPUT_SCHEMAS``."""
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[table_name])
        .parquet(f"{folder}/{table_name}.parquet")
    )
