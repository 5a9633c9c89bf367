"""Incrementally update the gold return analysis from a stream of returns, accepting arbitrarily late data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.plans.gold.patterns import join_returns_to_order_items, aggregate_returns
from aftersale.plans.silver.tables import SILVER_TABLES
from aftersale.streaming.shards import ShardedTables, process_new_batches
from aftersale.tables import Tables

MATCHED_RETURNS_TABLE = "matched_returns"
ANALYSIS_TABLE = "return_analysis"


def update_return_analysis(
    returns: DataFrame, silver: Tables, folder: str, as_of: datetime
) -> None:
    """Update the analysis in ``folder`` from a stream of bronze returns.

    Distinct counts are not additive across batches, so each return is joined to ``silver`` once and stored by month,
    and each batch recomputes only the affected months. There is no watermark, so late data can update any month. A
    return's join results and age are computed on arrival; the regular refresh picks up later changes.
    """
    month_key = coalesce_zero(year("return_month") * 100 + month("return_month"))

    def process_batch(batch: DataFrame, tables: ShardedTables) -> None:
        affected_months = tables.append(
            MATCHED_RETURNS_TABLE,
            join_returns_to_order_items(
                SILVER_TABLES["returns"].build(batch, as_of), silver
            ),
            month_key,
        )
        tables.replace(
            ANALYSIS_TABLE,
            aggregate_returns(tables.read(MATCHED_RETURNS_TABLE, affected_months)),
            month_key,
        )

    process_new_batches(returns, folder, "month of the request", process_batch)


def read_current_return_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the analysis as of the last committed batch."""
    return ShardedTables(spark, folder).read(ANALYSIS_TABLE)
