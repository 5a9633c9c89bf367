"""Return patterns by category, brand and month.

Results match a plain join of returns to orders, order items and products, where duplicate keys cause fan-out. That
join is never materialized: a key repeated a thousand times in three feeds would produce a billion rows. Instead, each
parent table is pre-aggregated and each return gets a ``weight``, the number of joined rows it represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, to_date, when

from aftersale.functions.arithmetic import money_sum, rounded_ratio
from aftersale.functions.periods import truncate_to_month
from aftersale.operators.joins import join_lookup, semi_join
from aftersale.operators.shapes import select_columns
from aftersale.tables import Tables

GROUP_COLUMNS = ["product_category", "brand", "current_return_window"]

# Maps each return reason code to its count column.
REASON_COUNT_COLUMNS = {
    "DEFECTIVE": "defective_returns",
    "WRONG_ITEM": "wrong_item_returns",
    "NOT_AS_DESCRIBED": "not_as_described_returns",
    "CHANGED_MIND": "changed_mind_returns",
    "SIZE_FIT": "size_fit_returns",
    "ARRIVED_LATE": "late_arrival_returns",
}


def return_analysis(silver: Tables) -> DataFrame:
    """Aggregate volumes, reasons, refund cost, processing time and rejections by category, brand, return window and month."""
    return aggregate_returns(join_returns_to_order_items(silver["returns"], silver))


def return_analysis_with_policy(silver: Tables, policy: DataFrame) -> DataFrame:
    """Compute the return analysis for each policy row of a category, adding the mean days from order to request."""
    policy_terms = select_columns(
        policy,
        "product_category",
        "is_final_sale",
        current_return_window="return_window_days",
        current_restocking_fee="restocking_fee_pct",
    )
    weighted_returns = join_returns_to_order_items(silver["returns"], silver).drop(
        "current_return_window"
    )
    return aggregate_returns(
        weighted_returns.join(policy_terms, "product_category", "left"),
        [*GROUP_COLUMNS, "current_restocking_fee", "is_final_sale"],
        [_weighted_mean("days_to_request", 10, 1).alias("avg_days_to_return_request")],
    )


def join_returns_to_orders(returns: DataFrame, silver: Tables) -> DataFrame:
    """Inner join returns to orders and products, adding ``GROUP_COLUMNS``, ``days_to_request`` and ``weight``."""
    orders = (
        semi_join(silver["orders"], returns, "order_id")
        .groupBy("order_id", to_date("order_date").alias("order_day"))
        .agg(count("*").alias("order_copies"))
    )
    products = (
        silver["products"]
        .withColumnsRenamed(
            {
                "category": "product_category",
                "return_window_days": "current_return_window",
            }
        )
        .groupBy("product_id", *GROUP_COLUMNS)
        .agg(count("*").alias("product_copies"))
    )
    return join_lookup(
        join_lookup(returns, orders, "order_id"), products, "product_id"
    ).select(
        *returns.columns,
        *GROUP_COLUMNS,
        datediff("requested_at", "order_day").alias("days_to_request"),
        (col("order_copies") * col("product_copies")).alias("weight"),
    )


def join_returns_to_order_items(returns: DataFrame, silver: Tables) -> DataFrame:
    """Inner join returns to orders, products and order items to build the weighted input of :func:`aggregate_returns`."""
    order_items = (
        semi_join(silver["order_items"], returns, "order_item_id")
        .groupBy("order_item_id")
        .agg(
            count("*").alias("copies"),
            count("line_total").alias("priced"),
            F.sum("line_total").alias("value"),
        )
    )
    weight = col("weight")
    return join_lookup(
        join_returns_to_orders(returns, silver), order_items, "order_item_id"
    ).select(
        *GROUP_COLUMNS,
        truncate_to_month("requested_at").alias("return_month"),
        "return_id",
        "order_id",
        "return_reason",
        "return_status",
        "refund_amount",
        "days_in_process",
        "days_to_request",
        (weight * col("copies")).alias("weight"),
        (weight * col("priced")).alias("priced_lines"),
        (weight * col("value")).alias("line_value"),
    )


def aggregate_returns(
    weighted_returns: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the output of :func:`join_returns_to_order_items` by ``group_columns`` and month.

    ``return_rate_pct`` divides returns by orders with a return, so it is usually 100 or more. For rates relative to
    sales, see :mod:`aftersale.plans.policy.rates`.
    """
    return_count = count_distinct("return_id")
    order_count = count_distinct("order_id")
    rejected_count = weighted_count_if(col("return_status") == "rejected")
    summary = weighted_returns.groupBy(*group_columns, "return_month").agg(
        return_count.alias("total_returns"),
        order_count.alias("total_orders_in_category"),
        rounded_ratio(return_count * 100, order_count, 12, 2).alias("return_rate_pct"),
        *(
            weighted_count_if(col("return_reason") == code).alias(name)
            for code, name in REASON_COUNT_COLUMNS.items()
        ),
        money_sum(col("refund_amount") * col("weight")).alias("total_refund_cost"),
        _weighted_mean("refund_amount", 12, 2).alias("avg_refund_amount"),
        rounded_ratio(F.sum("line_value"), F.sum("priced_lines"), 12, 2).alias(
            "avg_item_value"
        ),
        _weighted_mean("days_in_process", 10, 1).alias("avg_processing_days"),
        *extra_aggregates,
        rounded_ratio(rejected_count * 100, F.sum("weight"), 5, 2).alias(
            "rejection_rate_pct"
        ),
    )
    return summary.select(
        *(name for name in summary.columns if name != "return_month"), "return_month"
    )


def weighted_count_if(condition: Column) -> Column:
    """Count the joined rows that match ``condition`` by summing ``weight``."""
    return F.sum(when(condition, col("weight")).otherwise(0))


def _weighted_mean(column: str, precision: int, scale: int) -> Column:
    value = col(column)
    return rounded_ratio(
        F.sum(value * col("weight")),
        weighted_count_if(value.isNotNull()),
        precision,
        scale,
    )
