"""Return reason analysis: breakdowns, trends and spikes."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lag, months_between, when

from aftersale.functions.arithmetic import coalesce_zero, percent, rounded_ratio
from aftersale.functions.periods import Period
from aftersale.operators.ranking import top_n_per_group
from aftersale.plans.metrics.definitions import POLICY_METRICS, RETURN_METRICS

TOP_REASONS = 3
SPIKE_THRESHOLD_PCT = 40


def compute_defective_trend(return_analysis: DataFrame) -> DataFrame:
    """Compute the monthly count of returns due to defects and their share of all returns."""
    return POLICY_METRICS.evaluate(
        return_analysis,
        ["return_month"],
        ["defective_returns", "total_returns", "defective_rate"],
    )


def changed_mind_vs_defective(return_analysis: DataFrame) -> DataFrame:
    """Compare changed-mind and defective returns in a single row. A policy can only discourage the former."""
    count_metrics = ["total_returns", "changed_mind_returns", "defective_returns"]
    return POLICY_METRICS.evaluate(return_analysis, (), count_metrics).select(
        *(coalesce_zero(name).alias(name) for name in count_metrics),
        percent("changed_mind_returns", "total_returns").alias("changed_mind_pct"),
        percent("defective_returns", "total_returns").alias("defective_pct"),
    )


def compute_brand_defective_rate(return_analysis: DataFrame) -> DataFrame:
    """Compute each brand's share of returns due to defects, the overall share, and the gap in percentage points."""
    global_window = Window.partitionBy()
    overall_rate = percent(
        F.sum("defective_returns").over(global_window),
        F.sum("total_returns").over(global_window),
    )
    return (
        POLICY_METRICS.evaluate(
            return_analysis,
            ["brand"],
            ["total_returns", "defective_returns", "defective_rate"],
        )
        .withColumn("overall_defective_rate", overall_rate)
        .withColumn("gap_points", col("defective_rate") - col("overall_defective_rate"))
    )


def compare_reasons(
    customer_returns: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Pivot to one row per reason and two columns per category, e.g. ``pet_supplies_returns`` and ``pet_supplies_pct``."""
    category_by_prefix = {
        re.sub(r"\W+", "_", category.lower()): category for category in categories
    }
    if len(category_by_prefix) < len(categories):
        raise ValueError(f"The categories {categories} would share column names")
    counts = _count_by_reason(
        customer_returns.filter(col("product_category").isin(*categories))
    )
    agg_exprs = []
    for prefix, category in category_by_prefix.items():
        return_count = F.sum(
            when(col("product_category") == category, col("return_count")).otherwise(0)
        )
        share = percent(return_count, F.sum(return_count).over(Window.partitionBy()))
        agg_exprs += [
            return_count.alias(f"{prefix}_returns"),
            share.alias(f"{prefix}_pct"),
        ]
    return counts.groupBy("return_reason").agg(*agg_exprs)


def top_reasons(
    customer_returns: DataFrame, period: Period, top_n: int = TOP_REASONS
) -> DataFrame:
    """Return the top reasons per category in the period, with each reason's share of all returns in the category."""
    category_total = F.sum("return_count").over(Window.partitionBy("product_category"))
    shares = _count_by_reason(
        customer_returns.filter(period.holds("requested_at"))
    ).withColumn(
        "share_pct", rounded_ratio(col("return_count") * 100, category_total, 4, 1)
    )
    sort_order = [desc("return_count"), asc_nulls_last("return_reason")]
    top_reasons = top_n_per_group(
        shares, "product_category", sort_order, top_n, "reason_rank"
    )
    return top_reasons.select(
        "product_category", "reason_rank", "return_reason", "return_count", "share_pct"
    )


def detect_reason_spikes(
    customer_returns: DataFrame, threshold_pct: int = SPIKE_THRESHOLD_PCT
) -> DataFrame:
    """Detect month-over-month increases of at least the threshold per category and reason, ignoring increases from 0."""
    history_window = Window.partitionBy("product_category", "return_reason").orderBy(
        "return_month"
    )
    is_consecutive_month = (
        months_between("return_month", lag("return_month").over(history_window)) == 1
    )
    increase = col("return_count") - col("previous_count")
    return (
        _count_by_reason(
            customer_returns.filter("requested_at IS NOT NULL"), "return_month"
        )
        .withColumn(
            "previous_count",
            when(is_consecutive_month, lag("return_count").over(history_window)),
        )
        .filter(increase * 100 >= col("previous_count") * threshold_pct)
        .withColumn("increase_pct", percent(increase, "previous_count"))
    )


def _count_by_reason(customer_returns: DataFrame, *extra_dimensions: str) -> DataFrame:
    counts = RETURN_METRICS.evaluate(
        customer_returns,
        ["product_category", "return_reason", *extra_dimensions],
        ["total_returns"],
    )
    return counts.withColumnRenamed("total_returns", "return_count")
