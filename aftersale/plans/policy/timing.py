"""Return request timing, processing time and rejection trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when

from aftersale.functions.arithmetic import money_sum, coalesce_zero, percent
from aftersale.functions.periods import Period
from aftersale.operators.joins import null_safe_join
from aftersale.operators.shapes import union_by_name
from aftersale.plans.gold.patterns import join_returns_to_orders, weighted_count_if
from aftersale.plans.metrics.definitions import RETURN_METRICS
from aftersale.tables import Tables

TIGHTER_WINDOW_DAYS = 21
DEADLINE_DAYS = 3
PERCENTILES = (50, 90, 99)


def compute_processing_time(customer_returns: DataFrame) -> DataFrame:
    """Compute the average return processing time in days per category."""
    return RETURN_METRICS.evaluate(
        customer_returns, ["product_category"], ["total_returns", "avg_days_to_process"]
    )


def compute_rejection_trend(customer_returns: DataFrame, period: Period) -> DataFrame:
    """Compute monthly return and rejection metrics for the period, including months with no returns."""
    returns = customer_returns.filter(period.holds("requested_at")).select(
        "requested_at", "return_id", "return_status"
    )
    # Placeholder rows fill in missing months. Their return id is null, so they do not affect the counts.
    months = customer_returns.sparkSession.tvf.explode(lit(period.months)).toDF(
        "requested_at"
    )
    measures = ["total_returns", "rejected_returns", "rejection_rate"]
    return RETURN_METRICS.evaluate(
        union_by_name([returns, months]), ["return_month"], measures
    )


def compute_deadline_clustering(
    silver: Tables, period: Period, deadline_days: int = DEADLINE_DAYS
) -> DataFrame:
    """Compute average days from order to request and the share of requests near the return deadline, per category."""
    days_remaining = col("current_return_window").cast("bigint") - col(
        "days_to_request"
    )
    return (
        _with_days_to_request(
            silver["returns"].filter(period.holds("requested_at")), silver
        )
        .groupBy("product_category")
        .agg(
            F.sum("weight").alias("return_rows"),
            (F.sum(col("days_to_request") * col("weight")) / F.sum("weight")).alias(
                "avg_days_to_request"
            ),
            weighted_count_if(days_remaining.between(0, deadline_days - 1)).alias(
                "near_deadline_rows"
            ),
        )
        .withColumn("near_deadline_pct", percent("near_deadline_rows", "return_rows"))
    )


def compute_days_to_request_percentiles(
    silver: Tables, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of the days from order to return request, per category.

    Each is the shortest return window that would have covered that percentage of returns. The values are whole days,
    so a histogram is as compact as a quantile sketch and gives exact results.
    """
    histogram = (
        _with_days_to_request(silver["returns"], silver)
        .groupBy("product_category", "days_to_request")
        .agg(F.sum("weight").alias("returns"))
    )
    by_category = Window.partitionBy("product_category")
    cumulative = histogram.withColumns(
        {
            "covered": F.sum("returns").over(by_category.orderBy("days_to_request")),
            "all": F.sum("returns").over(by_category),
        }
    )
    percentile_columns = (
        F.min(
            when(col("covered") * 100 >= col("all") * pct, col("days_to_request"))
        ).alias(f"p{pct}_days")
        for pct in percentiles
    )
    return cumulative.groupBy("product_category").agg(
        F.sum("returns").alias("return_rows"), *percentile_columns
    )


def find_tightening_candidates(
    rates: DataFrame,
    customer_returns: DataFrame,
    period: Period,
    window_days: int = TIGHTER_WINDOW_DAYS,
) -> DataFrame:
    """Find categories above the overall return rate, with the non-rejected returns ``window_days`` would exclude."""
    late_returns = customer_returns.filter(
        period.holds("requested_at")
        & (col("return_status") != "rejected")
        & (datediff("requested_at", "order_date") > window_days)
    )
    excluded = (
        late_returns.groupBy("product_category", "return_id")
        .agg(F.max("refund_amount").alias("refund"))
        .groupBy("product_category")
        .agg(count("*").alias("returns"), money_sum("refund").alias("refunds"))
    )
    return null_safe_join(
        rates.filter("return_rate_pct > overall_rate_pct"),
        excluded,
        ["product_category"],
        "left",
    ).select(
        "product_category",
        "return_rate_pct",
        "overall_rate_pct",
        coalesce_zero("returns").alias("excluded_returns"),
        coalesce_zero("refunds").alias("excluded_refunds"),
    )


def _with_days_to_request(returns: DataFrame, silver: Tables) -> DataFrame:
    return join_returns_to_orders(returns, silver).filter("days_to_request IS NOT NULL")
