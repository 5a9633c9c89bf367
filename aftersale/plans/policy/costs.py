"""Refund costs by category and customer, and exposure to return abuse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    row_number,
    when,
)

from aftersale.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum,
    coalesce_zero,
    percent,
)
from aftersale.functions.periods import Period
from aftersale.operators.joins import join_lookup
from aftersale.plans.metrics.definitions import POLICY_METRICS, RETURN_METRICS

RISK_LEVELS = ("high_risk", "medium_risk", "low_risk")
TOP_CUSTOMERS = 10


def rank_categories(return_analysis: DataFrame) -> DataFrame:
    """Rank all categories by refund cost, highest first."""
    rank_window = Window.orderBy(
        desc_nulls_last("total_refund_cost"), asc_nulls_last("product_category")
    )
    costs = POLICY_METRICS.evaluate(
        return_analysis, ["product_category"], ["total_returns", "total_refund_cost"]
    )
    return costs.withColumn("cost_rank", row_number().over(rank_window))


def compare_quarterly_refunds(return_analysis: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each category's quarter-to-date refund cost, without extrapolation, to the previous quarter."""
    in_this_quarter, in_last_quarter = (
        Period.quarter(as_of, offset).holds("return_month") for offset in (0, -1)
    )
    return (
        return_analysis.filter(in_this_quarter | in_last_quarter)
        .groupBy("product_category")
        .agg(
            _sum_amount_if(in_this_quarter, "total_refund_cost").alias(
                "this_quarter_cost"
            ),
            _sum_amount_if(in_last_quarter, "total_refund_cost").alias(
                "last_quarter_cost"
            ),
        )
        .withColumn(
            "cost_change",
            (col("this_quarter_cost") - col("last_quarter_cost")).cast(
                MONEY_TOTAL_TYPE
            ),
        )
        .withColumn("change_pct", percent("cost_change", "last_quarter_cost"))
    )


def get_top_refund_customers(
    customer_returns: DataFrame, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by total refunds paid, regardless of their number of returns."""
    refund_totals = RETURN_METRICS.evaluate(
        customer_returns,
        ["customer_id", "customer_name"],
        ["completed_refunds", "total_refund_amount"],
        where="return_status = 'refund_processed'",
    )
    sort_order = [desc("total_refund_amount"), asc("customer_id")]
    top_customers = (
        refund_totals.filter("total_refund_amount IS NOT NULL")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_customers.select(
        row_number().over(Window.orderBy(*sort_order)).alias("refund_rank"), "*"
    )


def count_customers_by_risk(abuse_signals: DataFrame) -> DataFrame:
    """Return a single row with the number of customers at each risk level."""
    risk_level = col("abuse_risk_level")
    return abuse_signals.agg(
        *(
            count_if(risk_level == name).alias(f"{name}_customers")
            for name in RISK_LEVELS
        )
    )


def compute_abuse_exposure(
    customer_returns: DataFrame, abuse_signals: DataFrame, period: Period
) -> DataFrame:
    """Count each category's high-risk customers with returns in the period, and compute their share of refund cost."""
    high_risk_customers = abuse_signals.filter(
        "abuse_risk_level = 'high_risk'"
    ).selectExpr("customer_id", "true AS risky")
    is_high_risk = col("risky")
    return (
        join_lookup(
            customer_returns.filter(period.holds("requested_at")),
            high_risk_customers,
            "customer_id",
            "left",
        )
        .groupBy("product_category")
        .agg(
            count_distinct(when(is_high_risk, col("customer_id"))).alias(
                "abuse_customers_count"
            ),
            _sum_amount_if(is_high_risk, "refund_amount").alias("abuse_refund_total"),
            coalesce_zero(money_sum("refund_amount")).alias("total_refund_cost"),
        )
        .withColumn(
            "abuse_share_pct", percent("abuse_refund_total", "total_refund_cost")
        )
    )


def _sum_amount_if(condition: Column, amount_column: str) -> Column:
    return coalesce_zero(money_sum(when(condition, col(amount_column))))
