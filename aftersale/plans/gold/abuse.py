"""Identify customers with unusually high return rates.

A return is attributed to the customer who placed the order, not to the customer id on the return itself. Cancelled
orders and rejected returns are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    min_by,
    sort_array,
    struct,
    when,
)

from aftersale.functions.arithmetic import money_sum, rounded_ratio
from aftersale.operators.joins import join_lookup, semi_join
from aftersale.operators.shapes import select_columns
from aftersale.plans.gold.patterns import weighted_count_if
from aftersale.tables import Tables

# Fewer returns are too small a sample to score a customer. The thresholds are in returns per 100 orders.
MIN_RETURNS = 3
HIGH_RISK_THRESHOLD_PCT = 50
MEDIUM_RISK_THRESHOLD_PCT = 30

EARLY_RETURN_DAYS = 2

ABUSE_SIGNALS_COLUMNS = """
    customer_id customer_name loyalty_tier signup_date
    total_returns total_orders personal_return_rate_pct total_refund_value changed_mind_count abuse_risk_level
""".split()


def risk_level(return_count: Column, order_count: Column) -> Column:
    """Classify risk from the unrounded return rate. The result is null with fewer than ``MIN_RETURNS`` returns."""
    return (
        when(return_count < MIN_RETURNS, None)
        .when(return_count * 100 > order_count * HIGH_RISK_THRESHOLD_PCT, "high_risk")
        .when(
            return_count * 100 > order_count * MEDIUM_RISK_THRESHOLD_PCT, "medium_risk"
        )
        .otherwise("low_risk")
    )


def abuse_signals(silver: Tables) -> DataFrame:
    """Compute the return rate, refunds and risk level of each known customer with at least ``MIN_RETURNS`` returns."""
    return _find_frequent_returners(silver, _join_returns_to_buyers(silver)).select(
        ABUSE_SIGNALS_COLUMNS
    )


def abuse_signals_extended(silver: Tables) -> DataFrame:
    """Extend ``abuse_signals`` with each customer's same-day and early return counts and returned categories."""
    returns = _join_returns_to_buyers(silver)
    return (
        _find_frequent_returners(silver, returns)
        .join(
            _collect_returned_categories(returns, silver["products"]),
            "customer_id",
            "left",
        )
        .select(
            *ABUSE_SIGNALS_COLUMNS,
            "same_day_return_requests",
            "returns_within_2_days",
            coalesce("categories", array()).alias("returned_categories"),
            "most_returned_category",
        )
    )


def _join_returns_to_buyers(silver: Tables) -> DataFrame:
    """Join returns to the buyer's ``customer_id``. Duplicate order rows become a ``weight`` to avoid join fan-out."""
    buyers = (
        semi_join(silver["orders"], silver["returns"], "order_id")
        .groupBy("order_id", "customer_id")
        .agg(
            count("*").alias("weight"),
            count_if(col("days_since_order") <= EARLY_RETURN_DAYS).alias(
                "fresh_weight"
            ),
        )
    )
    return join_lookup(silver["returns"].drop("customer_id"), buyers, "order_id")


def _find_frequent_returners(silver: Tables, returns: DataFrame) -> DataFrame:
    is_same_day_request = (col("return_status") == "requested") & (
        col("days_in_process") < 1
    )
    return_stats = returns.groupBy("customer_id").agg(
        count_distinct("return_id").alias("total_returns"),
        money_sum(col("refund_amount") * col("weight")).alias("total_refund_value"),
        weighted_count_if(col("return_reason") == "CHANGED_MIND").alias(
            "changed_mind_count"
        ),
        weighted_count_if(is_same_day_request).alias("same_day_return_requests"),
        F.sum("fresh_weight").alias("returns_within_2_days"),
    )
    order_counts = (
        silver["orders"]
        .groupBy("customer_id")
        .agg(count_distinct("order_id").alias("total_orders"))
    )
    customers = select_columns(
        silver["customers"],
        "customer_id",
        "customer_name",
        "loyalty_tier",
        "signup_date",
    )
    total_returns = col("total_returns")
    total_orders = col("total_orders")
    # All three inputs have one row per customer, so these joins need no skew handling.
    return (
        return_stats.filter(total_returns >= MIN_RETURNS)
        .join(order_counts, "customer_id")
        .join(customers, "customer_id")
        .withColumns(
            {
                "personal_return_rate_pct": rounded_ratio(
                    total_returns * 100, total_orders, 12, 2
                ),
                "abuse_risk_level": risk_level(total_returns, total_orders),
            }
        )
    )


def _collect_returned_categories(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each customer's returned categories, pre-aggregating so the list has at most one entry per category."""
    categories = (
        products.filter("category IS NOT NULL")
        .groupBy("product_id", "category")
        .agg(count("*").alias("copies"))
    )
    category_counts = (
        join_lookup(returns, categories, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum(col("weight") * col("copies")).alias("times"))
    )
    return category_counts.groupBy("customer_id").agg(
        sort_array(collect_list("category")).alias("categories"),
        min_by("category", struct(-col("times"), "category")).alias(
            "most_returned_category"
        ),
    )
