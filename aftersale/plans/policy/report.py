"""Analyst report that combines all return metrics into one row per category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from aftersale.functions.arithmetic import trend_direction, coalesce_zero
from aftersale.functions.periods import Period
from aftersale.operators.latest import get_latest_per_key
from aftersale.operators.shapes import select_columns
from aftersale.plans.policy import REVIEW_MONTHS, costs, rates, reasons, timing
from aftersale.session import checkpoint
from aftersale.shop import Shop

CATEGORY_COLUMN = "product_category"


def get_current_policy(policy: DataFrame) -> DataFrame:
    """Return the most recently ingested policy row for each category."""
    policy_columns = [
        "ingested_at",
        "return_window_days",
        "restocking_fee_pct",
        "is_final_sale",
        "conditions_text",
    ]
    return get_latest_per_key(
        policy.select(CATEGORY_COLUMN, *policy_columns), CATEGORY_COLUMN, policy_columns
    ).drop("ingested_at")


def build_category_report(shop: Shop, months: int = REVIEW_MONTHS) -> DataFrame:
    """Report each category's rate, trend, reasons, cost, abuse, timing and anomalies for the last ``months`` full months."""
    period = Period.full_months(shop.as_of, months)
    # Several sections read each of these two DataFrames, so checkpoint them to avoid recomputation.
    required_columns = [
        CATEGORY_COLUMN,
        "return_id",
        "customer_id",
        "return_reason",
        "reason_label",
        "requested_at",
        "refund_amount",
    ]
    returns = checkpoint(shop.gold["customer_returns"].select(required_columns))
    events = checkpoint(
        rates.build_order_and_return_events(
            shop.silver, CATEGORY_COLUMN, period, monthly=True
        )
    )
    sections = [
        _summarize_trend(rates.compute_monthly_trend(shop.silver, period, events)),
        _collect_top_reasons(reasons.top_reasons(returns, period)),
        costs.compute_abuse_exposure(returns, shop.gold["abuse_signals"], period),
        timing.compute_deadline_clustering(shop.silver, period),
        _count_spikes(reasons.detect_reason_spikes(returns), period),
        select_columns(
            get_current_policy(shop.bronze["return_policy"]),
            CATEGORY_COLUMN,
            current_window_days="return_window_days",
        ),
    ]
    report = rates.compare_to_overall_rate(shop.silver, period, events).filter(
        col(CATEGORY_COLUMN).isNotNull()
    )
    for section in sections:
        report = report.join(section, CATEGORY_COLUMN, "left")
    return report.select(
        CATEGORY_COLUMN,
        lit(period.label).alias("analysis_period"),
        col("return_count").alias("total_returns"),
        "return_rate_pct",
        "return_rate_trend",
        "gap_points",
        coalesce("top_reasons", array()).alias("top_reasons"),
        *(
            coalesce_zero(name).alias(name)
            for name in (
                "total_refund_cost",
                "abuse_customers_count",
                "abuse_refund_total",
            )
        ),
        "avg_days_to_request",
        "near_deadline_pct",
        coalesce_zero("spike_count").alias("spike_count"),
        "current_window_days",
    )


def _summarize_trend(monthly_rates: DataFrame) -> DataFrame:
    first_rate = min_by("return_rate_pct", "month_start")
    last_rate = max_by("return_rate_pct", "month_start")
    return monthly_rates.groupBy(CATEGORY_COLUMN).agg(
        trend_direction(last_rate, first_rate).alias("return_rate_trend")
    )


def _collect_top_reasons(top_reasons: DataFrame) -> DataFrame:
    entry = struct(col("return_reason").alias("reason"), col("share_pct").alias("pct"))
    ranked_entries = sort_array(
        collect_list(struct("reason_rank", entry.alias("entry")))
    )
    return top_reasons.groupBy(CATEGORY_COLUMN).agg(
        ranked_entries["entry"].alias("top_reasons")
    )


def _count_spikes(spikes: DataFrame, period: Period) -> DataFrame:
    return (
        spikes.filter(period.holds("return_month"))
        .groupBy(CATEGORY_COLUMN)
        .agg(count("*").alias("spike_count"))
    )
