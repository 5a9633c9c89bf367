"""Backtest proposed policy terms against historical returns.

Terms apply only to discretionary returns. Faulty, wrong, misdescribed and late goods are accepted regardless of the
policy. Customer behavior is assumed to be unchanged, so the estimated savings are an upper bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, datediff, lit, when

from aftersale.functions.arithmetic import money_sum, coalesce_zero, rounded_ratio
from aftersale.functions.convert import to_money
from aftersale.functions.periods import Period
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import select_columns
from aftersale.plans.gold.eligibility import DEFAULT_WINDOW_DAYS
from aftersale.plans.policy.report import get_current_policy

DISCRETIONARY_REASONS = ("CHANGED_MIND", "SIZE_FIT")


def filter_accepted_returns(customer_returns: DataFrame, period: Period) -> DataFrame:
    return customer_returns.filter(
        period.holds("requested_at") & (col("return_status") != "rejected")
    )


def deduplicate_returns(returns: DataFrame) -> DataFrame:
    """Aggregate to one row per category and ``return_id``, with ``wait`` (days), ``by_choice`` and ``refund``."""
    return returns.groupBy("product_category", "return_id").agg(
        F.min(datediff("requested_at", "order_date")).alias("wait"),
        coalesce(
            bool_and(col("return_reason").isin(*DISCRETIONARY_REASONS)), lit(False)
        ).alias("by_choice"),
        F.max("refund_amount").alias("refund"),
    )


def build_return_profile(customer_returns: DataFrame, period: Period) -> DataFrame:
    """Count accepted ``returns`` and sum their ``refunds`` by category, ``wait`` (days) and ``by_choice``.

    Returns are deduplicated first. The result has a few hundred rows per category regardless of input size.
    """
    deduplicated = deduplicate_returns(
        filter_accepted_returns(customer_returns, period)
    )
    return deduplicated.groupBy("product_category", "wait", "by_choice").agg(
        count("*").alias("returns"), money_sum("refund").alias("refunds")
    )


def with_current_terms(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Add the current ``window``, ``fee``, ``final_sale`` and ``conditions_text`` for each row's category."""
    return join_lookup(
        df, get_current_policy(policy), "product_category", "left"
    ).select(
        *df.columns,
        coalesce("return_window_days", lit(DEFAULT_WINDOW_DAYS)).alias("window"),
        coalesce_zero("restocking_fee_pct").alias("fee"),
        coalesce("is_final_sale", lit(False)).alias("final_sale"),
        "conditions_text",
    )


def with_current_and_proposed_terms(
    proposals: DataFrame, policy: DataFrame
) -> DataFrame:
    """Add the current terms, plus ``new_window``, ``new_fee`` and ``new_final_sale``, which default to them."""
    return with_current_terms(proposals, policy).withColumns(
        {
            "new_window": coalesce("proposed_return_window_days", "window"),
            "new_fee": coalesce("proposed_restocking_fee_pct", "fee"),
            "new_final_sale": coalesce("proposed_is_final_sale", "final_sale"),
        }
    )


def refund_savings_ratio() -> Column:
    """Return the fraction of a refund that a proposal would have saved. Requires current and proposed term columns."""
    fee_increase = (col("new_fee") - col("fee")).cast("decimal(12,2)") / 100
    return when(_is_newly_ineligible(), 1).when(col("by_choice"), fee_increase)


def with_impact_estimates(terms: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``barred_returns``, ``estimated_return_reduction_pct`` and ``estimated_cost_savings`` to proposals.

    ``terms`` has one row per ``policy_id`` with its ``product_category``, the current ``window``, ``fee`` and
    ``final_sale``, and the proposed ``new_window``, ``new_fee`` and ``new_final_sale``. Returns accepted as exceptions
    to the current terms are excluded from ``barred_returns``, since they would have been accepted again.
    """
    is_newly_ineligible = _is_newly_ineligible()
    savings_ratio = refund_savings_ratio()
    estimates = (
        terms.join(profile, "product_category", "left")
        .groupBy("policy_id")
        .agg(
            _sum_returns_where(is_newly_ineligible).alias("barred_returns"),
            rounded_ratio(
                _sum_returns_where(is_newly_ineligible) * 100, F.sum("returns"), 5, 2
            ).alias("estimated_return_reduction_pct"),
            to_money(coalesce_zero(F.sum(col("refunds") * savings_ratio)), 12).alias(
                "estimated_cost_savings"
            ),
        )
    )
    return terms.join(estimates, "policy_id")


def backtest_proposals(
    proposals: DataFrame, policy: DataFrame, profile: DataFrame
) -> DataFrame:
    """Return each proposal's claimed impact alongside its backtested impact.

    Terms omitted from a proposal keep their current values.
    """
    claims = select_columns(
        proposals,
        "policy_id",
        "product_category",
        "proposed_return_window_days",
        "proposed_restocking_fee_pct",
        "proposed_is_final_sale",
        claimed_return_reduction_pct="estimated_return_reduction_pct",
        claimed_cost_savings="estimated_cost_savings",
    )
    terms = with_current_and_proposed_terms(claims, policy)
    impact_columns = [
        "barred_returns",
        "estimated_return_reduction_pct",
        "estimated_cost_savings",
    ]
    return with_impact_estimates(terms, profile).select(
        *claims.columns, *impact_columns
    )


def _is_newly_ineligible() -> Column:
    ineligible_current, ineligible_proposed = (
        col(f"{prefix}final_sale") | (col("wait") > col(f"{prefix}window"))
        for prefix in ("", "new_")
    )
    return col("by_choice") & ineligible_proposed & ~ineligible_current


def _sum_returns_where(condition: Column) -> Column:
    return coalesce_zero(F.sum(when(condition, col("returns"))))
