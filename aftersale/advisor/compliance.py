"""Validate draft terms against compliance limits, clamp out-of-range values and score the resulting risk."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, greatest, least, lit, size, when

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.display import join_sentences, matching_labels

MAX_RISK = 10


@dataclass(frozen=True)
class ComplianceLimits:
    """Limits that every policy must satisfy. The defaults are internal limits; override them for your jurisdiction."""

    min_window_days: int = 14
    max_window_cut_days: int = 14
    max_fee_pct: int = 15
    # Drafts with a higher risk score are recommended for revision instead of approval.
    max_risk_to_approve: int = 5


def enforce_limits(drafts: DataFrame, limits: ComplianceLimits) -> DataFrame:
    """Record each draft's violations in ``issues``, and clamp ``new_window`` and ``new_fee`` to the limits."""
    new_window = col("new_window")
    new_fee = col("new_fee")
    min_window_after_cut = col("window") - limits.max_window_cut_days
    violations = {
        f"The window was shorter than {limits.min_window_days} days": new_window
        < limits.min_window_days,
        f"The window was cut by more than {limits.max_window_cut_days} days at once": new_window
        < min_window_after_cut,
        f"The fee was not between 0 and {limits.max_fee_pct}%": ~new_fee.between(
            0, limits.max_fee_pct
        ),
    }
    revision_notes = (
        when(is_violated, f"{issue}, and was revised.")
        for issue, is_violated in violations.items()
    )
    return drafts.withColumns(
        {
            "issues": matching_labels(violations),
            "rationale": join_sentences(col("rationale"), *revision_notes),
            "new_window": greatest(
                new_window, min_window_after_cut, lit(limits.min_window_days)
            ),
            "new_fee": least(greatest(new_fee, lit(0)), lit(limits.max_fee_pct)),
        }
    )


def assess_drafts(drafts: DataFrame, limits: ComplianceLimits) -> DataFrame:
    """Add compliance status, customer impact, a risk score from 1 to 10 and a recommendation to backtested drafts.

    The risk score increases by one for each week cut from the window, each five percentage points of added fee, and
    each five percent of returns that would have become ineligible. Drafts for misspelled categories fail because the
    fix belongs in the catalog. Estimates are null for drafts that extend the window, since historical returns cannot
    predict that cost.
    """
    days_cut = col("window") - col("new_window")
    fee_increase = col("new_fee") - col("fee")
    is_stricter = (days_cut > 0) | (fee_increase > 0)
    is_more_lenient = (days_cut < 0) | (fee_increase < 0)
    risk_factors = [
        days_cut / 7,
        fee_increase / 5,
        coalesce_zero("estimated_return_reduction_pct") / 5,
    ]
    risk_score = least(
        sum((ceil(greatest(factor, lit(0))) for factor in risk_factors), lit(1)),
        lit(MAX_RISK),
    )
    impact = (
        when(is_stricter == is_more_lenient, "neutral")
        .when(is_stricter, "negative")
        .otherwise("positive")
    )
    is_negative_without_savings = (impact == "negative") & (
        col("estimated_cost_savings") <= 0
    )
    is_misspelled = col("finding") == "misspelled_category"
    recommendation = when(is_negative_without_savings | is_misspelled, "reject").when(
        risk_score > limits.max_risk_to_approve, "revise"
    )
    estimate_columns = ("estimated_return_reduction_pct", "estimated_cost_savings")
    return drafts.withColumns(
        {
            **{name: when(days_cut >= 0, col(name)) for name in estimate_columns},
            "compliance_status": when(is_misspelled, "fail")
            .when(size("issues") == 0, "pass")
            .otherwise("flag"),
            "estimated_customer_impact": impact,
            "risk_score": risk_score.cast("int"),
            "recommendation": recommendation.otherwise("approve"),
        }
    )
