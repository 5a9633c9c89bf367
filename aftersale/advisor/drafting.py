"""Draft policy terms from each category's report using explicit, configurable rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    format_number,
    greatest,
    least,
    lit,
    when,
)

from aftersale.advisor.backtest import with_current_terms
from aftersale.functions.arithmetic import coalesce_zero, percent
from aftersale.functions.display import concat_phrase, join_sentences, matching_labels
from aftersale.functions.text import title_case
from aftersale.plans.policy.timing import DEADLINE_DAYS

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class DraftingRules:
    """Thresholds and step sizes for proposed policy changes."""

    # Minimum sample size required to propose a change.
    min_returns: int = 30
    # Minimum difference from the overall return rate, in percentage points, for a rate to count as high or low.
    notable_gap_points: float = 1.0
    # Stricter terms help only when at least this percentage of returns is discretionary.
    min_choice_pct: float = 35.0
    # A shorter window must still cover this percentage of discretionary returns.
    coverage_pct: int = 90
    fee_step_pct: int = 5
    # Extend a low-return category's window by a week if daily returns near the deadline reach this multiple of the mean.
    deadline_rush: float = 1.5
    # Recommend manual review of high-risk customers' returns when they receive at least this percentage of refunds.
    abuse_pct: float = 10.0


def draft(
    report: DataFrame, policy: DataFrame, profile: DataFrame, rules: DraftingRules
) -> DataFrame:
    """Add current terms, ``finding``, ``new_window``, ``new_fee``, ``rationale`` and ``measures`` to the report."""
    enriched_report = with_current_terms(report, policy).join(
        _summarize_discretionary_returns(profile, rules), "product_category", "left"
    )
    rate_gap = col("gap_points")
    window_days = col("window")
    fee = col("fee")
    category = col("product_category")
    is_misspelled = col("current_window_days").isNull() & (
        category != title_case(category)
    )
    has_deadline_spike = (
        col("near_deadline_pct") / 100 * window_days
        >= rules.deadline_rush * DEADLINE_DAYS
    )
    finding = (
        when(is_misspelled, "misspelled_category")
        .when(col("total_returns") < rules.min_returns, "too_few_returns")
        .when(col("final_sale"), "final_sale_not_enforced")
        .when(
            (rate_gap >= rules.notable_gap_points)
            & (col("choice_pct") >= rules.min_choice_pct),
            "many_by_choice",
        )
        .when(rate_gap >= rules.notable_gap_points, "many_faults")
        .when(
            (rate_gap <= -rules.notable_gap_points) & has_deadline_spike,
            "window_too_short",
        )
        .otherwise("in_line")
    )
    should_tighten = col("finding") == "many_by_choice"
    should_relax = col("finding") == "window_too_short"
    rounded_window_days = (
        greatest(ceil(col("covering_wait") / DAYS_PER_WEEK), lit(1)) * DAYS_PER_WEEK
    ).cast("int")
    shortened_window_days = when(col("covering_wait").isNull(), window_days).otherwise(
        least(window_days, rounded_window_days)
    )
    return enriched_report.withColumn("finding", finding).withColumns(
        {
            "new_window": when(should_tighten, shortened_window_days)
            .when(should_relax, window_days + DAYS_PER_WEEK)
            .otherwise(window_days),
            "new_fee": when(should_tighten, fee + rules.fee_step_pct).otherwise(fee),
            "new_final_sale": col("final_sale"),
            "rationale": _build_rationale(rules),
            "measures": _recommend_actions(rules),
        }
    )


def _summarize_discretionary_returns(
    profile: DataFrame, rules: DraftingRules
) -> DataFrame:
    """Compute each category's share of discretionary returns and the ``coverage_pct`` percentile of their ``wait``."""
    category_window = Window.partitionBy("product_category")
    discretionary_returns = when(col("by_choice"), col("returns"))
    count_with_known_wait = F.sum(when(col("wait").isNotNull(), discretionary_returns))
    meets_coverage = (
        count_with_known_wait.over(category_window.orderBy("wait")) * 100
        >= count_with_known_wait.over(category_window) * rules.coverage_pct
    )
    return (
        profile.withColumn("covers", meets_coverage)
        .groupBy("product_category")
        .agg(
            percent(
                coalesce_zero(F.sum(discretionary_returns)), F.sum("returns")
            ).alias("choice_pct"),
            F.min(when(col("covers"), col("wait"))).alias("covering_wait"),
        )
    )


def _format_number(value: Column | str) -> Column:
    return format_number(value, 1)


def _build_rationale(rules: DraftingRules) -> Column:
    direction = when(col("gap_points") < 0, "below").otherwise("above")
    conclusions = {
        "too_few_returns": concat_phrase("That is too few to judge the terms by."),
        "misspelled_category": concat_phrase(
            "No policy has this spelling, so correct the catalog instead of the terms."
        ),
        "final_sale_not_enforced": concat_phrase(
            "The category is a final sale, so enforce that before changing its terms."
        ),
        "many_by_choice": join_sentences(
            concat_phrase(
                _format_number("choice_pct"),
                "% of them were the customer's own choice, which stricter terms discourage.",
            ),
            concat_phrase(
                f"{rules.coverage_pct}% of those were requested within ",
                col("covering_wait"),
                " days.",
            ),
        ),
        "many_faults": concat_phrase(
            "Most were due to faults in goods or delivery, which stricter terms would not prevent."
        ),
        "window_too_short": concat_phrase(
            _format_number("near_deadline_pct"),
            "% came in the last days, so customers are rushed.",
        ),
        "in_line": concat_phrase("The figures themselves call for no change."),
    }
    return join_sentences(
        concat_phrase(
            col("total_returns"),
            " returns were requested from ",
            col("analysis_period"),
            ".",
        ),
        concat_phrase(
            "That is ", _format_number("return_rate_pct"), " per 100 orders,"
        ),
        concat_phrase(
            _format_number(F.abs("gap_points")),
            " points ",
            direction,
            " the overall rate.",
        ),
        *(
            when(col("finding") == finding, text)
            for finding, text in conclusions.items()
        ),
    )


def _recommend_actions(rules: DraftingRules) -> Column:
    """Return recommended actions for the category owner, other than changing policy terms."""
    top_reasons = col("top_reasons.reason")
    abuse_refund_pct = percent("abuse_refund_total", "total_refund_cost")
    action_conditions = {
        "Check the returns of high-risk accounts by hand": abuse_refund_pct
        >= rules.abuse_pct,
        "Raise the defects with the suppliers": array_contains(
            top_reasons, "DEFECTIVE"
        ),
        "Check the listings, and ask for a photo with such claims": array_contains(
            top_reasons, "NOT_AS_DESCRIBED"
        ),
        "Improve the size guide": array_contains(top_reasons, "SIZE_FIT"),
        "Look into the months in which one reason jumped": col("spike_count") > 0,
    }
    has_enough_returns = col("total_returns") >= rules.min_returns
    return matching_labels(
        {
            action: has_enough_returns & condition
            for action, condition in action_conditions.items()
        }
    )
