"""Compliance review of submitted proposals. Unlike generated drafts, these are assessed without being modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    size,
    when,
)

from aftersale.advisor import backtest
from aftersale.advisor.compliance import MAX_RISK, ComplianceLimits
from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.display import matching_labels
from aftersale.functions.periods import Period
from aftersale.functions.text import title_case
from aftersale.operators.joins import join_lookup
from aftersale.plans.policy import REVIEW_MONTHS
from aftersale.shop import Shop

CATEGORY = "product_category"


def review_proposals(
    proposals: DataFrame,
    shop: Shop,
    category: str | None = None,
    limits: ComplianceLimits = ComplianceLimits(),
) -> DataFrame:
    """Assign each proposal a compliance status, ``issues`` and ``suggestions``, optionally filtering by category.

    A proposal fails for an unknown category or a window below the minimum, is flagged for a new final sale, and needs
    revision for a fee above the maximum. ``affected_customers`` counts customers whose refunds would have been lower
    during the review period; ``legitimate_customers`` counts the subset without a high abuse risk. The risk score
    increases by one per stricter term, one per issue and five on failure.
    """
    if category is not None:
        proposals = proposals.filter(col(CATEGORY) == category)
    terms = backtest.with_current_and_proposed_terms(
        proposals, shop.bronze["return_policy"]
    )
    catalog_categories = (
        shop.silver["products"]
        .select(title_case("category").alias(CATEGORY))
        .distinct()
    )
    is_unknown_category = col("sold").isNull()
    is_window_too_short = col("new_window") < limits.min_window_days
    introduces_final_sale = col("new_final_sale") & ~col("final_sale")
    checks = [
        (
            "unknown_category",
            is_unknown_category,
            "Name a category exactly as the catalog spells it.",
        ),
        (
            "short_window",
            is_window_too_short,
            f"Allow at least {limits.min_window_days} days for a return.",
        ),
        (
            "new_final_sale",
            introduces_final_sale,
            "Announce the final sale before purchase, and still take back faulty goods.",
        ),
        (
            "high_fee",
            col("new_fee") > limits.max_fee_pct,
            f"Lower the fee to {limits.max_fee_pct}% or less.",
        ),
    ]
    tightened_count = expr(
        "int(new_window < window) + int(new_fee > fee) + int(new_final_sale > final_sale)"
    )
    relaxed_count = expr(
        "int(new_window > window) + int(new_fee < fee) + int(new_final_sale < final_sale)"
    )
    issues = matching_labels({issue: condition for issue, condition, _ in checks})
    fails_compliance = is_unknown_category | is_window_too_short
    terms_with_catalog = join_lookup(
        terms, catalog_categories.withColumn("sold", lit(True)), CATEGORY, "left"
    )
    impact = (
        when(tightened_count > relaxed_count, "negative")
        .when(relaxed_count > tightened_count, "positive")
        .otherwise("neutral")
    )
    enriched_proposals = terms_with_catalog.join(
        _count_affected_customers(terms, shop), "policy_id", "left"
    )
    return enriched_proposals.select(
        "policy_id",
        CATEGORY,
        when(fails_compliance, "fail")
        .when(introduces_final_sale, "flag")
        .otherwise("pass")
        .alias("compliance_status"),
        issues.alias("issues"),
        matching_labels(
            {suggestion: condition for _, condition, suggestion in checks}
        ).alias("suggestions"),
        when(fails_compliance, "reject")
        .when(size(issues) > 0, "revise")
        .otherwise("approve")
        .alias("final_recommendation"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("affected_customers", "legitimate_customers")
        ),
        impact.alias("customer_impact"),
        least(
            1 + tightened_count + size(issues) + 5 * fails_compliance.cast("int"),
            lit(MAX_RISK),
        ).alias("risk_score"),
    )


def _count_affected_customers(terms: DataFrame, shop: Shop) -> DataFrame:
    returns = backtest.filter_accepted_returns(
        shop.gold["customer_returns"], Period.full_months(shop.as_of, REVIEW_MONTHS)
    )
    return_customers = returns.select(CATEGORY, "return_id", "customer_id").distinct()
    discretionary_returns = join_lookup(
        return_customers,
        backtest.deduplicate_returns(returns).filter("by_choice"),
        [CATEGORY, "return_id"],
    )
    high_risk_customers = shop.gold["abuse_signals"].filter(
        "abuse_risk_level = 'high_risk'"
    )
    returns_with_risk = join_lookup(
        discretionary_returns,
        high_risk_customers.selectExpr("customer_id", "true AS risky"),
        "customer_id",
        "left",
    )
    return (
        returns_with_risk.join(terms, CATEGORY)
        .filter(col("refund") * backtest.refund_savings_ratio() > 0)
        .groupBy("policy_id", "customer_id")
        .agg(F.max("risky").alias("risky"))
        .filter("customer_id IS NOT NULL")
        .groupBy("policy_id")
        .agg(
            count("*").alias("affected_customers"),
            count_if(isnull("risky")).alias("legitimate_customers"),
        )
    )
