"""Monthly advisor job: export category reports, then draft, validate, document and log policy proposals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from aftersale.advisor import backtest, compliance, drafting
from aftersale.advisor.compliance import ComplianceLimits
from aftersale.advisor.document import render_policy_document
from aftersale.advisor.drafting import DraftingRules
from aftersale.advisor.history import AUTOMATIC_AUTHOR, PolicyHistory, with_evidence
from aftersale.functions.display import concat_phrase
from aftersale.functions.periods import Period, add_months, month_start, as_of_timestamp
from aftersale.plans.policy import REVIEW_MONTHS
from aftersale.plans.policy.report import build_category_report
from aftersale.session import checkpoint
from aftersale.shop import Shop
from aftersale.sources import exports
from aftersale.sources.warehouse import Warehouse


def export_category_reports(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Export each category's report as one JSON record under ``category_reports``, and return the records."""
    report = build_category_report(shop)
    output_dir = f"{warehouse.folder}/category_reports"
    exports.write_json_lines(report, output_dir)
    return exports.read_json_lines(warehouse.spark, output_dir, report.schema).drop(
        "field_count"
    )


def run_advisor(
    shop: Shop,
    warehouse: Warehouse,
    rules: DraftingRules = DraftingRules(),
    limits: ComplianceLimits = ComplianceLimits(),
) -> DataFrame:
    """Propose terms for every category, effective next month, and return the assessed drafts.

    Documents are written under ``policy_drafts`` and proposals are logged in the policy history. Proposal IDs are
    derived from the month and category, so logging is idempotent within a month. Drafts that fail the compliance
    review are returned but not logged.
    """
    report = export_category_reports(shop, warehouse)
    release = (
        warehouse.releases("policy_drafts")
        .draft()
        .write({"drafts": build_proposals(shop, report, rules, limits)})
    )
    drafts = release["drafts"]
    drafts.select("policy_id", "policy_document").write.partitionBy("policy_id").text(
        release.location("documents")
    )
    release.seal(as_of=shop.as_of.isoformat())

    proposals = drafts.filter("compliance_status <> 'fail'").withColumns(
        {
            "proposed_at": as_of_timestamp(shop.as_of),
            "proposed_by": lit(AUTOMATIC_AUTHOR),
            "policy_document_url": concat_phrase(
                release.location("documents/policy_id="), col("policy_id")
            ),
        }
    )
    PolicyHistory(warehouse).log(
        with_evidence(proposals, shop.bronze["return_policy"], report)
    )
    return drafts


def build_proposals(
    shop: Shop, report: DataFrame, rules: DraftingRules, limits: ComplianceLimits
) -> DataFrame:
    """Draft terms for each category in the report, enforce compliance limits, then backtest and assess the drafts."""
    period = Period.full_months(shop.as_of, REVIEW_MONTHS)
    profile = checkpoint(
        backtest.build_return_profile(shop.gold["customer_returns"], period)
    )
    revised_drafts = compliance.enforce_limits(
        drafting.draft(report, shop.bronze["return_policy"], profile, rules), limits
    )
    policy_id = concat_phrase(
        f"ADV-{shop.as_of:%Y%m}-", F.hex(xxhash64("product_category"))
    )
    backtested_drafts = backtest.with_impact_estimates(
        checkpoint(revised_drafts.withColumn("policy_id", policy_id)), profile
    )
    return compliance.assess_drafts(backtested_drafts, limits).select(
        "policy_id",
        "product_category",
        "finding",
        col("window").alias("present_return_window_days"),
        col("new_window").alias("proposed_return_window_days"),
        col("fee").try_cast("decimal(5,2)").alias("present_restocking_fee_pct"),
        col("new_fee").try_cast("decimal(5,2)").alias("proposed_restocking_fee_pct"),
        col("final_sale").alias("proposed_is_final_sale"),
        "rationale",
        "measures",
        "estimated_return_reduction_pct",
        "estimated_cost_savings",
        "estimated_customer_impact",
        "compliance_status",
        "issues",
        "risk_score",
        "recommendation",
        render_policy_document(add_months(month_start(shop.as_of), 1)).alias(
            "policy_document"
        ),
    )
