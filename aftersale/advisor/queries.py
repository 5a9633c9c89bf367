"""Advisor queries over a data directory. All writes go to a trial warehouse."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.advisor import backtest, review, tools
from aftersale.advisor.history import (
    PolicyHistory,
    deduplicate_proposals,
    with_evidence,
)
from aftersale.advisor.monthly import export_category_reports, run_advisor
from aftersale.functions.periods import Period
from aftersale.plans.policy import REVIEW_MONTHS
from aftersale.shop import open_shop
from aftersale.sources.extract import read_input
from aftersale.sources.warehouse import Warehouse


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return one JSON record per category, covering return rate, trend, reasons, cost, abuse and timing."""
    return export_category_reports(
        open_shop(spark, data_dir), Warehouse.for_trial(spark)
    )


def get_return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the return analysis for every category that has a policy, with months ranked newest first."""
    shop = open_shop(spark, data_dir)
    return tools.get_return_analysis(
        shop, shop.bronze["return_policy"].select("product_category")
    )


def get_abuse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the top 20 customers by return rate within each most-returned category."""
    shop = open_shop(spark, data_dir)
    return tools.get_abuse_signals(shop, shop.silver["products"].select("category"))


def get_current_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the policy rows for every category in the catalog."""
    shop = open_shop(spark, data_dir)
    return tools.get_current_policy(shop, shop.silver["products"].select("category"))


def log_policy_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the proposals in ``policy_proposals`` with current terms and supporting data, and return the history."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse.for_trial(spark)
    proposals = deduplicate_proposals(read_input(spark, data_dir, "policy_proposals"))
    history = PolicyHistory(warehouse)
    history.log(
        with_evidence(
            proposals,
            shop.bronze["return_policy"],
            export_category_reports(shop, warehouse),
        )
    )
    return history.read()


def merge_policy_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the decisions in ``policy_proposals`` into the history, and return each proposal's status."""
    entries = read_input(spark, data_dir, "policy_proposals")
    history = PolicyHistory(Warehouse.for_trial(spark))
    history.log(deduplicate_proposals(entries))
    history.merge_reviews(entries)
    proposal_columns = [
        "policy_id",
        "product_category",
        "proposed_at",
        "proposed_return_window_days",
    ]
    return history.read().select(
        *proposal_columns, "status", "reviewed_by", "reviewed_at"
    )


def draft_policy_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft, validate, document and log next month's return policy for every category."""
    return run_advisor(open_shop(spark, data_dir), Warehouse.for_trial(spark))


def backtest_policy_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each proposal's claimed impact with a backtest over the last six full months."""
    shop = open_shop(spark, data_dir)
    proposals = deduplicate_proposals(read_input(spark, data_dir, "policy_proposals"))
    profile = backtest.build_return_profile(
        shop.gold["customer_returns"], Period.full_months(shop.as_of, REVIEW_MONTHS)
    )
    return backtest.backtest_proposals(proposals, shop.bronze["return_policy"], profile)


def review_policy_proposals(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return the compliance status, issues and affected customer counts for each submitted proposal."""
    proposals = deduplicate_proposals(read_input(spark, data_dir, "policy_proposals"))
    return review.review_proposals(proposals, open_shop(spark, data_dir), category)
