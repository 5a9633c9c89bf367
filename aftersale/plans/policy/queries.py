"""The policy team's recurring reports over a data directory. Numbers in the docstrings are the default values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aftersale.functions.periods import Period
from aftersale.plans.policy import REVIEW_MONTHS, cohorts, costs, rates, reasons, timing
from aftersale.shop import Shop, open_shop


def _get_review_period(shop: Shop, months: int) -> Period:
    return Period.full_months(shop.as_of, months)


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per 100 orders for each category in the current quarter."""
    shop = open_shop(spark, data_dir)
    return rates.compute_return_rates(
        shop.silver, "product_category", Period.quarter(shop.as_of)
    )


def brand_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands by returns per 100 orders."""
    return rates.rank_brands(open_shop(spark, data_dir).silver)


def category_vs_overall(
    spark: SparkSession, data_dir: str, months: int = REVIEW_MONTHS
) -> DataFrame:
    """Compare each category's return rate to the overall rate over the last six full months."""
    shop = open_shop(spark, data_dir)
    return rates.compare_to_overall_rate(shop.silver, _get_review_period(shop, months))


def category_rate_trend(
    spark: SparkSession, data_dir: str, months: int = REVIEW_MONTHS
) -> DataFrame:
    """Compute each category's monthly return rate and trend direction over the last six full months."""
    shop = open_shop(spark, data_dir)
    return rates.compute_monthly_trend(shop.silver, _get_review_period(shop, months))


def return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of items returned within 7, 14 and 30 days and in total, per order month and category."""
    shop = open_shop(spark, data_dir)
    return cohorts.build_return_cohorts(shop.silver, shop.as_of)


def defective_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend of returns due to defects."""
    return reasons.compute_defective_trend(
        open_shop(spark, data_dir).gold["return_analysis"]
    )


def changed_mind_vs_defective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shares of all returns due to a change of mind and to defects."""
    return reasons.changed_mind_vs_defective(
        open_shop(spark, data_dir).gold["return_analysis"]
    )


def brand_defective_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's share of returns due to defects to the overall share."""
    return reasons.compute_brand_defective_rate(
        open_shop(spark, data_dir).gold["return_analysis"]
    )


def compare_reasons(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Electronics", "Clothing"),
) -> DataFrame:
    """Compare return reasons across categories, by default Electronics and Clothing."""
    return reasons.compare_reasons(
        open_shop(spark, data_dir).gold["customer_returns"], categories
    )


def top_reasons(
    spark: SparkSession,
    data_dir: str,
    months: int = REVIEW_MONTHS,
    count: int = reasons.TOP_REASONS,
) -> DataFrame:
    """List the top three return reasons per category over the last six full months."""
    shop = open_shop(spark, data_dir)
    return reasons.top_reasons(
        shop.gold["customer_returns"], _get_review_period(shop, months), count
    )


def reason_spikes(
    spark: SparkSession, data_dir: str, threshold_pct: int = reasons.SPIKE_THRESHOLD_PCT
) -> DataFrame:
    """Detect month-over-month increases of 40 percent or more in returns per category and reason."""
    return reasons.detect_reason_spikes(
        open_shop(spark, data_dir).gold["customer_returns"], threshold_pct
    )


def category_refund_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by refund cost."""
    return costs.rank_categories(open_shop(spark, data_dir).gold["return_analysis"])


def refund_quarter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's refund cost in the current quarter to the previous quarter."""
    shop = open_shop(spark, data_dir)
    return costs.compare_quarterly_refunds(shop.gold["return_analysis"], shop.as_of)


def top_refund_customers(
    spark: SparkSession, data_dir: str, count: int = costs.TOP_CUSTOMERS
) -> DataFrame:
    """List the top ten customers by total refunds paid."""
    return costs.get_top_refund_customers(
        open_shop(spark, data_dir).gold["customer_returns"], count
    )


def high_risk_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at high, medium and low risk of return abuse."""
    return costs.count_customers_by_risk(
        open_shop(spark, data_dir).gold["abuse_signals"]
    )


def category_abuse_exposure(
    spark: SparkSession, data_dir: str, months: int = REVIEW_MONTHS
) -> DataFrame:
    """Count high-risk customers per category over the last six full months, with their share of its refund cost."""
    shop = open_shop(spark, data_dir)
    return costs.compute_abuse_exposure(
        shop.gold["customer_returns"],
        shop.gold["abuse_signals"],
        _get_review_period(shop, months),
    )


def category_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average return processing time per category."""
    return timing.compute_processing_time(
        open_shop(spark, data_dir).gold["customer_returns"]
    )


def rejection_trend(
    spark: SparkSession, data_dir: str, months: int = REVIEW_MONTHS
) -> DataFrame:
    """Compute the share of returns rejected in each of the last six full months."""
    shop = open_shop(spark, data_dir)
    return timing.compute_rejection_trend(
        shop.gold["customer_returns"], _get_review_period(shop, months)
    )


def deadline_clustering(
    spark: SparkSession, data_dir: str, months: int = REVIEW_MONTHS
) -> DataFrame:
    """Compute the days to request a return and the share of requests in the last three days of the return window."""
    shop = open_shop(spark, data_dir)
    return timing.compute_deadline_clustering(
        shop.silver, _get_review_period(shop, months)
    )


def approx_days_to_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of days from order to return request, per category."""
    return timing.compute_days_to_request_percentiles(open_shop(spark, data_dir).silver)


def window_tightening_candidates(
    spark: SparkSession,
    data_dir: str,
    months: int = REVIEW_MONTHS,
    window_days: int = timing.TIGHTER_WINDOW_DAYS,
) -> DataFrame:
    """Find categories with a high return rate, and the returns and refunds that a 21-day window would have excluded."""
    shop = open_shop(spark, data_dir)
    period = _get_review_period(shop, months)
    category_rates = rates.compare_to_overall_rate(shop.silver, period)
    return timing.find_tightening_candidates(
        category_rates, shop.gold["customer_returns"], period, window_days
    )
