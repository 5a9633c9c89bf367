"""Metric view queries over a data directory, at the grains used by the standard dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from aftersale.plans.metrics import summaries
from aftersale.plans.metrics.definitions import get_metric_view
from aftersale.shop import open_shop


def _evaluate_view(
    spark: SparkSession, data_dir: str, view_name: str, dimensions: Sequence[str]
) -> DataFrame:
    view = get_metric_view(view_name)
    return view.evaluate(open_shop(spark, data_dir).gold[view.source], dimensions)


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by month, loyalty tier, order status, payment and channel."""
    dimensions = [
        "order_month",
        "loyalty_tier",
        "order_status",
        "payment_status",
        "payment_method",
        "order_channel",
    ]
    return _evaluate_view(spark, data_dir, "order_metrics", dimensions)


def return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and refunds by month, category, reason, refund method and carrier."""
    dimensions = [
        "return_month",
        "product_category",
        "return_reason",
        "refund_method",
        "return_carrier",
    ]
    return _evaluate_view(spark, data_dir, "return_metrics", dimensions)


def invoice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by month, payment, category, channel and overdue flag, counting amounts once per line item."""
    payment_dimensions = ["payment_status", "payment_method"]
    dimensions = [
        "invoice_month",
        *payment_dimensions,
        "product_category",
        "order_channel",
        "is_overdue",
    ]
    return _evaluate_view(spark, data_dir, "invoice_metrics", dimensions)


def invoice_metrics_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by month and brand, counting each invoice's amounts once per group."""
    invoice_details = open_shop(spark, data_dir).gold["invoice_details"]
    return summaries.invoice_metrics_per_invoice(
        invoice_details, ["invoice_month", "brand"]
    )


def policy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return policy performance metrics by category, return window and month."""
    return _evaluate_view(
        spark,
        data_dir,
        "policy_metrics",
        ["product_category", "current_return_window", "return_month"],
    )


def query_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "order_metrics",
    dimensions: Sequence[str] = ("loyalty_tier", "order_channel", "order_day"),
    measures: Sequence[str] = (
        "total_orders",
        "unique_customers",
        "total_revenue",
        "revenue_per_customer",
    ),
    where: Column | str | None = None,
) -> DataFrame:
    """Evaluate a metric view's measures for every subset of the given dimensions, for dashboard drill-down."""
    definition = get_metric_view(view)
    return definition.evaluate_subsets(
        open_shop(spark, data_dir).gold[definition.source], dimensions, measures, where
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, returns and invoices per customer for support staff."""
    return summaries.customer_metrics(open_shop(spark, data_dir).gold)


def approx_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by month and channel, with all subtotals, in a single pass."""
    return summaries.estimate_order_metrics(
        summaries.build_order_sketches(open_shop(spark, data_dir).silver)
    )
