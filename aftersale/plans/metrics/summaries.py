"""Cross-view summaries, deduplicated invoice metrics and approximate distinct counts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from aftersale.functions.arithmetic import money_sum, coalesce_zero
from aftersale.functions.periods import truncate_to_month
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import union_by_name
from aftersale.plans.metrics.definitions import (
    INVOICE_METRICS,
    ORDER_METRICS,
    RETURN_METRICS,
)
from aftersale.plans.metrics.view import MetricView
from aftersale.tables import Tables

CUSTOMER_MEASURES = {
    ORDER_METRICS: ("total_orders", "total_revenue"),
    RETURN_METRICS: ("total_returns", "pending_refunds", "total_refund_amount"),
    INVOICE_METRICS: ("total_invoices", "overdue_invoice_count", "total_line_items"),
}

# Each HyperLogLog (HLL) sketch has 2^14 buckets: at most 16 KB, with a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def compute_grand_totals(views: Iterable[MetricView], gold: Tables) -> DataFrame:
    """Compute the grand total of every measure in each view, as ``view_name``, ``measure_name`` and ``measure_value``."""

    def compute_view_totals(view: MetricView) -> DataFrame:
        measure_columns = (col(term.name).cast("double") for term in view.measures)
        totals = view.evaluate(gold[view.source]).select(
            lit(view.name).alias("view_name"), *measure_columns
        )
        return totals.unpivot("view_name", None, "measure_name", "measure_value")

    return union_by_name(map(compute_view_totals, views))


def customer_metrics(gold: Tables) -> DataFrame:
    """Compute order, return and invoice metrics per customer, aggregating each source separately to avoid fan-out."""
    customer_columns = ["customer_id", "customer_name"]
    view_metrics = union_by_name(
        view.evaluate(gold[view.source], customer_columns, names)
        for view, names in CUSTOMER_MEASURES.items()
    )
    measures = (name for names in CUSTOMER_MEASURES.values() for name in names)
    return view_metrics.groupBy(customer_columns).agg(
        *(coalesce_zero(F.max(name)).alias(name) for name in measures)
    )


def invoice_metrics_per_invoice(
    invoice_details: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the invoice measures, counting each invoice once per group rather than once per line item.

    If duplicate rows of an invoice conflict, the maximum of each amount is used.
    """
    line_items = invoice_details.select(
        *INVOICE_METRICS.dimension_columns(dimensions),
        "invoice_id",
        "order_item_id",
        "invoice_total",
        "tax",
        "shipping",
        col("is_overdue").alias("overdue"),
    )
    # Grouping sets deduplicate both invoices (with their amounts) and line items (with null amounts) in one shuffle.
    is_invoice = grouping("invoice_id") == 0
    deduplicated = line_items.groupingSets(
        [[*dimensions, "invoice_id"], [*dimensions, "order_item_id"]],
        *dimensions,
        "invoice_id",
        "order_item_id",
    ).agg(
        *(
            when(is_invoice, F.max(name)).alias(name)
            for name in ("invoice_total", "tax", "shipping", "overdue")
        )
    )
    return deduplicated.groupBy(*dimensions).agg(
        count("invoice_id").alias("total_invoices"),
        money_sum("invoice_total").alias("total_invoiced_amount"),
        money_sum("tax").alias("total_tax_collected"),
        money_sum("shipping").alias("total_shipping_revenue"),
        try_divide(F.sum("invoice_total").cast("double"), count("invoice_total")).alias(
            "avg_invoice_value"
        ),
        count_if("overdue").alias("overdue_invoice_count"),
        count("order_item_id").alias("total_line_items"),
    )


def build_order_sketches(silver: Tables) -> DataFrame:
    """Build row counts and HLL sketches of order and customer ids by month and channel, for known customers' orders.

    Sketches can be stored and merged, and the aggregation shuffles only the sketches, not the raw ids.
    """
    orders = join_lookup(
        silver["orders"], silver["customers"].select("customer_id"), "customer_id"
    )
    return orders.groupBy(
        truncate_to_month("order_date").alias("order_month"),
        col("channel").alias("order_channel"),
    ).agg(
        count("*").alias("order_rows"),
        hll_sketch_agg("order_id", SKETCH_SIZE_LOG2).alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("customers"),
    )


def estimate_order_metrics(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_order_sketches` into estimates by month and channel, with subtotals and a total."""
    by_month = grouping("order_month") == 0
    by_channel = grouping("order_channel") == 0
    grain = (
        when(by_month & by_channel, "month_channel")
        .when(by_month, "month")
        .when(by_channel, "channel")
    )
    estimates = sketches.cube("order_month", "order_channel").agg(
        grain.otherwise("all").alias("grain"),
        F.sum("order_rows").alias("order_rows"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    return estimates.select(
        "grain",
        "order_month",
        "order_channel",
        "order_rows",
        "approx_orders",
        "approx_customers",
    )
