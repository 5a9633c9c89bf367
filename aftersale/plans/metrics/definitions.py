"""Definitions of the four metric views.

Sums and means are computed over source rows, so an order with two invoices or a return with two shipments is counted
twice. Invoice amounts are counted once per line item; ``summaries.invoice_metrics_per_invoice`` avoids this.
"""

from collections.abc import Mapping

from aftersale.plans.metrics.view import MetricView, Term
from aftersale.sources.glossary import COLUMN_DESCRIPTIONS


def _columns(*names: str) -> list[Term]:
    return [Term(name, name, COLUMN_DESCRIPTIONS[name]) for name in names]


def _sum_measures(*names: str) -> list[Term]:
    return [Term(name, f"sum({name})", COLUMN_DESCRIPTIONS[name]) for name in names]


def _count_distinct_sql(column: str, where: str | None = None) -> str:
    # FILTER lets counts on the same column share one pass over its distinct values; a CASE inside the count would not.
    return f"count(DISTINCT {column})" + (f" FILTER (WHERE {where})" if where else "")


def _money_sum_sql(column: str) -> str:
    return f"cast(sum({column}) AS decimal(22, 2))"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), {denominator})"


def _mean_sql(column: str) -> str:
    # Use sum / count because avg() on a decimal keeps only four extra decimal places.
    return _ratio_sql(f"sum({column})", f"count({column})")


def _count_returns_sql(*statuses: str) -> str:
    return _count_distinct_sql(
        "return_id", f"return_status IN ({', '.join(map(repr, statuses))})"
    )


ORDER_METRICS = MetricView(
    name="order_metrics",
    source="customer_orders",
    comment="Orders, revenue and customers",
    dimensions=(
        *_columns("customer_id", "customer_name", "loyalty_tier"),
        Term(
            "order_month",
            "date_trunc('month', order_date)",
            "Month in which the order was placed",
        ),
        Term("order_day", "to_date(order_date)", "Day on which the order was placed"),
        *_columns("order_status", "payment_status", "payment_method", "order_channel"),
    ),
    measures=(
        Term(
            "total_orders",
            _count_distinct_sql("order_id"),
            "Distinct orders, cancelled ones included",
        ),
        Term(
            "total_revenue",
            _money_sum_sql("order_total"),
            "Sum of the order totals, cancelled orders included",
        ),
        Term("avg_order_value", _mean_sql("order_total"), "Mean order total"),
        Term("total_items_sold", "sum(item_count)", "Order lines, not units"),
        Term(
            "unique_customers",
            _count_distinct_sql("customer_id"),
            "Distinct customers who ordered",
        ),
        Term(
            "revenue_per_customer",
            _ratio_sql("sum(order_total)", _count_distinct_sql("customer_id")),
            "Revenue over customers",
        ),
        Term(
            "overdue_invoices",
            _count_distinct_sql("order_id", "is_overdue"),
            "Orders with an invoice past its due date",
        ),
    ),
)

RETURN_METRICS = MetricView(
    name="return_metrics",
    source="customer_returns",
    comment="Returns, their progress and their refunds",
    dimensions=(
        *_columns(
            "customer_id",
            "customer_name",
            "return_status",
            "return_reason",
            "reason_label",
        ),
        *_columns(
            "product_category", "product_name", "refund_method", "return_carrier"
        ),
        Term(
            "return_month",
            "date_trunc('month', requested_at)",
            COLUMN_DESCRIPTIONS["return_month"],
        ),
    ),
    measures=(
        Term("total_returns", _count_distinct_sql("return_id"), "Distinct returns"),
        Term(
            "total_refund_amount",
            _money_sum_sql("refund_amount"),
            "Sum of the refund amounts, paid out or not",
        ),
        Term(
            "avg_refund_amount",
            _mean_sql("refund_amount"),
            "Mean refund amount, rejected returns included",
        ),
        Term(
            "avg_days_to_process",
            _mean_sql("days_in_process"),
            "Mean days in process, open returns included",
        ),
        Term(
            "returns_in_transit",
            _count_returns_sql("shipped_back"),
            "Returns on their way back",
        ),
        Term(
            "pending_refunds",
            _count_returns_sql("approved", "shipped_back", "received"),
            "Accepted returns that are not refunded yet",
        ),
        Term(
            "completed_refunds",
            _count_returns_sql("refund_processed"),
            "Refunded returns",
        ),
        Term("rejected_returns", _count_returns_sql("rejected"), "Rejected returns"),
        Term(
            "rejection_rate",
            _ratio_sql(
                f"100 * {_count_returns_sql('rejected')}",
                _count_distinct_sql("return_id"),
            ),
            "Rejected returns per 100 returns",
        ),
    ),
)

INVOICE_METRICS = MetricView(
    name="invoice_metrics",
    source="invoice_details",
    comment="Invoices and their payment; an invoice's amounts count once for each of its lines",
    dimensions=(
        *_columns("customer_id", "customer_name"),
        Term(
            "invoice_month",
            "date_trunc('month', invoice_date)",
            "Month in which the invoice was issued",
        ),
        Term(
            "invoice_day",
            "to_date(invoice_date)",
            "Day on which the invoice was issued",
        ),
        *_columns(
            "payment_status",
            "payment_method",
            "product_category",
            "brand",
            "order_channel",
        ),
        Term(
            "is_overdue",
            "string(is_overdue)",
            "The text true if the due date has passed, else false",
        ),
    ),
    measures=(
        Term("total_invoices", _count_distinct_sql("invoice_id"), "Distinct invoices"),
        Term(
            "total_invoiced_amount",
            _money_sum_sql("invoice_total"),
            "Invoice totals, summed over lines",
        ),
        Term(
            "total_tax_collected",
            _money_sum_sql("tax"),
            "Invoice tax, summed over lines",
        ),
        Term(
            "total_shipping_revenue",
            _money_sum_sql("shipping"),
            "Invoice shipping, summed over lines",
        ),
        Term(
            "avg_invoice_value",
            _mean_sql("invoice_total"),
            "Mean invoice total, weighted by lines",
        ),
        Term(
            "overdue_invoice_count",
            _count_distinct_sql("invoice_id", "is_overdue"),
            "Invoices past their due date",
        ),
        Term(
            "total_line_items",
            _count_distinct_sql("order_item_id"),
            "Distinct invoiced order lines",
        ),
    ),
)

POLICY_METRICS = MetricView(
    name="policy_metrics",
    source="return_analysis",
    comment="How the return policies work out; the means weigh every brand and month alike",
    dimensions=tuple(
        _columns("product_category", "brand", "return_month", "current_return_window")
    ),
    measures=(
        *_sum_measures("total_returns"),
        Term(
            "total_refund_cost",
            _money_sum_sql("total_refund_cost"),
            COLUMN_DESCRIPTIONS["total_refund_cost"],
        ),
        Term(
            "avg_return_rate",
            _mean_sql("return_rate_pct"),
            "Mean of the returns per 100 returned orders",
        ),
        Term(
            "avg_processing_days",
            _mean_sql("avg_processing_days"),
            "Mean of the mean days in process",
        ),
        *_sum_measures(
            "defective_returns",
            "changed_mind_returns",
            "wrong_item_returns",
            "size_fit_returns",
        ),
        Term(
            "avg_rejection_rate",
            _mean_sql("rejection_rate_pct"),
            "Mean of the rejection rates",
        ),
        Term(
            "defective_rate",
            _ratio_sql("100 * sum(defective_returns)", "sum(total_returns)"),
            "Defects per 100 returns",
        ),
    ),
)

METRIC_VIEWS = {
    view.name: view
    for view in (ORDER_METRICS, RETURN_METRICS, INVOICE_METRICS, POLICY_METRICS)
}


def get_metric_view(
    name: str, views: Mapping[str, MetricView] = METRIC_VIEWS
) -> MetricView:
    if name not in views:
        raise ValueError(
            f"There is no metric view {name}; choose from {', '.join(views)}"
        )
    return views[name]
