"""Reconcile amounts across the order, invoice, payment and return systems.

Records are deduplicated to their latest version. The feeds are unioned and aggregated by order instead of being
joined, which avoids join fan-out.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from aftersale.functions.arithmetic import money_sum, coalesce_zero
from aftersale.functions.display import matching_labels
from aftersale.operators.latest import get_latest_per_key
from aftersale.operators.shapes import select_columns, union_by_name
from aftersale.plans.silver.tables import SILVER_TABLES
from aftersale.tables import Tables

# Systems that round each line independently may differ by a few cents.
TOLERANCE = Decimal("0.05")

AMOUNT_COLUMNS = (
    "order_total",
    "goods_total",
    "lines_total",
    "invoiced",
    "paid",
    "refunds_granted",
    "refunds_paid",
)


def reconcile_orders(silver: Tables, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Find orders whose ``AMOUNT_COLUMNS`` do not reconcile, and list the failed checks in ``discrepancies``.

    An order must always have items, must be invoiced once shipped, and must be fully paid once it is delivered or one
    of its invoices is past due. Cancelled orders are exempt from these requirements.
    """

    def get_latest_records(table_name: str, *columns: str) -> DataFrame:
        key = SILVER_TABLES[table_name].key
        return get_latest_per_key(
            silver[table_name].select(key, "ingested_at", *columns),
            key,
            ["ingested_at"],
        )

    orders = get_latest_records(
        "orders", "status", "total_amount", "tax_amount", "shipping_cost"
    ).selectExpr(
        "order_id",
        "status",
        "total_amount AS order_total",
        "total_amount - tax_amount - shipping_cost AS goods_total",
    )
    order_items = select_columns(
        get_latest_records("order_items", "order_id", "line_total"),
        "order_id",
        lines_total="line_total",
    )
    invoices = select_columns(
        get_latest_records("invoices", "order_id", "total", "is_overdue"),
        "order_id",
        "is_overdue",
        invoiced="total",
    )
    payments = get_latest_records(
        "payments", "order_id", "payment_status", "amount"
    ).selectExpr(
        "order_id",
        "if(payment_status = 'completed', amount, NULL) AS paid",
        "if(payment_status = 'refunded', amount, NULL) AS refunds_paid",
    )
    returns = get_latest_records(
        "returns", "order_id", "return_status", "refund_amount"
    ).selectExpr(
        "order_id",
        "if(return_status = 'refund_processed', refund_amount, NULL) AS refunds_granted",
    )

    def exceeds(amount: Column, limit: Column) -> Column:
        return amount - limit > lit(tolerance)

    def amounts_differ(left_column: str, right_column: str) -> Column:
        return F.abs(col(left_column) - col(right_column)) > lit(tolerance)

    status = col("status")
    is_active = status != "cancelled"
    is_payment_due = is_active & ((status == "delivered") | col("is_overdue"))
    state_aggregations = {
        "status": F.max,
        "is_overdue": bool_or,
        "has_lines": bool_or,
        "has_invoice": bool_or,
    }
    order_items = order_items.withColumn("has_lines", lit(True))
    invoices = invoices.withColumn("has_invoice", lit(True))
    discrepancy_checks = {
        "lines_differ": amounts_differ("lines_total", "goods_total"),
        "invoices_differ": amounts_differ("invoiced", "order_total"),
        "overpaid": exceeds(col("paid"), col("order_total")),
        "refund_not_paid": exceeds(
            col("refunds_granted"), coalesce_zero("refunds_paid")
        ),
        "refunded_more_than_paid": exceeds(col("refunds_paid"), coalesce_zero("paid")),
        "underpaid": is_payment_due
        & exceeds(col("order_total"), coalesce_zero("paid")),
        "no_lines": is_active & col("has_lines").isNull(),
        "not_invoiced": status.isin("shipped", "delivered")
        & col("has_invoice").isNull(),
    }
    return (
        union_by_name([orders, order_items, invoices, payments, returns])
        .groupBy("order_id")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in state_aggregations.items()
            ),
            *(money_sum(name).alias(name) for name in AMOUNT_COLUMNS)
        )
        .withColumn("discrepancies", matching_labels(discrepancy_checks))
        .filter("status IS NOT NULL AND size(discrepancies) > 0")
        .drop(*state_aggregations)
    )
