"""Latest payment per invoice or order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from aftersale.operators.latest import get_latest_per_key

# Payments are ordered by paid_at, with nulls treated as oldest. The other columns are tie-breakers.
PAYMENT_SORT_COLUMNS = (
    "paid_at",
    "payment_id",
    "transaction_ref",
    "amount",
    "payment_method",
    "payment_status",
)


def get_latest_payment(payments: DataFrame) -> DataFrame:
    """Return each invoice's latest completed or pending payment, ignoring any later failed or refunded payments."""
    active_payments = payments.filter(
        "payment_status IN ('completed', 'pending') AND invoice_id IS NOT NULL"
    ).select(
        "invoice_id",
        "payment_id",
        "payment_method",
        "payment_status",
        "transaction_ref",
        "amount",
        "paid_at",
    )
    return get_latest_per_key(active_payments, "invoice_id", PAYMENT_SORT_COLUMNS)


def get_latest_charge_and_refund(payments: DataFrame) -> DataFrame:
    """Return each order's latest completed and latest refunded payment as the structs ``charge`` and ``refund``."""
    status = col("payment_status")
    payment = struct(*PAYMENT_SORT_COLUMNS)
    return (
        payments.filter(status.isin("completed", "refunded"))
        .groupBy("order_id")
        .agg(
            F.max(when(status == "completed", payment)).alias("charge"),
            F.max(when(status == "refunded", payment)).alias("refund"),
        )
    )
