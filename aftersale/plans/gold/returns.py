"""Return and refund status tracking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from aftersale import codes
from aftersale.functions.display import map_code_to_text
from aftersale.operators.joins import (
    skew_safe_left_join,
    join_lookup,
    pad_missing_children,
    semi_join,
)
from aftersale.operators.shapes import select_columns
from aftersale.plans.gold.payments import get_latest_charge_and_refund
from aftersale.tables import Tables

CUSTOMER_RETURNS_COLUMNS = """
    customer_id customer_name email
    return_id order_id product_id product_name product_category sku
    return_reason reason_label return_status refund_amount refund_method requested_at completed_at days_in_process
    order_date order_status days_since_order
    returned_quantity original_price original_line_total
    return_carrier return_tracking_number return_shipment_status return_estimated_arrival return_shipment_delayed
    return_status_description
""".split()


def customer_returns(silver: Tables) -> DataFrame:
    """Build one row per return and shipment, joining product, order and order item on the return's own foreign keys.

    Returns with no matching customer are dropped. Any other unmatched join leaves its columns null.
    """
    shipments = select_columns(
        silver["shipping"],
        "return_id",
        return_carrier="carrier",
        return_tracking_number="tracking_number",
        return_shipment_status="status",
        return_estimated_arrival="estimated_delivery",
        return_shipment_delayed="is_delayed",
    )
    # order_items is the largest table and few items are returned, so filter it before converting amounts and joining.
    returned_items = select_columns(
        semi_join(silver["order_items"], silver["returns"], "order_item_id"),
        "order_item_id",
        returned_quantity="quantity",
        original_price="unit_price",
        original_line_total="line_total",
    )
    orders = select_columns(
        silver["orders"],
        "order_id",
        "order_date",
        "days_since_order",
        order_status="status",
    )
    products = select_columns(
        silver["products"],
        "product_id",
        "product_name",
        "sku",
        product_category="category",
    )

    returns = silver["returns"]
    enriched_returns = returns.join(
        pad_missing_children(shipments, returns, "return_id"), "return_id"
    )
    for lookup, join_key in (
        (returned_items, "order_item_id"),
        (orders, "order_id"),
        (products, "product_id"),
    ):
        enriched_returns = skew_safe_left_join(
            enriched_returns, lookup, join_key, origin=returns
        )
    description = map_code_to_text("return_status", codes.RETURN_STATUS_DESCRIPTIONS)
    enriched_returns = enriched_returns.withColumn(
        "return_status_description", description
    )
    return _join_customers(enriched_returns, silver).selectExpr(
        CUSTOMER_RETURNS_COLUMNS
    )


def refund_status(silver: Tables) -> DataFrame:
    """Build one row per return of a known customer, with its refund, original payment and refund timeline message.

    Payments reference an order but not a return, so all returns of an order show the same charge and refund.
    """
    returns_with_products = skew_safe_left_join(
        silver["returns"],
        select_columns(silver["products"], "product_id", "product_name"),
        "product_id",
    )
    returns_with_payments = join_lookup(
        returns_with_products,
        get_latest_charge_and_refund(silver["payments"]),
        "order_id",
        "left",
    )
    timeline_message = coalesce(
        when(
            col("return_status") == "received",
            map_code_to_text("refund_method", codes.REFUND_MESSAGES_BY_METHOD),
        ),
        map_code_to_text("return_status", codes.REFUND_MESSAGES_BY_STATUS),
        lit(codes.DEFAULT_REFUND_MESSAGE),
    )
    return _join_customers(returns_with_payments, silver).select(
        "return_id",
        "customer_id",
        "customer_name",
        "email",
        "order_id",
        "product_name",
        "refund_amount",
        "refund_method",
        "return_status",
        "requested_at",
        "completed_at",
        "days_in_process",
        col("refund.payment_status").alias("refund_payment_status"),
        col("refund.paid_at").alias("refund_processed_at"),
        col("refund.transaction_ref").alias("refund_transaction_ref"),
        timeline_message.alias("refund_timeline_message"),
        col("charge.payment_method").alias("original_payment_method"),
        col("charge.amount").alias("original_payment_amount"),
    )


def _join_customers(returns: DataFrame, silver: Tables) -> DataFrame:
    return join_lookup(
        returns,
        select_columns(silver["customers"], "customer_id", "customer_name", "email"),
        "customer_id",
    )
