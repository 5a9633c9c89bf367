"""Order history and invoice line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from aftersale.operators.joins import (
    skew_safe_left_join,
    join_lookup,
    pad_missing_children,
)
from aftersale.operators.shapes import select_columns
from aftersale.plans.gold.payments import get_latest_payment
from aftersale.tables import Tables

CUSTOMER_ORDERS_COLUMNS = """
    customer_id customer_name email loyalty_tier
    order_id order_date order_status order_total shipping_cost tax_amount order_channel days_since_order
    invoice_id invoice_number invoice_date invoice_subtotal invoice_tax invoice_shipping invoice_total
    invoice_due_date is_overdue invoice_pdf_url
    payment_id payment_method payment_status transaction_ref payment_amount paid_at
    item_count items_total
""".split()

INVOICE_DETAILS_COLUMNS = """
    invoice_id invoice_number invoice_date
    customer_id customer_name email billing_address shipping_address
    order_id order_date order_channel
    order_item_id product_name sku product_category brand quantity unit_price discount_amount line_total
    subtotal tax shipping invoice_total due_date is_overdue pdf_url
    payment_method payment_status transaction_ref paid_at
""".split()


def customer_orders(silver: Tables) -> DataFrame:
    """Build one row per order and invoice, with the customer, latest completed or pending payment and item totals.

    An order without an invoice appears once. Orders with no matching customer are dropped.
    """
    orders = silver["orders"].withColumnsRenamed(
        {
            "status": "order_status",
            "total_amount": "order_total",
            "channel": "order_channel",
        }
    )
    invoice_aliases = {
        f"invoice_{name}": name
        for name in ("subtotal", "tax", "shipping", "total", "due_date", "pdf_url")
    }
    invoices = select_columns(
        silver["invoices"],
        "order_id",
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "is_overdue",
        **invoice_aliases,
    )
    payments = get_latest_payment(silver["payments"]).withColumnRenamed(
        "amount", "payment_amount"
    )
    items_by_order = silver["order_items"].groupBy("order_id")
    item_totals = items_by_order.agg(
        count("*").alias("item_count"), F.sum("line_total").alias("items_total")
    )
    customers = select_columns(
        silver["customers"], "customer_id", "customer_name", "email", "loyalty_tier"
    )

    # Join payments and customers to the narrow tables first to avoid shuffling wide rows.
    invoices_with_payments = join_lookup(
        pad_missing_children(invoices, orders, "order_id"),
        payments,
        "invoice_id",
        "left",
    )
    orders_with_invoices = join_lookup(orders, customers, "customer_id").join(
        invoices_with_payments, "order_id"
    )
    return join_lookup(
        orders_with_invoices, item_totals, "order_id", "left"
    ).selectExpr(CUSTOMER_ORDERS_COLUMNS)


def nest_line_items(order_history: DataFrame, silver: Tables) -> DataFrame:
    """Add each order's items as the sorted array ``line_items``, which is null for an order without items.

    All items of an order are collected into a single value, which Spark limits to 2 GB (roughly ten million items).
    Larger orders can only be served from the flat ``invoice_details`` table.
    """
    products = select_columns(
        silver["products"], "product_id", "product_name", "category", "sku"
    )
    order_items = skew_safe_left_join(silver["order_items"], products, "product_id")
    order_items = order_items.withColumnRenamed("discount_amount", "discount")
    item_struct = struct(
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "discount",
        "line_total",
        "sku",
    )
    # The product join spreads an order's items across partitions, so partial aggregation would only add a sort.
    items_by_order = order_items.repartition("order_id").groupBy("order_id")
    nested_items = items_by_order.agg(
        sort_array(collect_list(item_struct)).alias("line_items")
    )
    return join_lookup(order_history, nested_items, "order_id", "left").select(
        *order_history.columns, "line_items"
    )


def invoice_details(silver: Tables) -> DataFrame:
    """Build one row per invoice and order item. Invoice-level amounts are repeated in full on every row.

    Invoices with no matching customer or order are dropped. An order without items yields one row with null item columns.
    """
    invoices = silver["invoices"].withColumnRenamed("total", "invoice_total")
    customers = select_columns(
        silver["customers"],
        "customer_id",
        "customer_name",
        "email",
        "billing_address",
        "shipping_address",
    )
    orders = select_columns(
        silver["orders"], "order_id", "order_date", order_channel="channel"
    )
    products = select_columns(
        silver["products"],
        "product_id",
        "product_name",
        "sku",
        "brand",
        product_category="category",
    )
    order_items = skew_safe_left_join(
        pad_missing_children(silver["order_items"], invoices, "order_id"),
        products,
        "product_id",
    )

    # Build the header first so that the fan-out join runs last. It must not directly follow the other join on
    # order_id, or it would reuse that partitioning and the skewed partition of a very large order could not be split.
    invoices_with_payments = join_lookup(
        invoices, get_latest_payment(silver["payments"]), "invoice_id", "left"
    )
    headers = join_lookup(
        invoices_with_payments.join(orders, "order_id"), customers, "customer_id"
    )
    return headers.join(order_items, "order_id").selectExpr(INVOICE_DETAILS_COLUMNS)
