"""The eleven lookups that answer customer support requests.

Each uses joins to process a DataFrame of requests (``asks``) with a ``request_id``, a ``customer_id`` and the parameters
in ``REQUEST_PARAM_TYPES``. Every join includes ``customer_id``, so another customer's invoice number exposes no data.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, trim

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.periods import Period
from aftersale.functions.text import normalize_text, lower_case
from aftersale.operators.joins import join_lookup, semi_join, shuffle_for_skew_join
from aftersale.operators.ranking import dense_rank_descending
from aftersale.plans.metrics.definitions import ORDER_METRICS
from aftersale.plans.support.identify import match_customers, resolve_customer_id
from aftersale.session import materialize_to_parquet
from aftersale.shop import Shop
from aftersale.tables import LazyTables

REQUEST_KEYS = ["request_id", "customer_id"]
REQUEST_PARAM_TYPES = {
    "record_ref": "string",
    "search_text": "string",
    "period_start": "date",
    "period_end": "date",
}

RECENT_MONTHS = 6


def recent_orders(
    asks: DataFrame, shop: Shop, months: int = RECENT_MONTHS
) -> DataFrame:
    """Look up the customer's orders in the trailing ``months`` months, ranked by ``recency`` (1 is the latest)."""
    output_columns = [
        "order_id",
        "order_date",
        "order_status",
        "order_total",
        "invoice_number",
        "payment_status",
    ]
    recent = shop.gold["customer_orders"].filter(
        Period.trailing_months(shop.as_of, months).holds("order_date")
    )
    # Semi-join first so orders are ranked once per customer rather than once per request.
    requested_orders = materialize_to_parquet(
        semi_join(recent.select("customer_id", *output_columns), asks, "customer_id")
    )
    ranked = dense_rank_descending(
        requested_orders, "customer_id", ["order_date", "order_id"], "recency"
    )
    return asks.join(ranked, "customer_id").select(
        *REQUEST_KEYS, "recency", *output_columns
    )


def last_order_eligibility(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up return eligibility of products whose name contains ``search_text``, in the latest matching order."""
    output_columns = """
        order_id order_date order_item_id product_name
        is_eligible_for_return eligibility_reason days_remaining_to_return estimated_refund_amount
    """.split()
    searches = materialize_to_parquet(
        asks.select(*REQUEST_KEYS, normalize_text("search_text").alias("words")).filter(
            "words <> ''"
        )
    )
    eligibility = shop.gold["return_eligibility"].withColumn(
        "name", lower_case("product_name")
    )
    order_lines = materialize_to_parquet(
        semi_join(
            eligibility.select("customer_id", "name", *output_columns),
            searches,
            "customer_id",
        )
    )
    name_matches = col("name").contains(col("words"))

    # Match substrings on each customer's distinct search terms and product names, rather than on every pair of request
    # and order line. The remaining joins are equi-joins.
    purchased_products = order_lines.groupBy("customer_id", "name").agg(
        F.max(struct("order_date", "order_id")).alias("last_order")
    )
    latest_orders = (
        join_lookup(
            purchased_products,
            searches.select("customer_id", "words").distinct(),
            "customer_id",
        )
        .filter(name_matches)
        .groupBy("customer_id", "words")
        .agg(F.max("last_order")["order_id"].alias("order_id"))
    )
    latest_order_lines = join_lookup(
        searches, latest_orders, ["customer_id", "words"]
    ).join(order_lines, ["customer_id", "order_id"])
    return latest_order_lines.filter(name_matches).select(
        *REQUEST_KEYS, *output_columns
    )


def eligible_items(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up the customer's order lines that are still eligible for return, with the days remaining."""
    output_columns = "order_id order_date order_item_id product_name days_remaining_to_return estimated_refund_amount"
    return _lookup_by_customer(
        asks,
        shop.gold["return_eligibility"].filter("is_eligible_for_return"),
        output_columns,
    )


def return_status(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up status and shipment tracking for the return identified by ``record_ref``."""
    output_columns = """
        return_id product_name return_status return_status_description
        return_carrier return_tracking_number return_shipment_status return_estimated_arrival return_shipment_delayed
    """
    return _lookup_by_record_ref(
        asks, shop.gold["customer_returns"], "return_id", output_columns
    )


def rejected_returns(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up the customer's rejected returns with their return reasons. Rejection reasons are not recorded."""
    output_columns = "return_id order_id product_name return_reason reason_label requested_at completed_at"
    return _lookup_by_customer(
        asks,
        shop.gold["customer_returns"].filter("return_status = 'rejected'"),
        output_columns,
    )


def returned_products(asks: DataFrame, shop: Shop) -> DataFrame:
    """Compute the customer's return count and latest return request time per product."""
    products = (
        shop.gold["customer_returns"]
        .groupBy("customer_id", "product_id", "product_name")
        .agg(
            count_distinct("return_id").alias("return_count"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    return _lookup_by_customer(
        asks, products, "product_id product_name return_count last_requested_at"
    )


def refund_lookup(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up the status of each of the customer's refunds."""
    output_columns = """
        return_id product_name return_status refund_amount refund_method refund_processed_at refund_timeline_message
    """
    return _lookup_by_customer(asks, shop.gold["refund_status"], output_columns)


def invoice_lookup(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up the line items, payment status and PDF URL for invoice number ``record_ref``."""
    output_columns = """
        invoice_number order_item_id product_name quantity unit_price discount_amount line_total
        invoice_total payment_status is_overdue due_date pdf_url
    """
    return _lookup_by_record_ref(
        asks, shop.gold["invoice_details"], "invoice_number", output_columns
    )


def order_payment_status(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up the completed or pending payment, if any, for the order identified by ``record_ref``."""
    output_columns = "order_id invoice_number order_total payment_status payment_method transaction_ref payment_amount paid_at"
    return _lookup_by_record_ref(
        asks, shop.gold["customer_orders"], "order_id", output_columns
    )


def invoices_in_period(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up the customer's invoices dated in ``[period_start, period_end)``. A null bound means no limit."""
    output_columns = """
        order_id invoice_number invoice_date invoice_total invoice_due_date is_overdue payment_status invoice_pdf_url
    """.split()
    return (
        asks.join(
            shuffle_for_skew_join(
                shop.gold["customer_orders"].filter("invoice_date IS NOT NULL")
            ),
            "customer_id",
        )
        .filter("period_start IS NULL OR to_date(invoice_date) >= period_start")
        .filter("period_end IS NULL OR to_date(invoice_date) < period_end")
        .select(*REQUEST_KEYS, *output_columns)
    )


def spend_last_month(asks: DataFrame, shop: Shop) -> DataFrame:
    """Compute the customer's order count and revenue for the previous calendar month (0 if no orders)."""
    measures = ["total_orders", "total_revenue"]
    in_last_month = Period.full_months(shop.as_of, 1).holds("order_date")
    spend = ORDER_METRICS.evaluate(
        shop.gold["customer_orders"], ["customer_id"], measures, in_last_month
    )
    return join_lookup(asks, spend, "customer_id", "left").select(
        *REQUEST_KEYS, *(coalesce_zero(name).alias(name) for name in measures)
    )


def _lookup_by_customer(
    asks: DataFrame, df: DataFrame, output_columns: str
) -> DataFrame:
    return asks.join(shuffle_for_skew_join(df), "customer_id").select(
        *REQUEST_KEYS, *output_columns.split()
    )


def _lookup_by_record_ref(
    asks: DataFrame, df: DataFrame, ref_column: str, output_columns: str
) -> DataFrame:
    keyed_requests = asks.select(*REQUEST_KEYS, trim("record_ref").alias(ref_column))
    return keyed_requests.join(df, ["customer_id", ref_column]).select(
        *REQUEST_KEYS, *output_columns.split()
    )


# Maps each support request intent to its lookup function.
LOOKUPS: dict[str, Callable[[DataFrame, Shop], DataFrame]] = {
    "recent_orders": recent_orders,
    "last_order_eligibility": last_order_eligibility,
    "eligible_items": eligible_items,
    "return_status": return_status,
    "rejected_returns": rejected_returns,
    "returned_products": returned_products,
    "refund_lookup": refund_lookup,
    "invoice_lookup": invoice_lookup,
    "order_payment_status": order_payment_status,
    "invoices_in_period": invoices_in_period,
    "spend_last_month": spend_last_month,
}


def answer_requests(requests: DataFrame, shop: Shop, intent: str) -> DataFrame:
    """Answer all support requests tagged with ``intent``, for every matching customer."""
    matched = match_customers(
        requests.filter(col("intent") == intent), shop.silver["customers"]
    )
    return LOOKUPS[intent](matched.select(*REQUEST_KEYS, *REQUEST_PARAM_TYPES), shop)


def answer_customer(
    shop: Shop, customer_ref: str, intent: str, **params: str | date | None
) -> DataFrame:
    """Answer a single request for a customer id or email, pushing the customer filter down to the gold table scan."""
    if unknown := params.keys() - REQUEST_PARAM_TYPES.keys():
        raise ValueError(
            f"Unknown details {', '.join(sorted(unknown))}; choose from {', '.join(REQUEST_PARAM_TYPES)}"
        )
    customers = shop.silver["customers"]
    customer_id = resolve_customer_id(customers, customer_ref)
    request = customers.sparkSession.range(1).select(
        col("id").alias("request_id"),
        lit(customer_id).alias("customer_id"),
        *(
            lit(params.get(name)).cast(type_name).alias(name)
            for name, type_name in REQUEST_PARAM_TYPES.items()
        ),
    )
    customer_gold = LazyTables(
        shop.gold,
        lambda name: shop.gold[name].filter(col("customer_id") == customer_id),
    )
    return LOOKUPS[intent](request, replace(shop, gold=customer_gold)).drop(
        "request_id"
    )
