"""Support desk variants of the lookups, with optional order, return or date range filters."""

from collections import ChainMap
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.periods import Period
from aftersale.functions.text import normalize_text, lower_case
from aftersale.operators.joins import join_lookup, shuffle_for_skew_join
from aftersale.operators.shapes import union_by_name
from aftersale.plans.gold.eligibility import apply_return_policy
from aftersale.plans.metrics.definitions import ORDER_METRICS
from aftersale.plans.support import lookups
from aftersale.plans.support.lookups import REQUEST_KEYS
from aftersale.shop import Shop

_HAS_PERIOD = "coalesce(period_start, period_end) IS NOT NULL"
_IN_PERIOD = """
    (period_start IS NULL OR to_date(order_date) >= period_start)
    AND (period_end IS NULL OR to_date(order_date) < period_end)
"""
_ELIGIBILITY_COLUMNS = """
    order_id order_date order_item_id product_name
    is_eligible_for_return eligibility_reason days_remaining_to_return estimated_refund_amount
""".split()


def with_return_policy(shop: Shop, policy: DataFrame) -> Shop:
    """Copy the shop, updating eligibility for prior returns and the policy's final sales, windows and fees."""
    eligibility = apply_return_policy(
        shop.gold["return_eligibility"], policy, shop.silver["returns"]
    )
    return replace(shop, gold=ChainMap({"return_eligibility": eligibility}, shop.gold))


def eligible_items(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up order lines still eligible for return, filtered to order ``record_ref`` if provided."""
    eligible_lines = shop.gold["return_eligibility"].filter("is_eligible_for_return")
    return _join_on_optional_ref(asks, eligible_lines, "order_id").select(
        *REQUEST_KEYS, *_ELIGIBILITY_COLUMNS
    )


def last_order_eligibility(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up return eligibility of matching products in order ``record_ref``, or by default the latest matching order."""
    searches = asks.select(
        *REQUEST_KEYS,
        col("record_ref").alias("order_id"),
        normalize_text("search_text").alias("words"),
    )
    order_lines = searches.filter("words <> ''").join(
        shop.gold["return_eligibility"], ["customer_id", "order_id"]
    )
    matched = order_lines.filter(
        lower_case("product_name").contains(col("words"))
    ).select(*REQUEST_KEYS, *_ELIGIBILITY_COLUMNS)
    return union_by_name(
        [
            matched,
            lookups.last_order_eligibility(asks.filter("record_ref IS NULL"), shop),
        ]
    )


def return_status(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up status and shipment tracking for return ``record_ref``, or all the customer's returns if it is null."""
    return _join_on_optional_ref(asks, shop.gold["customer_returns"], "return_id")


def recent_orders(asks: DataFrame, shop: Shop) -> DataFrame:
    """Look up orders in the requested period, or recent orders ranked by ``recency`` if no period is given."""
    period_orders = _join_orders(asks.filter(_HAS_PERIOD), shop).filter(_IN_PERIOD)
    return union_by_name(
        [period_orders, lookups.recent_orders(asks.filter(f"NOT {_HAS_PERIOD}"), shop)]
    )


def spend_last_month(asks: DataFrame, shop: Shop) -> DataFrame:
    """Compute order count and revenue (0 if no orders) for the requested period, by default the previous calendar month."""
    measures = ["total_orders", "total_revenue"]
    in_last_month = Period.full_months(shop.as_of, 1).holds("order_date")
    orders = _join_orders(asks, shop).filter(
        when(expr(_HAS_PERIOD), expr(_IN_PERIOD)).otherwise(in_last_month)
    )
    spend = orders.groupBy(REQUEST_KEYS).agg(*ORDER_METRICS.measure_columns(measures))
    return join_lookup(asks, spend, REQUEST_KEYS, "left").withColumns(
        {name: coalesce_zero(name) for name in measures}
    )


def _join_orders(asks: DataFrame, shop: Shop) -> DataFrame:
    periods = asks.select(*REQUEST_KEYS, "period_start", "period_end")
    return periods.join(
        shuffle_for_skew_join(shop.gold["customer_orders"]), "customer_id"
    )


def _join_on_optional_ref(asks: DataFrame, df: DataFrame, ref_column: str) -> DataFrame:
    """Equi-join requests with or without a ``record_ref`` by keying each row on both ``ref_column`` and an empty string."""
    keyed_rows = df.withColumn(
        "wanted", explode(array_distinct(array(ref_column, lit(""))))
    )
    keyed_requests = asks.select(
        *REQUEST_KEYS, coalesce("record_ref", lit("")).alias("wanted")
    )
    return keyed_requests.join(keyed_rows, ["customer_id", "wanted"])


# These lookups expect ``record_ref`` to be trimmed, with blank values converted to null.
DETAILED_LOOKUPS = lookups.LOOKUPS | {
    "eligible_items": eligible_items,
    "last_order_eligibility": last_order_eligibility,
    "return_status": return_status,
    "recent_orders": recent_orders,
    "spend_last_month": spend_last_month,
}
