"""Cohort analysis of returns, grouping order items by the month they were sold.

The monthly rates in ``rates`` divide a month's returns by the same month's orders, so they spike after every peak
season. Tracking order items by cohort shows whether customers are actually returning more.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, last_day

from aftersale.functions.arithmetic import percent
from aftersale.functions.periods import truncate_to_month, as_of_date
from aftersale.operators.joins import join_lookup
from aftersale.operators.latest import get_earliest_per_key, get_latest_per_key
from aftersale.operators.shapes import select_columns
from aftersale.tables import Tables

# Most returns are requested within this many days of the order.
COHORT_MATURITY_DAYS = 30
HORIZON_DAYS = (7, 14, COHORT_MATURITY_DAYS)


def get_delivered_order_items(silver: Tables) -> DataFrame:
    """Return one row per delivered order item, with its earliest order date, product and first return request."""
    delivered_orders = silver["orders"].filter(
        "status = 'delivered' AND order_date IS NOT NULL"
    )
    orders = get_earliest_per_key(
        select_columns(delivered_orders, "order_id", "order_date", "customer_id"),
        "order_id",
        ["order_date"],
    )
    sold_items = join_lookup(
        select_columns(
            silver["order_items"], "order_item_id", "order_id", "product_id"
        ),
        orders,
        "order_id",
    )
    returns_by_item = silver["returns"].groupBy("order_item_id")
    return_summary = returns_by_item.agg(
        count("*").alias("requests"), F.min("requested_at").alias("first_requested_at")
    )
    products = select_columns(
        silver["products"], "product_id", "ingested_at", "brand", "category"
    )
    order_items = get_earliest_per_key(
        sold_items, "order_item_id", ["order_date"]
    ).join(return_summary, "order_item_id", "left")
    return join_lookup(
        order_items,
        get_latest_per_key(products, "product_id", ["ingested_at"]),
        "product_id",
        "left",
    )


def build_return_cohorts(silver: Tables, as_of: datetime) -> DataFrame:
    """Count delivered items per category and order month, with the percentage returned by each horizon and in total.

    ``is_settled`` is true once the month's last orders are past the longest horizon.
    """
    days_to_request = datediff("first_requested_at", "order_date")
    item_count = count("*")
    return (
        get_delivered_order_items(silver)
        .groupBy(
            col("category").alias("product_category"),
            truncate_to_month("order_date").alias("order_month"),
        )
        .agg(
            item_count.alias("delivered_lines"),
            *(
                percent(count_if(days_to_request <= days), item_count).alias(
                    f"returned_in_{days}_days_pct"
                )
                for days in HORIZON_DAYS
            ),
            percent(count("requests"), item_count).alias("returned_pct"),
        )
        .withColumn(
            "is_settled",
            datediff(as_of_date(as_of), last_day("order_month")) > COHORT_MATURITY_DAYS,
        )
    )
