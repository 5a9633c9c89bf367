"""Parcel transit times and carrier performance."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    to_date,
    when,
)

from aftersale.functions.arithmetic import percent
from aftersale.functions.periods import truncate_to_month, as_of_date
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import union_by_name
from aftersale.tables import Tables


def compute_transit_days(silver: Tables, as_of: datetime) -> DataFrame:
    """Compute the calendar days from each parcel's start to its delivery, or to ``as_of`` if it is undelivered.

    No feed provides a ship date, so outbound parcels start at the order date and return parcels at the request date.
    """
    start_times = union_by_name(
        [
            silver["orders"].selectExpr(
                "'outbound' AS leg", "order_id AS sent_for", "order_date AS started_at"
            ),
            silver["returns"].selectExpr(
                "'return' AS leg", "return_id AS sent_for", "requested_at AS started_at"
            ),
        ]
    )
    earliest_starts = start_times.groupBy("leg", "sent_for").agg(
        F.min("started_at").alias("started_at")
    )
    parcels = silver["shipping"].withColumns(
        {
            "leg": when(col("return_id").isNull(), "outbound").otherwise("return"),
            "sent_for": coalesce("return_id", "order_id"),
        }
    )
    end_date = when(col("status") == "delivered", to_date("last_update")).otherwise(
        as_of_date(as_of)
    )
    return join_lookup(parcels, earliest_starts, ["leg", "sent_for"], "left").select(
        "tracking_id",
        "order_id",
        "return_id",
        "carrier",
        "status",
        "is_delayed",
        "leg",
        "started_at",
        datediff(end_date, "started_at").alias("days_in_transit"),
    )


def compute_carrier_performance(transit_days: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_transit_days` into counts, delays and delivery time per carrier, leg and start month.

    Each parcel counts once, and is delivered if any of its rows has that status. Negative transit times are carrier
    clock errors and are excluded from the average.
    """
    is_delivered = col("status") == "delivered"
    grain = ["carrier", "leg", "start_month"]
    parcels = (
        transit_days.withColumn("start_month", truncate_to_month("started_at"))
        .groupBy(*grain, "tracking_id")
        .agg(
            bool_or(is_delivered.eqNullSafe(True)).alias("delivered"),
            bool_or("is_delayed").alias("late"),
            F.min(
                when(
                    is_delivered & (col("days_in_transit") >= 0), col("days_in_transit")
                )
            ).alias("days"),
        )
    )
    delayed_count = count_if(col("late") & ~col("delivered"))
    return parcels.groupBy(grain).agg(
        count("*").alias("parcels"),
        count_if("delivered").alias("delivered_parcels"),
        delayed_count.alias("delayed_parcels"),
        percent(delayed_count, count("*")).alias("delayed_pct"),
        avg("days").alias("avg_days_to_deliver"),
    )
