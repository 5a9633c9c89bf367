"""Detect open returns that have breached their SLA, before the customer has to follow up."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    lit,
    timestamp_diff,
    when,
)

from aftersale import codes
from aftersale.functions.periods import as_of_timestamp
from aftersale.operators.latest import get_latest_per_key
from aftersale.tables import Tables

# Days after the request by which a return should have left each open status.
SLA_DAYS_BY_STATUS = {
    "requested": 4,
    "approved": 14,
    "shipped_back": 21,
    "received": 28,
}


def find_stalled_returns(
    silver: Tables,
    as_of: datetime,
    sla_days_by_status: Mapping[str, int] = SLA_DAYS_BY_STATUS,
) -> DataFrame:
    """Find open returns past their SLA and whether each is waiting for the shop, the customer or the carrier.

    Returns are deduplicated to their latest version, with ties broken by the most advanced status.
    An open return's age is measured from its request to ``as_of``, ignoring any completion timestamp.
    """
    status = col("return_status")
    hours_open = timestamp_diff(
        "HOUR", col("requested_at"), as_of_timestamp(as_of)
    ).cast("decimal(10,0)")
    versions = silver["returns"].select(
        "return_id",
        "ingested_at",
        array_position(lit(list(codes.RETURN_STATUSES)), status).alias("progress"),
        "return_status",
        (hours_open / 24).cast("decimal(10,1)").alias("days_in_process"),
        "refund_amount",
        "order_id",
        "customer_id",
    )
    parcels_by_return = silver["shipping"].groupBy("return_id")
    delivery_flags = parcels_by_return.agg(
        bool_or(col("status").eqNullSafe("delivered")).alias("arrived")
    )
    sla_days = coalesce(
        *(
            when(status == status_name, days)
            for status_name, days in sla_days_by_status.items()
        )
    )
    waiting_for = (
        when(status.isin("requested", "received") | col("arrived"), "shop")
        .when(status == "approved", "customer")
        .otherwise("carrier")
    )
    return (
        get_latest_per_key(versions, "return_id", ["ingested_at", "progress"])
        .withColumn("days_allowed", sla_days)
        .filter("days_in_process > days_allowed")
        .join(delivery_flags, "return_id", "left")
        .withColumn("waiting_for", waiting_for)
        .drop("ingested_at", "progress", "arrived")
    )
