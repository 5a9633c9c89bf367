"""Customer profile history (SCD Type 2) with order counts per version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, lag, lead, row_number, struct

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.operators.joins import join_lookup
from aftersale.operators.latest import get_latest_per_load
from aftersale.plans.silver.tables import SILVER_TABLES
from aftersale.shop import Shop
from aftersale.sources.warehouse import Warehouse

LAYER = "history"
TABLE = "customer_history"


def store_profile_history(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Write and return the profile versions with the ``order_count`` for each validity period.

    Orders that predate the first version count toward it. The history is rebuilt from all of bronze, so late-arriving
    rows are ordered correctly and reruns are idempotent.
    """
    versions_df = build_profile_versions(shop)
    periods_df = versions_df.select("customer_id", "version", "valid_from", "valid_to")
    orders_df = (
        shop.silver["orders"].select("customer_id", "order_id", "order_date").dropna()
    )
    order_counts_df = (
        join_lookup(orders_df, periods_df, "customer_id")
        .filter(
            "(version = 1 OR order_date >= valid_from) AND (valid_to IS NULL OR order_date < valid_to)"
        )
        .groupBy("customer_id", "version")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    history_df = versions_df.join(
        order_counts_df, ["customer_id", "version"], "left"
    ).withColumn("order_count", coalesce_zero("order_count"))
    return warehouse.releases(LAYER).draft().write({TABLE: history_df}).seal()[TABLE]


def build_profile_versions(shop: Shop) -> DataFrame:
    """Build one ``version`` for each load that changed a customer's cleaned profile.

    A version spans ``valid_from`` to ``valid_to`` (exclusive, null for the current version). Profiles without an email
    are included. Rows are deduplicated per customer and load before the window sort, which limits skew from frequently
    resent customers to the number of loads.
    """
    customers_spec = SILVER_TABLES["customers"]
    deduplicated_df = get_latest_per_load(
        shop.bronze["customers"].dropna(subset="customer_id"),
        "customer_id",
        ["source_file"],
    )
    cleaned_df = deduplicated_df.select(
        *customers_spec.columns(shop.as_of), col("ingested_at").alias("valid_from")
    )
    profile_cols = cleaned_df.drop("customer_id", "valid_from").columns
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    is_unchanged = struct(*profile_cols).eqNullSafe(
        lag(struct(*profile_cols)).over(customer_window)
    )
    version = row_number().over(customer_window)
    valid_to = lead("valid_from").over(customer_window)
    changes_df = cleaned_df.withColumn("unchanged", is_unchanged).filter(
        "NOT unchanged"
    )
    return changes_df.select(
        "customer_id",
        version.alias("version"),
        *profile_cols,
        "valid_from",
        valid_to.alias("valid_to")
    )
