"""Audit past return requests against the policy in effect at request time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lead, lit, struct, when

from aftersale.functions.arithmetic import coalesce_zero
from aftersale.functions.convert import to_money
from aftersale.operators.joins import join_lookup
from aftersale.operators.latest import get_latest_per_key, get_latest_per_load
from aftersale.operators.shapes import select_columns
from aftersale.plans.gold.eligibility import DEFAULT_WINDOW_DAYS
from aftersale.plans.silver.tables import SILVER_TABLES
from aftersale.tables import Tables


def audit_returns(silver: Tables, policy: DataFrame) -> DataFrame:
    """Assign each return a ``verdict`` and report refunds paid in violation of policy as ``refund_outside_policy``.

    Records are deduplicated to their latest version. A return with an unknown order item, product or time to request
    is unverifiable, and its refund does not count as a violation.
    """

    def get_latest_records(table_name: str) -> DataFrame:
        return get_latest_per_key(
            silver[table_name], SILVER_TABLES[table_name].key, ["ingested_at"]
        )

    returns = get_latest_records("returns")
    request_sort_key = struct("requested_at", "return_id")
    non_rejected_returns = returns.filter(
        "return_status <> 'rejected' AND requested_at IS NOT NULL"
    )
    lookups = {
        "order_id": select_columns(
            get_latest_records("orders"),
            "order_id",
            "order_date",
            order_status="status",
        ),
        "order_item_id": select_columns(
            silver["order_items"], "order_item_id", has_line="true"
        ).distinct(),
        "product_id": get_latest_records("products").selectExpr(
            "product_id",
            "is_returnable",
            "category",
            "return_window_days AS own_window",
            "true AS has_product",
        ),
    }
    enriched = join_lookup(
        returns,
        non_rejected_returns.groupBy("order_item_id").agg(
            F.min(request_sort_key).alias("first")
        ),
        "order_item_id",
        "left",
    )
    for join_key, lookup in lookups.items():
        enriched = join_lookup(enriched, lookup, join_key, "left")
    policy_in_effect = expr(
        "category = applies_to AND requested_at >= since AND (until IS NULL OR requested_at < until)"
    )
    days_to_request = datediff("requested_at", "order_date")
    window_days = coalesce("own_window", "policy_window", lit(DEFAULT_WINDOW_DAYS))
    verdict = (
        when(
            col("has_line").isNull()
            | col("has_product").isNull()
            | days_to_request.isNull()
            | (days_to_request < 0),
            "unverifiable",
        )
        .when(col("is_final_sale"), "final_sale")
        .when(~col("is_returnable"), "not_returnable")
        .when(col("order_status").isin("placed", "cancelled"), "not_shipped")
        .when(days_to_request > window_days, "expired")
        .when(col("first") < request_sort_key, "repeated")
        .otherwise("within_policy")
    )
    refunded_outside_policy = (
        col("return_status") == "refund_processed"
    ) & ~verdict.isin("unverifiable", "within_policy")
    return join_lookup(
        enriched, _build_policy_history(policy), policy_in_effect, "left"
    ).select(
        "return_id",
        "order_id",
        "order_item_id",
        "customer_id",
        col("category").alias("product_category"),
        "return_status",
        "requested_at",
        days_to_request.alias("days_to_request"),
        window_days.alias("return_window_days"),
        verdict.alias("verdict"),
        to_money(
            coalesce_zero(when(refunded_outside_policy, col("refund_amount"))), 12
        ).alias("refund_outside_policy"),
    )


def _build_policy_history(policy: DataFrame) -> DataFrame:
    """Build each category's policy history, where a version is valid from its load time until the next load."""
    term_columns = ["return_window_days", "restocking_fee_pct", "is_final_sale"]
    versions = get_latest_per_load(
        policy.select("product_category", "ingested_at", *term_columns),
        "product_category",
        term_columns,
    )
    valid_until = lead("ingested_at").over(
        Window.partitionBy("product_category").orderBy("ingested_at")
    )
    aliases = {
        "applies_to": "product_category",
        "since": "ingested_at",
        "policy_window": "return_window_days",
    }
    return select_columns(
        versions.withColumn("until", valid_until), "until", "is_final_sale", **aliases
    )
