"""Prepare the gold data for a batch of support requests once, so that all of its lookups can reuse it."""

from collections import ChainMap
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from aftersale.operators.joins import join_lookup, semi_join
from aftersale.plans.gold.tables import LazyGold, build_gold
from aftersale.plans.support.detailed import with_return_policy
from aftersale.session import run_concurrently, materialize_to_parquet
from aftersale.shop import Shop
from aftersale.tables import Tables


@dataclass(frozen=True)
class _GoldSource:
    """A gold table's silver source of ``customer_id``, the intents that query it, and the columns they need."""

    root: str
    intents: tuple[str, ...]
    columns: str = "*"


_GOLD_SOURCES = {
    "customer_orders": _GoldSource(
        "orders",
        (
            "recent_orders",
            "order_payment_status",
            "invoices_in_period",
            "spend_last_month",
        ),
        """
        customer_id order_id order_date order_status order_total
        invoice_number invoice_date invoice_total invoice_due_date is_overdue invoice_pdf_url
        payment_method payment_status transaction_ref payment_amount paid_at
        """,
    ),
    "return_eligibility": _GoldSource(
        "orders",
        ("eligible_items", "last_order_eligibility"),
        """
        customer_id order_id order_date order_item_id product_name
        is_eligible_for_return eligibility_reason days_remaining_to_return estimated_refund_amount
        """,
    ),
    "customer_returns": _GoldSource(
        "returns",
        ("return_status", "rejected_returns", "returned_products"),
        """
        customer_id return_id order_id product_id product_name
        return_reason reason_label return_status return_status_description requested_at completed_at
        return_carrier return_tracking_number return_shipment_status return_estimated_arrival return_shipment_delayed
        """,
    ),
    "refund_status": _GoldSource("returns", ("refund_lookup",)),
    "invoice_details": _GoldSource("invoices", ("invoice_lookup",)),
}


def scope_shop_to_requests(
    requests_df: DataFrame, shop: Shop, policy_df: DataFrame
) -> Shop:
    """Return the shop with ``policy_df`` applied and gold filtered to what each request's ``intent`` needs.

    If gold is not materialized yet, the customer filter is pushed down to run before its joins.
    """
    silver = shop.gold.silver if isinstance(shop.gold, LazyGold) else None
    if silver is not None:
        # Every gold table joins customers, so deduplicate them to their latest versions only once.
        silver = _filter_silver_for_requests(requests_df, silver, "customers")

    def prepare_gold_table(table_name: str) -> DataFrame:
        source = _GOLD_SOURCES[table_name]
        table_requests_df = requests_df.filter(col("intent").isin(*source.intents))
        if silver is not None:
            df = build_gold(
                _filter_silver_for_requests(table_requests_df, silver, source.root)
            )[table_name]
        else:
            df = semi_join(shop.gold[table_name], table_requests_df, "customer_id")
        if table_name == "return_eligibility":
            df = with_return_policy(
                replace(shop, gold={table_name: df}), policy_df
            ).gold[table_name]
        df = df.selectExpr(source.columns.split())
        return materialize_to_parquet(df) if len(source.intents) > 1 else df

    return replace(
        shop,
        gold=run_concurrently(
            requests_df.sparkSession, prepare_gold_table, _GOLD_SOURCES
        ),
    )


def _filter_silver_for_requests(
    requests_df: DataFrame, silver: Tables, root_table: str
) -> Tables:
    """Return silver with ``root_table`` filtered to the requesting customers.

    For invoices, keep only those referenced in the requests, along with their order items and payments.
    """
    if root_table != "invoices":
        return ChainMap(
            {
                root_table: materialize_to_parquet(
                    semi_join(silver[root_table], requests_df, "customer_id")
                )
            },
            silver,
        )
    invoice_keys_df = requests_df.select(
        "customer_id", trim("record_ref").alias("invoice_number")
    ).distinct()
    invoices_df = materialize_to_parquet(
        join_lookup(
            silver["invoices"], invoice_keys_df, invoice_keys_df.columns, "left_semi"
        )
    )
    filtered_tables = {
        "invoices": invoices_df,
        "order_items": materialize_to_parquet(
            semi_join(silver["order_items"], invoices_df, "order_id")
        ),
        "payments": semi_join(silver["payments"], invoices_df, "invoice_id"),
    }
    return ChainMap(filtered_tables, silver)
