"""Test skew handling, pruning and predicate pushdown, using small data and low thresholds to simulate a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from aftersale import Shop, open_shop
from aftersale.operators.joins import join_lookup
from aftersale.plans.gold.orders import customer_orders, invoice_details
from aftersale.plans.gold.queries import return_eligibility
from aftersale.plans.gold.returns import customer_returns
from aftersale.plans.operations.billing import compute_payment_timing
from aftersale.plans.support.lookups import answer_customer
from aftersale.plans.support.queries import spend_last_month
from tests.builders import TODAY, physical_plan


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and lower the AQE partition size thresholds to a few kilobytes."""
    settings(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def get_skew_join_keys(df):
    """Execute the query and return the keys of the joins in which Spark split a skewed partition."""
    df.collect()
    return set(
        re.findall(
            r"SortMergeJoin\(skew=true\) \[(?:coalesce\()?(\w+)#", physical_plan(df)
        )
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_skew_optimization_applies_to_lookup_join_but_not_plain_join(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    summary_df = (
        spark.range(30_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )
    assert get_skew_join_keys(skewed_df.join(summary_df, "key")) == set()
    assert get_skew_join_keys(join_lookup(skewed_df, summary_df, "key")) == {"key"}


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("build", "table", "key"),
    [
        (customer_orders, "orders", "customer_id"),
        (customer_orders, "invoices", "order_id"),
        (invoice_details, "order_items", "product_id"),
        (invoice_details, "order_items", "order_id"),
        (customer_returns, "orders", "order_id"),
        (customer_returns, "order_items", "order_item_id"),
        (
            lambda silver: compute_payment_timing(
                silver["payments"], silver["invoices"], TODAY
            ),
            "invoices",
            "invoice_id",
        ),
    ],
)
def test_hot_key_triggers_skew_join(spark, sample_dir, build, table, key):
    silver = dict(open_shop(spark, sample_dir).silver)
    df = silver[table].repartition(4)
    hot_key = when(F.hash(*df.columns) % 3 == 0, df.dropna().first()[key])
    silver[table] = df.withColumn(key, hot_key.otherwise(col(key)))
    assert key in get_skew_join_keys(build(silver))


def test_report_does_not_scan_unused_tables(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scanned_tables = set(
        re.findall(
            r"(\w+)\.parquet", physical_plan(spend_last_month(spark, sample_dir))
        )
    )
    assert scanned_tables == {
        "support_requests",
        "raw_customers",
        "raw_orders",
        "raw_invoices",
    }


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(return_eligibility(spark, sample_dir))
    [scan] = (line for line in plan.splitlines() if "raw_orders" in line)
    assert "In(status, [delivered,shipped])" in scan
    assert (
        "ReadSchema: struct<order_id:string,customer_id:string,order_date:string,status:string>"
        in scan
    )


def test_customer_deduplication_does_not_read_unused_address_columns(spark, sample_dir):
    assert "address" not in physical_plan(return_eligibility(spark, sample_dir))


def test_single_customer_lookup_pushes_filter_down_to_gold_table(
    spark, sample_dir, warehouse, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    shop = open_shop(spark, sample_dir)
    gold = (
        warehouse.releases("gold")
        .draft()
        .write({"refund_status": shop.gold["refund_status"]})
    )
    customer_id = gold["refund_status"].first().customer_id
    answer_df = answer_customer(
        Shop(shop.bronze, shop.silver, gold, TODAY), customer_id, "refund_lookup"
    )
    [scan] = (
        line
        for line in physical_plan(answer_df).splitlines()
        if "/refund_status" in line
    )
    assert f"EqualTo(customer_id,{customer_id})" in scan
