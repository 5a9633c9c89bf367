"""Gold tables are laid out for lookups without shuffling their widest rows."""

import re

import duckdb
import pyarrow.parquet as pq
from aftersale.plans.gold.orders import customer_orders
from tests.builders import physical_plan, make_shop


def test_orders_join_customers_before_wide_columns_are_added(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    last_join_keys = re.findall(
        r"SortMergeJoin \[(\w+)#",
        physical_plan(customer_orders(make_shop(spark).silver)),
    )[:3]
    assert last_join_keys == ["order_id", "order_id", "customer_id"]
