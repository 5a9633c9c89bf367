"""Test nesting an order's line items into an array column."""

from aftersale.plans.gold.orders import nest_line_items
from tests.builders import physical_plan, make_shop


def test_line_items_are_shuffled_by_order_id_once_before_nesting(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    silver = make_shop(
        spark, order_items=[{"quantity": 2}, {}, {"product_id": None}, {}]
    ).silver
    nested_df = nest_line_items(silver["orders"], silver)
    # One shuffle each for the orders, the line items and the aggregated arrays.
    assert physical_plan(nested_df).count("Exchange hashpartitioning(order_id") == 3
    line_items = [
        (item.product_name, item.quantity) for item in nested_df.first().line_items
    ]
    assert line_items == [
        (None, 1),
        ("Blue Kettle", 1),
        ("Blue Kettle", 1),
        ("Blue Kettle", 2),
    ]
