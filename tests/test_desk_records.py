"""The support desk builds gold rows only for the requested records. The requests are synthetic."""

from dataclasses import replace

from aftersale.assistant.desk import resolve_requests
from aftersale.plans.gold.tables import GOLD_TABLES
from aftersale.plans.support.lookups import LOOKUPS
from aftersale.sources.extract import INPUT_SCHEMAS
from tests.builders import make_shop, table, values
from tests.compare import assert_same_rows


def create_two_customer_shop(spark):
    second_order = {"customer_id": "C2", "order_id": "ORD-2"}
    return make_shop(
        spark,
        customers=[{}, {"customer_id": "C2", "email": "kim@shop.example"}],
        orders=[{}, second_order],
        order_items=[{}, {"order_item_id": "L2", "order_id": "ORD-2"}],
        invoices=[
            {},
            {"invoice_id": "I2", "invoice_number": "INV-2026-2", "order_id": "ORD-2"},
        ],
        returns=[
            {"return_status": "rejected"},
            second_order | {"return_id": "RET-2", "order_item_id": "L2"},
        ],
    )


def spy_on_silver_input(monkeypatch, gold_table, silver_table):
    """Return a list that captures the order IDs in `silver_table` each time `gold_table` is built."""
    definition = GOLD_TABLES[gold_table]
    order_ids_per_build = []

    def build_spy(silver):
        order_ids_per_build.append(values(silver[silver_table], "order_id"))
        return definition.build(silver)

    monkeypatch.setitem(GOLD_TABLES, gold_table, replace(definition, build=build_spy))
    return order_ids_per_build


def test_join_inputs_are_filtered_to_requested_records(spark, monkeypatch):
    order_inputs = spy_on_silver_input(monkeypatch, "return_eligibility", "orders")
    order_item_inputs = spy_on_silver_input(
        monkeypatch, "invoice_details", "order_items"
    )
    return_inputs = spy_on_silver_input(monkeypatch, "refund_status", "returns")
    requests = [
        {"request_id": 1, "customer_ref": "C1", "intent": "eligible_items"},
        {
            "request_id": 2,
            "customer_ref": "C1",
            "intent": "invoice_lookup",
            "record_ref": " INV-2026-2 ",
        },
        {"request_id": 3, "customer_ref": "C2", "intent": "refund_lookup"},
    ]
    resolved = resolve_requests(
        table(spark, INPUT_SCHEMAS["support_requests"], requests),
        create_two_customer_shop(spark),
    )
    assert values(resolved, "outcome", "row_count") == [("answered", 1)] * 3
    assert (order_inputs, order_item_inputs, return_inputs) == (
        [["ORD-1"]],
        [["ORD-2"]],
        [["ORD-2"]],
    )


def test_materialized_and_on_demand_gold_give_same_replies(spark, warehouse):
    shop = create_two_customer_shop(spark)
    materialized_shop = replace(
        shop, gold=warehouse.releases("gold").draft().write(shop.gold)
    )
    record_refs = {"invoice_lookup": "INV-2026-1", "order_payment_status": "ORD-1"}
    defaults = {"customer_ref": "C1", "search_text": "kettle"}
    rows = [
        defaults
        | {"request_id": i, "intent": name, "record_ref": record_refs.get(name)}
        for i, name in enumerate(LOOKUPS)
    ]
    requests = table(spark, INPUT_SCHEMAS["support_requests"], rows)
    expected = resolve_requests(requests, materialized_shop)
    assert values(expected, "outcome") == ["answered"] * len(LOOKUPS)
    assert_same_rows(resolve_requests(requests, shop), expected)
