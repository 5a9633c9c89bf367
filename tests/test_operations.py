"""Test reconciliation and the returns backlog against hand-calculated values."""

from aftersale.plans.operations.backlog import find_stalled_returns
from aftersale.plans.operations.reconciliation import reconcile_orders
from tests.builders import TODAY, make_shop, values


def test_missing_payments_line_items_and_invoices_are_flagged_once_due(spark):
    statuses = {
        "ORD-1": "delivered",
        "ORD-2": "delivered",
        "ORD-3": "placed",
        "ORD-4": "cancelled",
    }
    orders = [
        {"order_id": order_id, "status": status}
        for order_id, status in statuses.items()
    ]
    shop = make_shop(spark, orders=orders, payments=[{"amount": 40.0}])
    assert dict(values(reconcile_orders(shop.silver), "order_id", "discrepancies")) == {
        "ORD-1": ["underpaid"],
        "ORD-2": ["underpaid", "no_lines", "not_invoiced"],
        "ORD-3": ["no_lines"],
    }


def test_open_return_age_ignores_completed_at(spark):
    completed_at_values = [None, "", "n/a", "2026-01-08"]
    returns = [
        {"return_id": f"RET-{text}", "requested_at": "2026-01-07", "completed_at": text}
        for text in completed_at_values
    ]
    assert (
        values(
            find_stalled_returns(make_shop(spark, returns=returns).silver, TODAY),
            "days_in_process",
        )
        == [100] * 4
    )
