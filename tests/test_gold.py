"""Test gold-layer business rules on hand-written rows. The contact details are synthetic."""

from decimal import Decimal

from aftersale.plans.gold.eligibility import apply_return_policy
from aftersale.plans.gold.linked_accounts import find_linked_accounts
from aftersale.plans.policy.rates import compute_return_rates
from tests.builders import make_shop, values


def test_selects_latest_completed_or_pending_payment(spark):
    payments = [
        {"payment_id": "pending", "payment_status": "pending", "paid_at": None},
        {"payment_id": "first"},
        {"payment_id": "second", "paid_at": "2026-04-02"},
        {"payment_id": "refund", "payment_status": "refunded", "paid_at": "2026-04-12"},
    ]
    assert values(
        make_shop(spark, payments=payments).gold["customer_orders"], "payment_id"
    ) == ["second"]


def test_order_without_line_items_or_valid_payment_is_retained(spark):
    gold = make_shop(
        spark, order_items=[], payments=[{"payment_status": "failed"}]
    ).gold
    assert values(
        gold["customer_orders"], "order_id", "item_count", "payment_status"
    ) == [("ORD-1", None, None)]
    assert values(gold["invoice_details"], "invoice_id", "order_item_id") == [
        ("I1", None)
    ]


def test_return_window_includes_last_day(spark):
    products = [
        {"product_id": "1", "return_window_days": 16},
        {"product_id": "2", "return_window_days": 15},
        {"product_id": "3", "return_window_days": None},
        {"product_id": "4", "return_window_days": 15, "is_returnable": False},
    ]
    shop = make_shop(
        spark,
        products=products,
        order_items=[{"product_id": product_id} for product_id in "1234"],
    )
    eligibility_columns = [
        "product_id",
        "is_eligible_for_return",
        "eligibility_reason",
        "days_remaining_to_return",
    ]
    assert values(shop.gold["return_eligibility"], *eligibility_columns) == [
        ("1", True, "Eligible for return", 0),
        ("2", False, "Return window of 15 days has expired", 0),
        ("3", True, "Eligible for return", 0),
        ("4", False, "This product category is non-returnable", 0),
    ]


def test_policy_deducts_restocking_fee_and_ignores_rejected_returns(spark):
    shop = make_shop(
        spark,
        return_policy=[{"restocking_fee_pct": 15}],
        order_items=[{}, {"order_item_id": "L2"}],
        returns=[{"return_status": "rejected"}, {"order_item_id": "L2"}],
    )
    eligibility = apply_return_policy(
        shop.gold["return_eligibility"],
        shop.bronze["return_policy"],
        shop.silver["returns"],
    )
    assert values(
        eligibility, "order_item_id", "eligibility_reason", "estimated_refund_amount"
    ) == [
        ("L1", "Eligible for return", Decimal("85.00")),
        ("L2", "A return has already been submitted for this item", Decimal("85.00")),
    ]


def test_second_shipment_fans_out_tracking_rows_but_not_refunds(spark):
    gold = make_shop(spark, shipping_tracking=[{"return_id": "RET-1"}] * 2).gold
    assert (gold["customer_returns"].count(), gold["refund_status"].count()) == (2, 1)


def test_risk_level_thresholds_are_exclusive(spark):
    order_counts = {"low": 10, "medium": 6, "high": 5, "rare": 2}
    orders = [
        {"order_id": f"{name}{n}", "customer_id": name}
        for name in order_counts
        for n in range(order_counts[name])
    ]
    returns = [
        {"return_id": f"{name}{n}", "order_id": f"{name}{n}"}
        for name in order_counts
        for n in range(3)
    ]
    shop = make_shop(
        spark,
        customers=[{"customer_id": name} for name in order_counts],
        orders=orders,
        returns=returns,
    )
    actual = values(shop.gold["abuse_signals"], "customer_id", "abuse_risk_level")
    assert actual == [
        ("high", "high_risk"),
        ("low", "low_risk"),
        ("medium", "medium_risk"),
    ]


def test_return_analysis_rate_differs_from_sales_based_rate(spark):
    sales = [{"order_id": f"ORD-{i}"} for i in range(100)]
    shop = make_shop(spark, orders=sales, order_items=sales)
    assert values(shop.gold["return_analysis"], "return_rate_pct") == [
        Decimal("100.00")
    ]
    assert values(
        compute_return_rates(shop.silver, "product_category"), "return_rate_pct"
    ) == [1.0]


def test_duplicates_multiply_analysis_totals_without_join_explosion(spark):
    duplicates = [{}] * 1000
    shop = make_shop(
        spark,
        returns=duplicates,
        orders=duplicates,
        order_items=duplicates,
        products=duplicates,
    )
    metric_columns = [
        "total_returns",
        "defective_returns",
        "total_refund_cost",
        "avg_item_value",
    ]
    assert values(shop.gold["return_analysis"], *metric_columns) == [
        (1, 10**12, Decimal(10**14), Decimal(100))
    ]


def test_account_linking_uses_historical_versions_and_ignores_placeholders(spark):
    customers = [
        {"customer_id": "A", "email": "shared@shop.example"},
        {"customer_id": "B", "email": " SHARED@shop.example"},
        {"customer_id": "B", "email": "b@shop.example", "phone": "(555) 010-1234"},
        {
            "customer_id": "C",
            "email": " ",
            "phone": "555.010.1234",
            "shipping_address": "",
        },
        {
            "customer_id": "D",
            "email": " ",
            "phone": "000000",
            "shipping_address": "b@shop.example",
        },
        {"customer_id": "E", "email": None, "phone": "000000", "shipping_address": ""},
    ]
    groups = find_linked_accounts(
        make_shop(spark, customers=customers).bronze["customers"]
    )
    assert values(groups, "customer_id", "group_id") == [
        ("A", "A"),
        ("B", "A"),
        ("C", "A"),
    ]
