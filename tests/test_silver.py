"""Test the silver-layer cleaning rules on hand-written rows. All contact details are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

from aftersale.plans.quality.drops import quarantined_rows
from tests.builders import INGESTED_AT, make_shop, values

NEXT_LOAD_TIME = INGESTED_AT + timedelta(hours=1)


def test_contact_details_are_normalized_and_masked(spark):
    customers = [
        {"customer_id": "C1", "email": " É@B.COM\t ", "phone": "555-010-1234"},
        {"customer_id": "C2", "email": "", "phone": "12"},
        {"customer_id": "C3"},
    ]
    actual = values(
        make_shop(spark, customers=customers).silver["customers"],
        "customer_id",
        "email",
        "phone_masked",
    )
    assert actual == [
        ("C1", "é@b.com\t", "***-***-1234"),
        ("C2", "", "***-***-12"),
        ("C3", "ada@shop.example", None),
    ]


def test_deduplication_keeps_latest_record_and_breaks_ties_by_source_file(spark):
    customers = [
        {"customer_name": "old", "source_file": "z"},
        {"customer_name": "winner", "ingested_at": NEXT_LOAD_TIME, "source_file": "b"},
        {"customer_name": "zed", "ingested_at": NEXT_LOAD_TIME, "source_file": "a"},
    ]
    assert values(
        make_shop(spark, customers=customers).silver["customers"], "customer_name"
    ) == ["winner"]


def test_customer_is_dropped_when_latest_record_has_null_email(spark):
    assert (
        make_shop(spark, customers=[{}, {"email": None, "ingested_at": NEXT_LOAD_TIME}])
        .silver["customers"]
        .isEmpty()
    )


def test_orders_require_valid_status_and_cast_invalid_values_to_null(spark):
    orders = [
        {"status": "lost"},
        {"status": "Shipped"},
        {"status": None},
        {"order_date": "n/a", "total_amount": 1e15},
    ]
    valid_df = make_shop(spark, orders=orders).silver["orders"]
    assert values(valid_df, "order_date", "days_since_order", "total_amount") == [
        (None, None, None)
    ]


def test_line_totals_use_unrounded_amounts(spark):
    order_items = [
        {"quantity": 3, "unit_price": 19.99},
        {"quantity": 100, "unit_price": 0.014, "discount_amount": 0.4},
    ]
    actual = values(
        make_shop(spark, order_items=order_items).silver["order_items"],
        "discount_amount",
        "line_total",
    )
    assert actual == [(None, Decimal("59.97")), (Decimal("0.40"), Decimal("1.00"))]


def test_invoice_is_overdue_only_after_due_date(spark):
    invoices = [
        {"invoice_id": str(due_date), "due_date": due_date}
        for due_date in ("2026-04-16", "2026-04-17", None)
    ]
    actual = values(
        make_shop(spark, invoices=invoices).silver["invoices"],
        "invoice_id",
        "is_overdue",
    )
    assert actual == [("2026-04-16", True), ("2026-04-17", False), ("None", False)]


def test_days_in_process_is_computed_from_whole_hours(spark):
    returns = [
        {"return_id": "1", "completed_at": "2026-04-10T14:59:00"},
        {"return_id": "2", "completed_at": "2026-04-10T15:00:00"},
        {"return_id": "3", "requested_at": "2026-04-17T06:59:00"},
        {"return_id": "4", "completed_at": "n/a"},
    ]
    actual = values(
        make_shop(spark, returns=returns).silver["returns"],
        "return_id",
        "days_in_process",
    )
    assert actual == [
        ("1", Decimal("0.2")),
        ("2", Decimal("0.3")),
        ("3", Decimal("-0.3")),
        ("4", None),
    ]


def test_is_delayed_requires_non_null_undelivered_status(spark):
    shipments = [
        {"estimated_delivery": "2026-04-16", "status": status}
        for status in ("in_transit", "delivered", None)
    ]
    actual = values(
        make_shop(spark, shipping_tracking=shipments).silver["shipping"],
        "status",
        "is_delayed",
    )
    assert actual == [(None, False), ("delivered", False), ("in_transit", True)]


def test_quarantined_row_preserves_raw_values(spark):
    shop = make_shop(spark, orders=[{"status": "lost", "order_date": "n/a"}])
    [record] = values(quarantined_rows(shop.bronze), "record")
    assert (
        json.loads(record).items()
        >= {"order_id": "ORD-1", "status": "lost", "order_date": "n/a"}.items()
    )
