"""Test the return audit, profile history, proposal review and support request resolution against hand-computed values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from aftersale.advisor.review import review_proposals
from aftersale.assistant.desk import resolve_requests
from aftersale.jobs.profile_history import store_profile_history
from aftersale.plans.operations.audit import audit_returns
from aftersale.reports import REPORTS
from aftersale.sources.extract import INPUT_SCHEMAS
from tests.builders import make_shop, table, values


def april_datetime(day):
    return datetime(2026, 4, day, tzinfo=UTC)


def test_audit_uses_policy_in_effect_on_request_date(spark):
    policies = [
        {"return_window_days": 5, "ingested_at": april_datetime(3)},
        {"is_final_sale": True, "ingested_at": april_datetime(12)},
    ]
    cases = {
        "a": (
            {"requested_at": "2026-04-01", "return_status": "rejected"},
            30,
            "within_policy",
            0,
        ),
        "b": ({"requested_at": "2026-04-06"}, 5, "within_policy", 0),
        "c": ({"requested_at": "2026-04-06"}, 5, "repeated", 100),
        "d": ({"requested_at": "2026-04-07"}, 5, "expired", 100),
        "e": (
            {"requested_at": "2026-04-12", "refund_amount": None},
            30,
            "final_sale",
            0,
        ),
        "f": (
            {"requested_at": "2026-03-31", "return_status": "rejected"},
            30,
            "unverifiable",
            0,
        ),
        "g": ({"product_id": "gone"}, 30, "unverifiable", 0),
        "h": ({"product_id": "P2"}, 30, "not_returnable", 100),
        "i": ({"order_id": "ORD-2", "return_status": "approved"}, 5, "not_shipped", 0),
    }
    returns = [
        {"return_id": return_id, "return_status": "refund_processed"} | case[0]
        for return_id, case in cases.items()
    ]
    products = [
        {"return_window_days": None},
        {"product_id": "P2", "is_returnable": False},
    ]
    orders = [{}, {}, {"order_id": "ORD-2", "status": "placed"}]
    shop = make_shop(
        spark,
        returns=returns * 2,
        products=products,
        orders=orders,
        return_policy=policies * 2,
    )
    audit_df = audit_returns(shop.silver, shop.bronze["return_policy"])
    actual = values(
        audit_df, "return_id", "return_window_days", "verdict", "refund_outside_policy"
    )
    assert actual == [(return_id, *case[1:]) for return_id, case in cases.items()]


def test_profile_history_adds_version_only_on_change(spark, warehouse):
    emails = {
        2: "ada@shop.example",
        4: " ADA@shop.example",
        6: None,
        8: "ada@shop.example",
    }
    customers = [
        {"email": email, "ingested_at": april_datetime(day), "source_file": "b"}
        for day, email in emails.items()
    ]
    customers += [
        {"customer_name": "outranked", "ingested_at": april_datetime(4)},
        {"customer_id": None},
    ]
    order_dates = ["2026-03-01", "2026-04-05", "2026-04-05", "2026-04-06", None]
    shop = make_shop(
        spark,
        customers=customers,
        orders=[{"order_id": str(day), "order_date": day} for day in order_dates],
    )
    assert values(
        store_profile_history(shop, warehouse),
        "version",
        "email",
        "valid_from",
        "valid_to",
        "order_count",
    ) == [
        (1, "ada@shop.example", april_datetime(2), april_datetime(6), 2),
        (2, None, april_datetime(6), april_datetime(8), 1),
        (3, "ada@shop.example", april_datetime(8), None, 0),
    ]


def test_proposal_review_enforces_compliance_limits(spark):
    schema = """policy_id string, product_category string, proposed_return_window_days int,
        proposed_restocking_fee_pct decimal(5,2), proposed_is_final_sale boolean"""
    rows = [
        ("a", "Kitchen", None, None, None),
        ("b", "Kitchen", 14, Decimal(15), False),
        ("c", "Kitchen", 13, None, None),
        ("d", "Kitchen", None, Decimal("15.01"), True),
        ("e", "kitchen", 60, None, None),
    ]
    last_month_return = {"return_reason": "CHANGED_MIND", "requested_at": "2026-03-10"}
    shop = make_shop(
        spark, orders=[{"order_date": "2026-03-01"}], returns=[last_month_return]
    )
    proposals_df = table(spark, schema, rows)
    columns = "policy_id compliance_status issues final_recommendation legitimate_customers customer_impact risk_score"
    assert values(review_proposals(proposals_df, shop), *columns.split()) == [
        ("a", "pass", [], "approve", 0, "neutral", 1),
        ("b", "pass", [], "approve", 1, "negative", 3),
        ("c", "fail", ["short_window"], "reject", 0, "negative", 8),
        ("d", "flag", ["new_final_sale", "high_fee"], "revise", 1, "negative", 5),
        ("e", "fail", ["unknown_category"], "reject", 0, "positive", 7),
    ]
    assert values(review_proposals(proposals_df, shop, "kitchen"), "policy_id") == ["e"]


def test_each_request_resolves_to_one_outcome_using_its_filters(spark):
    january_period = {"period_start": date(2026, 1, 1), "period_end": date(2026, 2, 1)}
    kettle_request = {"intent": "last_order_eligibility", "search_text": "kettle"}
    cases = [
        (
            {"customer_ref": "nobody"},
            "unknown_customer",
            0,
            None,
            "email address or customer id",
        ),
        (
            {"customer_ref": "ada@shop.example"},
            "ambiguous_customer",
            0,
            None,
            "customer id",
        ),
        ({"intent": "Recent_Orders"}, "unclear_question", 0, None, "colleague"),
        ({"intent": "spend_last_month"} | january_period, "answered", 1, 77, "$77.00"),
        (
            {"intent": "spend_last_month"},
            "answered",
            1,
            0,
            "Last month you spent $0.00",
        ),
        (
            {"intent": "recent_orders"} | january_period,
            "answered",
            1,
            None,
            "January 5, 2026",
        ),
        ({"intent": "recent_orders"}, "answered", 2, None, "1 more"),
        (kettle_request, "answered", 2, 80, "would be $80.00"),
        (
            kettle_request | {"record_ref": " ORD-2 "},
            "answered",
            2,
            0,
            "ORD-2 cannot be returned",
        ),
        (
            {"intent": "eligible_items", "record_ref": "ORD-2"},
            "nothing_found",
            0,
            None,
            "None of",
        ),
        ({"intent": "return_status", "record_ref": " "}, "answered", 1, None, "RET-1"),
    ]
    shop = make_shop(
        spark,
        customers=[{}, {"customer_id": "C2"}],
        orders=[
            {},
            {"order_id": "ORD-2", "order_date": "2026-01-05", "total_amount": 77.0},
        ],
        order_items=[{}, {"order_item_id": "L2", "order_id": "ORD-2"}],
        returns=[{"return_status": "rejected"}],
        return_policy=[{"restocking_fee_pct": 10}, {"restocking_fee_pct": 20}],
    )
    rows = [
        {"request_id": request_id, "customer_ref": "C1"} | case[0]
        for request_id, case in enumerate(cases)
    ]
    actual = sorted(
        resolve_requests(
            table(spark, INPUT_SCHEMAS["support_requests"], rows), shop, spelled_out=1
        ).collect()
    )
    assert [(row.outcome, row.row_count, row.amount) for row in actual] == [
        case[1:4] for case in cases
    ]
    assert [
        row.reply for row, case in zip(actual, cases) if case[4] not in row.reply
    ] == []


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("audit_returns", "return_id"),
        ("customer_history", "customer_id version"),
        ("review_policy_proposals", "policy_id"),
        ("resolve_support_requests", "request_id"),
    ],
)
def test_report_keys_are_unique_on_sample_data(spark, sample_dir, name, key):
    arrow_table = REPORTS[name](spark, sample_dir).toArrow()
    assert 0 < len(arrow_table) == len(arrow_table.group_by(key.split()).aggregate([]))
