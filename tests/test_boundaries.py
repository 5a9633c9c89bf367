"""Test thresholds, gaps and ties in the policy and billing rules against hand-calculated values."""

from decimal import Decimal

from aftersale.functions.periods import Period
from aftersale.plans.operations.billing import compute_order_totals
from aftersale.plans.policy import reasons, timing
from tests.builders import TODAY, make_shop, table, values

SIX_MONTH_PERIOD = Period.full_months(TODAY, 6)


def create_returns(spark, *batches):
    """Build a returns DataFrame from (category, reason, request date, row count) tuples."""
    rows = [batch[:3] for batch in batches for _ in range(batch[3])]
    schema = (
        "return_id string, product_category string, return_reason string, day string"
    )
    return table(
        spark, schema, [(f"RET-{index}", *row) for index, row in enumerate(rows)]
    ).selectExpr(
        "*",
        "return_reason AS reason_label",
        "timestamp(day) AS requested_at",
        "timestamp('2026-03-01') AS order_date",
        "'refund_processed' AS return_status",
        "10.00 AS refund_amount",
    )


def test_spike_requires_at_least_forty_percent_increase_over_previous_month(spark):
    returns = create_returns(
        spark,
        (None, "exact", "2026-01-31", 5),
        (None, "exact", "2026-02-01", 7),
        ("Toys", "below", "2026-01-10", 8),
        ("Toys", "below", "2026-02-10", 11),
        ("Toys", "gap", "2026-01-10", 1),
        ("Toys", "gap", "2026-03-10", 9),
    )
    actual = values(
        reasons.detect_reason_spikes(returns),
        "product_category",
        "return_reason",
        "increase_pct",
    )
    assert actual == [(None, "exact", 40.0)]


def test_tied_reasons_are_ranked_by_name_with_null_last(spark):
    tied_returns = create_returns(
        spark, *(("Toys", reason, "2026-03-10", 1) for reason in (None, "c", "b", "a"))
    )
    actual = values(
        reasons.top_reasons(tied_returns, SIX_MONTH_PERIOD),
        "reason_rank",
        "return_reason",
        "share_pct",
    )
    assert actual == [(1, "a", 25), (2, "b", 25), (3, "c", 25)]


def test_21_day_return_window_excludes_day_22(spark):
    returns = create_returns(
        spark, ("Toys", "a", "2026-03-22 23:59:59", 2), ("Toys", "a", "2026-03-23", 1)
    )
    rates = table(
        spark,
        "product_category string, return_rate_pct double, overall_rate_pct double",
        [("Toys", 9.0, 5.0)],
    )
    actual = values(
        timing.find_tightening_candidates(rates, returns, SIX_MONTH_PERIOD),
        "excluded_returns",
        "excluded_refunds",
    )
    assert actual == [(1, 10)]


def test_free_shipping_starts_at_exactly_fifty(spark):
    order_items = [
        {"order_id": str(price), "unit_price": price} for price in (49.99, 50.0)
    ]
    totals = compute_order_totals(
        make_shop(spark, order_items=order_items).silver["order_items"]
    )
    assert values(totals, "shipping_cost", "total_amount") == [
        (0, 54),
        (Decimal("5.99"), Decimal("59.98")),
    ]
