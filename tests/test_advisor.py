import json
from datetime import timedelta
from decimal import Decimal

import pytest

from aftersale import Shop, Warehouse
from aftersale.advisor import backtest, tools
from aftersale.advisor.history import PolicyHistory, deduplicate_proposals
from aftersale.advisor.monthly import run_advisor
from aftersale.sources.extract import INPUT_SCHEMAS
from tests.builders import TODAY, local_path, make_shop, table, values
from tests.compare import assert_same_rows

# Category -> (returns per 100 orders, return reason, request day in February).
RETURN_PROFILES = {
    "Shoes": (60, "SIZE_FIT", 4),
    "Lamps": (60, "DEFECTIVE", 4),
    "Books": (30, "DEFECTIVE", 21),
    "Rugs": (2, "CHANGED_MIND", 4),
}
RETURN_WINDOW_DAYS = {"Shoes": 30, "Lamps": 30, "Books": 21, "Rugs": 30}


@pytest.fixture(scope="module")
def shop(spark) -> Shop:
    def make_purchase(category, index):
        ids = dict.fromkeys(
            ["order_id", "order_item_id", "return_id"], f"{category}{index}"
        )
        return ids | {"product_id": category, "order_date": "2026-02-01"}

    sales = [
        make_purchase(category, i) for category in RETURN_PROFILES for i in range(100)
    ]
    returns = [
        make_purchase(category, i)
        | {"return_reason": reason, "requested_at": f"2026-02-{day:02}"}
        for category, (count, reason, day) in RETURN_PROFILES.items()
        for i in range(count)
    ]
    for late_return in returns[:3]:
        late_return["requested_at"] = "2026-02-26"
    return make_shop(
        spark,
        products=[
            {"product_id": name, "category": name, "return_window_days": days}
            for name, days in RETURN_WINDOW_DAYS.items()
        ],
        return_policy=[
            {
                "product_category": name,
                "return_window_days": days,
                "restocking_fee_pct": 12,
            }
            for name, days in RETURN_WINDOW_DAYS.items()
        ],
        orders=sales,
        order_items=sales,
        returns=returns,
    )


@pytest.fixture(scope="module")
def advised(spark, shop, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("advised")), "advised")
    return warehouse, run_advisor(shop, warehouse)


def create_policy_proposals(spark, *rows):
    defaults = {"policy_id": "P", "entered_at": TODAY}
    return table(
        spark, INPUT_SCHEMAS["policy_proposals"], [defaults | row for row in rows]
    )


def test_policy_changes_are_proposed_only_when_beneficial(advised):
    _, drafts = advised
    columns = [
        "product_category",
        "finding",
        "proposed_return_window_days",
        "proposed_restocking_fee_pct",
    ]
    assert values(drafts, *columns, "estimated_customer_impact") == [
        ("Books", "window_too_short", 28, 12, "positive"),
        ("Lamps", "many_faults", 30, 12, "neutral"),
        ("Rugs", "too_few_returns", 30, 12, "neutral"),
        ("Shoes", "many_by_choice", 16, 15, "negative"),
    ]


def test_noncompliant_draft_is_revised_before_backtesting(advised):
    shoes = advised[1].filter("product_category = 'Shoes'").first()
    assert (shoes.compliance_status, len(shoes.issues)) == ("flag", 3)
    assert shoes.rationale.endswith(
        "The fee was not between 0 and 15%, and was revised."
    )
    # Three refunds of 100 fall outside the new window, and the other 57 incur a fee three percentage points higher.
    assert (shoes.estimated_return_reduction_pct, shoes.estimated_cost_savings) == (
        Decimal(5),
        Decimal(300 + 57 * 3),
    )
    assert (shoes.risk_score, shoes.recommendation) == (5, "approve")


def test_drafts_are_logged_idempotently_with_supporting_data_and_document(
    shop, advised
):
    warehouse, _ = advised
    history_df = PolicyHistory(warehouse).read()
    shoes = history_df.filter("product_category = 'Shoes'").first()
    assert (shoes.status, shoes.current_return_window_days) == ("proposed", 30)
    assert json.loads(shoes.supporting_data)["top_reasons"] == [
        {"reason": "SIZE_FIT", "pct": 100.0}
    ]
    [document] = local_path(shoes.policy_document_url).glob("part-*")
    assert "The window goes from 30 days to 16 days." in document.read_text()
    run_advisor(shop, warehouse)
    assert_same_rows(PolicyHistory(warehouse).read(), history_df)


def test_latest_review_wins_when_entries_arrive_out_of_order(spark, warehouse):
    def make_review(entry_id, status, days_later):
        entered_at = TODAY + timedelta(days=days_later)
        return {
            "entry_kind": "review",
            "entry_id": entry_id,
            "review_status": status,
            "entered_at": entered_at,
        }

    history = PolicyHistory(warehouse)
    history.merge_reviews(
        create_policy_proposals(
            spark, make_review(5, "approved", 2), make_review(6, "unsure", 3)
        )
    )
    assert history.read().isEmpty()
    history.log(
        deduplicate_proposals(
            create_policy_proposals(
                spark, {"entry_kind": "proposal", "entry_id": 1, "rationale": "first"}
            )
        )
    )
    history.merge_reviews(
        create_policy_proposals(
            spark, make_review(4, "rejected", 2), make_review(9, "rejected", 1)
        )
    )
    history.log(
        deduplicate_proposals(
            create_policy_proposals(
                spark, {"entry_kind": "proposal", "entry_id": 2, "rationale": "again"}
            )
        )
    )
    actual = values(
        spark.table("test_policy.policy_history"), "rationale", "proposed_by", "status"
    )
    assert actual == [("first", "supervisor_agent", "approved")]


def test_lookups_return_same_rows_in_python_and_sql(spark, shop):
    tools.register_sql_functions(shop)
    for tool in (
        tools.get_return_analysis,
        tools.get_abuse_signals,
        tools.get_current_policy,
    ):
        sql_rows = spark.sql(f"SELECT * FROM {tool.__name__}('Lamps')").collect()
        assert sql_rows == tool(shop, "Lamps").collect()
        assert len(sql_rows) == 1


@pytest.mark.parametrize(("already_final", "saved"), [(True, 0), (False, 100)])
def test_final_sale_proposal_has_savings_only_if_not_already_final_sale(
    spark, already_final, saved
):
    policy = make_shop(spark, return_policy=[{"is_final_sale": already_final}]).bronze[
        "return_policy"
    ]
    proposals = create_policy_proposals(
        spark, {"product_category": "Kitchen", "proposed_is_final_sale": True}
    )
    schema = "product_category string, wait int, by_choice boolean, returns long, refunds decimal(22,2)"
    profile = table(spark, schema, [("Kitchen", 3, True, 1, Decimal(100))])
    assert values(
        backtest.backtest_proposals(proposals, policy, profile),
        "estimated_cost_savings",
    ) == [saved]


def test_draft_for_misspelled_category_is_rejected_and_not_logged(spark, warehouse):
    date_overrides = [{"order_date": "2026-02-01", "requested_at": "2026-02-04"}]
    drafts = run_advisor(
        make_shop(
            spark,
            products=[{"category": "kitchen"}],
            orders=date_overrides,
            returns=date_overrides,
        ),
        warehouse,
    )
    assert values(drafts, "finding", "compliance_status", "recommendation") == [
        ("misspelled_category", "fail", "reject")
    ]
    assert PolicyHistory(warehouse).read().isEmpty()
