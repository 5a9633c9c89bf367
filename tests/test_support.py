"""Test the support lookups and the assistant. All customers and questions are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import avg, expr, when

from aftersale import codes, open_shop
from aftersale.assistant.answers import answer_questions
from aftersale.assistant.queries import answer_free_questions
from aftersale.assistant.understanding import train_router, parse_questions
from aftersale.learning.routing import split_train_test
from aftersale.plans.support.identify import match_customers
from aftersale.plans.support.lookups import LOOKUPS, answer_customer, answer_requests
from aftersale.plans.support.presentation import format_columns
from aftersale.sources.extract import INPUT_SCHEMAS, read_input
from tests.builders import TODAY, make_shop, table, values

QUESTIONS_SCHEMA = "request_id bigint, customer_ref string, question string"


@pytest.fixture(scope="module")
def untrained_router(spark):
    return train_router(table(spark, "question string, intent string", []))


def test_customer_matching_is_case_sensitive_for_ids_but_not_emails(spark):
    customers = [
        {},
        {"customer_id": "C2"},
        {"customer_id": "C3", "email": ""},
        {"customer_id": "c4", "email": "C4"},
    ]
    customer_refs = [" C1 ", "c1", "ADA@shop.example", " ", None, "c4"]
    requests_df = table(
        spark, "request_id int, customer_ref string", enumerate(customer_refs)
    )
    matched_df = match_customers(
        requests_df, make_shop(spark, customers=customers).silver["customers"]
    )
    expected = [
        (0, "C1", "customer_id"),
        (2, "C1", "email"),
        (2, "C2", "email"),
        (5, "c4", "customer_id"),
    ]
    assert values(matched_df, "request_id", "customer_id", "matched_by") == expected


def test_invoice_lookup_excludes_other_customers_invoices(spark):
    shop = make_shop(spark, customers=[{}, {"customer_id": "C2"}])
    assert (
        answer_customer(shop, "C1", "invoice_lookup", record_ref="INV-2026-1").count()
        == 1
    )
    assert (
        answer_customer(shop, "C2", "invoice_lookup", record_ref="INV-2026-1").count()
        == 0
    )


@pytest.mark.parametrize("intent", LOOKUPS)
def test_single_lookup_matches_batch_lookup(spark, intent):
    shop = make_shop(spark, returns=[{"return_status": "rejected"}])
    record_refs = {
        "return_status": "RET-1",
        "invoice_lookup": "INV-2026-1",
        "order_payment_status": "ORD-1",
    }
    filters = {"record_ref": record_refs.get(intent), "search_text": "KETTLE"}
    request = {"request_id": 1, "customer_ref": "C1", "intent": intent} | filters
    batch_df = answer_requests(
        table(spark, INPUT_SCHEMAS["support_requests"], [request]), shop, intent
    )
    [expected] = batch_df.drop("request_id").collect()
    assert answer_customer(shop, "Ada@shop.example", intent, **filters).collect() == [
        expected
    ]


@pytest.mark.parametrize(
    ("typed", "complaint"),
    [("ada@shop.example", "Several accounts"), ("C9", "No customer")],
)
def test_single_lookup_requires_exactly_one_matching_account(spark, typed, complaint):
    with pytest.raises(ValueError, match=complaint):
        answer_customer(
            make_shop(spark, customers=[{}, {"customer_id": "C2"}]),
            typed,
            "refund_lookup",
        )


def test_lookup_result_is_formatted_for_display(spark):
    assert format_columns(
        answer_customer(make_shop(spark), "C1", "eligible_items")
    ).first().asDict() == {
        "order_id": "ORD-1",
        "order_date": "April 1, 2026",
        "product_name": "Blue Kettle",
        "days_remaining_to_return": 14,
        "estimated_refund_amount": "$100.00",
    }


def test_date_ranges_are_parsed_from_questions(spark, untrained_router):
    expected_periods = {
        "all my invoices from January": (date(2026, 1, 1), date(2026, 2, 1)),
        "all my invoices from december": (date(2025, 12, 1), date(2026, 1, 1)),
        "all my invoices since May 2024": (date(2024, 5, 1), None),
        "invoices between 2026-01-05 and 2026-01-09": (
            date(2026, 1, 5),
            date(2026, 1, 10),
        ),
        "all my invoices before 2026-01-05": (None, date(2026, 1, 5)),
        "all my invoices until 2026-01-05": (None, date(2026, 1, 6)),
        "may I have all my invoices from 2026-02-30": (None, None),
    }
    questions_df = table(
        spark,
        QUESTIONS_SCHEMA,
        [(request_id, text, text) for request_id, text in enumerate(expected_periods)],
    )
    requests_df = parse_questions(
        questions_df, untrained_router, make_shop(spark).silver["products"], TODAY
    )
    actual = values(requests_df, "customer_ref", "period_start", "period_end")
    assert {text: (start, end) for text, start, end in actual} == expected_periods


def test_questions_are_answered_in_natural_language(spark, untrained_router):
    already_returned_answer = (
        f"Blue Kettle from order ORD-1 cannot be returned. {codes.ALREADY_RETURNED}."
    )
    review_message = "Your return request is being reviewed (1-2 business days)"
    refund_answer = (
        f"Blue Kettle, return RET-1: {review_message}. The amount is $100.00."
    )
    cases = [
        ("C1", "Can I return the ketle from my last order?", already_returned_answer),
        ("ADA@shop.example", "where is my refund", refund_answer),
        (
            "C1",
            "what's the status of my return?",
            "Blue Kettle, return RET-1: Return request under review.",
        ),
        (
            "C1",
            "status of my return ret-1",
            "Blue Kettle, return RET-1: Return request under review.",
        ),
        (
            "C1",
            "ORD-1",
            "Order ORD-1: Your payment went through. It was $100.00 on April 1, 2026.",
        ),
        (
            "C1",
            "How much did I spend last month?",
            "Last month you spent $0.00 in 0 orders.",
        ),
        (
            "C1",
            "what is in invoice INV-2026-99",
            "We found no invoice with that number in your account.",
        ),
        (
            "C1",
            None,
            "We could not tell what you need, so a colleague will get back to you.",
        ),
    ]
    questions_df = table(
        spark,
        QUESTIONS_SCHEMA,
        [
            (request_id, customer_ref, text)
            for request_id, (customer_ref, text, _) in enumerate(cases)
        ],
    )
    answers_df = answer_questions(questions_df, make_shop(spark), untrained_router)
    assert values(answers_df, "request_id", "answer") == [
        (request_id, answer) for request_id, (*_, answer) in enumerate(cases)
    ]


def test_answers_apply_policy_and_filters_and_escalate_action_requests(
    spark, untrained_router
):
    questions = [
        "Can I return the cast iron frying pan from my last order?",
        "How much did I spend in January?",
        "Can I return the cast iron frying pan from order ORD-2?",
        "Please cancel my order ORD-1",
    ]
    product = {
        "product_name": "Cast Iron Frying Pan",
        "subcategory": "Cast Iron Frying Pan",
    }
    orders = [
        {},
        {"order_id": "ORD-2", "order_date": "2026-01-05", "total_amount": 77.0},
    ]
    order_items = [{}, {"order_item_id": "L2", "order_id": "ORD-2"}]
    policies = [{"restocking_fee_pct": 10}]
    shop = make_shop(
        spark,
        products=[product],
        orders=orders,
        order_items=order_items,
        returns=[],
        return_policy=policies,
    )
    questions_df = table(
        spark,
        QUESTIONS_SCHEMA,
        [(request_id, "C1", text) for request_id, text in enumerate(questions)],
    )
    eligible_row, spend_row, expired_row, cancel_row = sorted(
        answer_questions(questions_df, shop, untrained_router).collect()
    )
    assert (
        eligible_row.intent == "last_order_eligibility"
        and eligible_row.answer.endswith("The refund would be about $90.00.")
    )
    assert (
        spend_row.answer
        == "Since January 1, 2026 and before February 1, 2026 you spent $77.00 in 1 order."
    )
    assert expired_row.answer.startswith(
        "Cast Iron Frying Pan from order ORD-2 cannot be returned."
    )
    assert cancel_row.outcome == "unclear_question"


def test_parsed_held_out_questions_match_staff_labels(spark, sample_dir):
    train_df, test_df = split_train_test(
        read_input(spark, sample_dir, "support_requests"), TODAY
    )
    parsed_df = parse_questions(
        test_df,
        train_router(train_df),
        open_shop(spark, sample_dir).silver["products"],
        TODAY,
    )
    joined_df = test_df.alias("tagged").join(parsed_df.alias("found"), "request_id")
    accuracy_exprs = (
        avg(
            when(
                test_df[column].isNotNull(),
                expr(f"int(lower(trim(tagged.{column})) <=> lower(found.{column}))"),
            )
        )
        for column in ("intent", "record_ref", "search_text", "period_start")
    )
    assert min(joined_df.agg(*accuracy_exprs).first()) >= 0.8


def test_common_unlabeled_phrases_map_to_expected_intents(spark, sample_dir):
    expected_intents = {
        "Show me my recent orders, please": "recent_orders",
        "So where is my refund?": "refund_lookup",
        "Which of my items are still eligible?": "eligible_items",
        "How long do I have to return this?": "eligible_items",
        "Why has my return been rejected?": "rejected_returns",
    }
    questions_df = table(
        spark,
        QUESTIONS_SCHEMA,
        [(request_id, text, text) for request_id, text in enumerate(expected_intents)],
    )
    router = train_router(read_input(spark, sample_dir, "support_requests"))
    requests_df = parse_questions(
        questions_df, router, make_shop(spark).silver["products"], TODAY
    )
    assert dict(values(requests_df, "customer_ref", "intent")) == expected_intents


def test_every_request_is_answered_without_exposing_internal_ids(spark, sample_dir):
    answers_df = answer_free_questions(spark, sample_dir)
    request_ids = values(
        read_input(spark, sample_dir, "support_requests"), "request_id"
    )
    assert sorted(set(values(answers_df, "request_id"))) == request_ids
    assert (
        answers_df.filter(
            "answer IS NULL OR answer = '' OR answer RLIKE '(CUST|PROD|OI|PAY|TRK)-'"
        ).count()
        == 0
    )
    assert answers_df.filter("outcome = 'answered'").select(
        "request_id"
    ).distinct().count() > 0.7 * len(request_ids)
