"""Free-text questions process only the requesting customers' records. The questions are synthetic."""

from aftersale.assistant.answers import answer_questions
from aftersale.assistant.understanding import train_router
from tests.builders import table, values
from tests.test_desk_records import create_two_customer_shop, spy_on_silver_input


def test_lookups_share_one_order_history_filtered_to_requesting_customers(
    spark, monkeypatch
):
    order_ids_per_build = spy_on_silver_input(monkeypatch, "customer_orders", "orders")
    rows = [
        (1, "C1", "show my recent orders"),
        (2, "C1", "how much did I spend last month"),
    ]
    questions = table(
        spark, "request_id bigint, customer_ref string, question string", rows
    )
    router = train_router(table(spark, "question string, intent string", []))
    answers = answer_questions(questions, create_two_customer_shop(spark), router)
    assert values(answers, "intent", "outcome") == [
        ("recent_orders", "answered"),
        ("spend_last_month", "answered"),
    ]
    assert order_ids_per_build == [["ORD-1"]]
