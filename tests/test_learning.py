from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from aftersale import open_shop
from aftersale.learning.propensity import compute_auc, score_holdout_lines
from aftersale.learning.queries import (
    return_propensity,
    route_support_questions,
    routing_accuracy,
)
from aftersale.learning.routing import QuestionRouter
from aftersale.specs import load_spec_sql
from tests.builders import make_shop, table, values
from tests.compare import assert_matches_sql

CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return return_propensity(spark, sample_dir)


def test_routes_all_holdout_requests_with_at_least_90_percent_accuracy(
    spark, sample_dir
):
    routed_df = route_support_questions(spark, sample_dir).filter(
        "predicted_intent IS NOT NULL"
    )
    assert_matches_sql(
        routed_df.drop("predicted_intent"),
        load_spec_sql("held_out_requests"),
        sample_dir,
    )
    assert (
        dict(values(routing_accuracy(spark, sample_dir), "intent", "accuracy_pct"))[
            None
        ]
        >= 90
    )


def test_routing_ignores_case_and_handles_typos_and_missing_text(spark):
    # The questions are synthetic.
    examples = [
        ("where is my refund", "refund"),
        ("copy of the invoice", "invoice"),
        (None, "never"),
        ("hello", None),
    ]
    router = QuestionRouter.train(
        table(spark, "question string, intent string", examples)
    )
    questions = [("WHERE IS MY REFND",), ("zzz " * 20_000 + "invoice",), ("",), (None,)]
    predictions = values(
        router.route(table(spark, "question string", questions)),
        "question",
        "predicted_intent",
    )
    null_pred, empty_pred, uppercase_pred, long_pred = (
        intent for _, intent in predictions
    )
    assert (uppercase_pred, long_pred) == ("refund", "invoice")
    assert null_pred == empty_pred and empty_pred in ("refund", "invoice")


@pytest.mark.parametrize(
    ("examples", "expected"), [([], None), ([("hi", "only")], "only")]
)
def test_routing_with_fewer_than_two_intents(spark, examples, expected):
    router = QuestionRouter.train(
        table(spark, "question string, intent string", examples)
    )
    assert values(
        router.route(table(spark, "question string", [("anything",)])),
        "predicted_intent",
    ) == [expected]


def test_every_holdout_line_has_valid_probability(scored, sample_dir):
    valid_df = scored.filter("return_probability BETWEEN 0 AND 1").drop(
        "return_probability"
    )
    assert assert_matches_sql(valid_df, load_spec_sql("held_out_lines"), sample_dir) > 0


def test_auc_meets_threshold_and_matches_pairwise_calculation(scored):
    labeled_scores = values(scored, "was_returned", "return_probability")
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc >= 0.62
    assert compute_auc(scored).first().auc == pytest.approx(auc, abs=0.001)


def test_post_cutoff_returns_do_not_leak_into_model(spark, sample_dir, scored):
    silver = dict(open_shop(spark, sample_dir).silver)
    silver["returns"] = silver["returns"].filter(col("requested_at") < CUTOFF)
    leak_free_scores = dict(
        values(
            score_holdout_lines(silver, CUTOFF), "order_item_id", "return_probability"
        )
    )
    assert leak_free_scores == pytest.approx(
        dict(values(scored, "order_item_id", "return_probability"))
    )


def test_probability_is_zero_without_training_data(spark):
    scored = score_holdout_lines(make_shop(spark).silver, CUTOFF)
    assert values(scored, "was_returned", "return_probability") == [(True, 0)]


def test_router_supports_over_1000_intents_and_caps_training_examples(spark):
    question_expr = "translate(sha2(string(id), 256), '0123456789', 'ghijklmnop')"
    examples = spark.range(1001).selectExpr(
        f"{question_expr} AS question", "string(id) AS intent"
    )
    assert (
        QuestionRouter.train(examples)
        .route(examples)
        .filter("intent = predicted_intent")
        .count()
        == 1001
    )
    assert len(QuestionRouter.train(examples, max_examples=10).intents) == 10
