"""Queries that train the models on a data directory and evaluate them on holdout data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from aftersale.functions.periods import Period
from aftersale.learning import propensity, routing
from aftersale.operators.shapes import select_columns
from aftersale.shop import open_shop
from aftersale.sources.extract import read_input

log = logging.getLogger(__name__)


def _route_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = routing.split_train_test(
        read_input(spark, data_dir, "support_requests"),
        open_shop(spark, data_dir).as_of,
    )
    return routing.QuestionRouter.train(train_df).route(test_df)


def _score_since_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = open_shop(spark, data_dir)
    return propensity.score_holdout_lines(
        shop.silver, Period.quarter(shop.as_of, -1).start
    )


def route_support_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the intent of each support request from the last week, using a router trained on earlier requests."""
    routed_df = _route_last_week(spark, data_dir)
    log.info(
        "Routing accuracy on held-out requests: %s",
        routing.compute_accuracy(routed_df).filter("intent IS NULL").first(),
    )
    return select_columns(
        routed_df,
        "request_id",
        tagged_intent="intent",
        predicted_intent="predicted_intent",
    )


def routing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute routing accuracy against staff labels for the last week's questions, per intent and overall."""
    return routing.compute_accuracy(_route_last_week(spark, data_dir))


def return_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probabilities for delivered lines ordered since the start of last quarter, training on earlier lines."""
    scored_df = _score_since_last_quarter(spark, data_dir)
    log.info(
        "Ranking quality on held-out lines: %s",
        propensity.compute_auc(scored_df).first(),
    )
    return scored_df


def propensity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return propensity model's holdout AUC, along with expected and actual return counts."""
    return propensity.compute_auc(_score_since_last_quarter(spark, data_dir))
