"""Assistant queries over the ``support_requests`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.assistant.answers import answer_questions
from aftersale.assistant.desk import resolve_requests
from aftersale.assistant.understanding import train_router
from aftersale.learning.routing import split_train_test
from aftersale.shop import open_shop
from aftersale.sources.extract import read_input


def answer_free_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each support request in natural language, using only its question text and customer reference."""
    shop = open_shop(spark, data_dir)
    requests = read_input(spark, data_dir, "support_requests")
    train_requests, _ = split_train_test(requests, shop.as_of)
    return answer_questions(requests, shop, train_router(train_requests))


def resolve_support_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome and reply per labeled request, based on the return policy and the requested order or period."""
    return resolve_requests(
        read_input(spark, data_dir, "support_requests"), open_shop(spark, data_dir)
    )
