"""Answer free-text customer questions in batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from aftersale.assistant import replies
from aftersale.assistant.understanding import parse_questions
from aftersale.functions.display import map_code_to_text
from aftersale.learning.routing import QuestionRouter
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import union_by_name
from aftersale.plans.policy.report import get_current_policy
from aftersale.plans.support.detailed import DETAILED_LOOKUPS
from aftersale.plans.support.identify import match_customers_keep_unmatched
from aftersale.plans.support.lookups import REQUEST_PARAM_TYPES, REQUEST_KEYS
from aftersale.plans.support.records import scope_shop_to_requests
from aftersale.session import run_concurrently, materialize_to_parquet
from aftersale.shop import Shop


def answer_questions(
    questions: DataFrame, shop: Shop, router: QuestionRouter
) -> DataFrame:
    """Generate answers for a DataFrame with ``request_id``, ``customer_ref`` and ``question`` columns.

    Emits one ``answer`` row per matching order, line, return or invoice, to avoid collecting a large result into a
    single value. A request with no results gets one row explaining why. ``outcome`` is answered, nothing_found,
    unknown_customer or unclear_question. Eligibility accounts for previous returns and the current policy, including
    final sales and fees.
    """
    parsed_requests = materialize_to_parquet(
        parse_questions(questions, router, shop.silver["products"], shop.as_of)
    )
    requests = materialize_to_parquet(
        match_customers_keep_unmatched(
            parsed_requests, shop.silver["customers"]
        ).select(*REQUEST_KEYS, "intent", *REQUEST_PARAM_TYPES)
    )
    matched_requests = requests.dropna(subset="customer_id")
    scoped_shop = scope_shop_to_requests(
        matched_requests, shop, get_current_policy(shop.bronze["return_policy"])
    )

    def answer_intent(intent: str) -> DataFrame:
        results = DETAILED_LOOKUPS[intent](
            matched_requests.filter(col("intent") == intent), scoped_shop
        )
        label_columns = [lit(intent).alias("intent"), lit("answered").alias("outcome")]
        return materialize_to_parquet(
            results.select(
                *REQUEST_KEYS,
                *label_columns,
                replies.REPLY_FORMATTERS[intent]().alias("answer"),
            )
        )

    answers = union_by_name(
        run_concurrently(
            questions.sparkSession, answer_intent, DETAILED_LOOKUPS
        ).values()
    )
    is_unknown_customer = col("customer_id").isNull()
    is_unclear_question = col("intent").isNull()
    outcome = (
        when(is_unknown_customer, "unknown_customer")
        .when(is_unclear_question, "unclear_question")
        .otherwise("nothing_found")
    )
    fallback_reply = when(is_unknown_customer, replies.UNKNOWN_CUSTOMER).when(
        is_unclear_question, replies.UNCLEAR_QUESTION
    )
    unanswered = join_lookup(
        requests, answers.select(REQUEST_KEYS).distinct(), REQUEST_KEYS, "left_anti"
    ).select(
        *REQUEST_KEYS,
        "intent",
        outcome.alias("outcome"),
        fallback_reply.otherwise(
            map_code_to_text("intent", replies.NO_RESULTS_REPLIES)
        ).alias("answer"),
    )
    return union_by_name([answers, unanswered])
