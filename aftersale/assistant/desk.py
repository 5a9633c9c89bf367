"""Resolve each intent-labeled support request to one outcome and one reply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    nullif,
    sort_array,
    struct,
    trim,
    when,
)

from aftersale.assistant import replies
from aftersale.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum, coalesce_zero
from aftersale.functions.display import (
    format_money,
    concat_phrase,
    join_sentences,
    map_code_to_text,
)
from aftersale.operators.ranking import top_n_per_group
from aftersale.operators.shapes import union_by_name
from aftersale.plans.support.detailed import DETAILED_LOOKUPS
from aftersale.plans.support.identify import match_customers
from aftersale.plans.support.lookups import REQUEST_PARAM_TYPES, REQUEST_KEYS
from aftersale.plans.support.records import scope_shop_to_requests
from aftersale.session import run_concurrently, materialize_to_parquet
from aftersale.shop import Shop

_ELIGIBILITY_INTENTS = ("eligible_items", "last_order_eligibility")


def resolve_requests(
    requests: DataFrame, shop: Shop, spelled_out: int = 20
) -> DataFrame:
    """Return one row per request with ``intent``, ``customer_id``, ``outcome``, ``row_count``, ``amount`` and ``reply``.

    ``outcome`` is unknown_customer, ambiguous_customer, unclear_question, nothing_found or answered. ``amount`` is the
    total spend, or the refund for eligible lines net of fees; a line matching several policy rows uses its minimum
    refund. Counts and amounts cover all result rows. The reply lists the first ``spelled_out`` rows and states how
    many remain.
    """
    spark = requests.sparkSession
    enriched_requests = materialize_to_parquet(
        _match_accounts(requests, shop.silver["customers"])
    )
    matched_requests = enriched_requests.dropna(subset="customer_id")
    scoped_shop = scope_shop_to_requests(
        matched_requests, shop, shop.bronze["return_policy"]
    )
    results = union_by_name(
        run_concurrently(
            spark,
            lambda intent_name: _run_intent_lookup(
                matched_requests, scoped_shop, intent_name
            ),
            DETAILED_LOOKUPS,
        ).values()
    )

    line_amounts = results.groupBy("request_id", "line").agg(
        count("*").alias("rows"), F.min("amount").alias("amount")
    )
    totals = line_amounts.groupBy("request_id").agg(
        F.sum("rows").alias("rows"), money_sum("amount").alias("amount")
    )
    top_results = top_n_per_group(
        results, "request_id", [asc("place"), asc("text")], spelled_out, "rank"
    )
    sorted_texts = sort_array(collect_list(struct("rank", "text")))["text"]
    reply_texts = top_results.groupBy("request_id").agg(
        array_join(sorted_texts, "\n").alias("text")
    )

    intent, row_count = col("intent"), col("rows")
    outcome = (
        when(col("accounts").isNull(), "unknown_customer")
        .when(col("accounts") > 1, "ambiguous_customer")
        .when(intent.isNull() | ~intent.isin(*DETAILED_LOOKUPS), "unclear_question")
        .when(row_count.isNull(), "nothing_found")
        .otherwise("answered")
    )
    amount = when(
        row_count.isNotNull() & intent.isin("spend_last_month", *_ELIGIBILITY_INTENTS),
        coalesce_zero("amount"),
    )
    refund_summary = concat_phrase(
        "In all, the refund after fees would be ", format_money("amount"), "."
    )
    answer = join_sentences(
        col("text"),
        when(
            row_count > spelled_out,
            concat_phrase("Your account shows ", row_count - spelled_out, " more."),
        ),
        when(intent.isin(*_ELIGIBILITY_INTENTS), refund_summary),
    )
    fallback_reply = coalesce(
        map_code_to_text("outcome", replies.UNRESOLVED_REPLIES),
        map_code_to_text("intent", replies.NO_RESULTS_REPLIES),
    )
    reply = when(row_count.isNotNull(), answer).otherwise(fallback_reply).alias("reply")
    return (
        enriched_requests.join(totals, "request_id", "left")
        .join(reply_texts, "request_id", "left")
        .withColumns({"outcome": outcome, "amount": amount.cast(MONEY_TOTAL_TYPE)})
        .select(
            "request_id",
            "intent",
            "customer_id",
            "outcome",
            coalesce_zero(row_count).alias("row_count"),
            "amount",
            reply,
        )
    )


def _match_accounts(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the number of matching ``accounts`` to each request, and ``customer_id`` when the match is unique."""
    matches_by_request = match_customers(
        requests.select("request_id", "customer_ref"), customers
    ).groupBy("request_id")
    unique_customer_id = when(count("*") == 1, F.min("customer_id"))
    return (
        requests.select("request_id", "intent", *REQUEST_PARAM_TYPES)
        .withColumn("record_ref", nullif(trim("record_ref"), lit("")))
        .join(
            matches_by_request.agg(
                count("*").alias("accounts"), unique_customer_id.alias("customer_id")
            ),
            "request_id",
            "left",
        )
    )


def _run_intent_lookup(requests: DataFrame, shop: Shop, intent: str) -> DataFrame:
    """Run an intent's lookup and return each result's reply ``text``, sort key (``place``), ``line`` and ``amount``."""
    results = DETAILED_LOOKUPS[intent](
        requests.filter(col("intent") == intent).select(
            *REQUEST_KEYS, *REQUEST_PARAM_TYPES
        ),
        shop,
    )
    line_expr = "NULL"
    amount_expr = "total_revenue" if intent == "spend_last_month" else "NULL"
    if intent in _ELIGIBILITY_INTENTS:
        line_expr = "order_item_id"
        amount_expr = "if(is_eligible_for_return, estimated_refund_amount, NULL)"
    return materialize_to_parquet(
        results.select(
            "request_id",
            replies.REPLY_FORMATTERS[intent]().alias("text"),
            expr("recency" if intent == "recent_orders" else "0")
            .cast("bigint")
            .alias("place"),
            expr(line_expr).cast("string").alias("line"),
            expr(amount_expr).cast(MONEY_TOTAL_TYPE).alias("amount"),
        )
    )
