"""Classify the intent of customer questions and extract the lookup parameters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    expr,
    get,
    length,
    lit,
    make_date,
    max_by,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from aftersale import codes
from aftersale.functions.convert import DATE_PATTERN
from aftersale.functions.text import normalize_text, lower_case
from aftersale.learning.routing import QuestionRouter
from aftersale.operators.joins import join_lookup
from aftersale.session import materialize_to_parquet

# Minimum margin over the second-best intent. Below it, a question is escalated to staff to avoid guessing.
MIN_MARGIN = 0.5

# Seed training examples, so the router works before staff have labeled any requests.
EXAMPLE_QUESTIONS = {
    "recent_orders": [
        "show my recent orders",
        "what is my order history",
        "my latest purchases",
    ],
    "last_order_eligibility": [
        "can I return this from my last order",
        "is it too late to send that one back",
    ],
    "eligible_items": [
        "which items are still eligible",
        "how long do I have to return things",
        "I want to return",
    ],
    "return_status": ["what is the status of my return", "has RET-1 arrived"],
    "rejected_returns": ["why was my return rejected", "you refused to take it back"],
    "returned_products": [
        "what products have I returned",
        "everything that I sent back",
    ],
    "refund_lookup": ["where is my refund", "when will I get my money back"],
    "invoice_lookup": ["what is in invoice INV-2000-1", "I need a copy of my invoice"],
    "order_payment_status": [
        "has my payment been processed",
        "did the payment for order ORD-1 go through",
    ],
    "invoices_in_period": [
        "all my invoices from January",
        "invoices between 2000-01-01 and 2000-02-01",
    ],
    "spend_last_month": [
        "how much did I spend last month",
        "my total for the past month",
    ],
}

# Pattern of the reference number that each of these lookups requires.
REFERENCE_NUMBER_PATTERNS = {
    "return_status": codes.RETURN_NUMBER_PATTERN,
    "invoice_lookup": codes.INVOICE_NUMBER_PATTERN,
    "order_payment_status": codes.ORDER_NUMBER_PATTERN,
}

# Fall back to a list lookup when the question mentions no specific record or product.
FALLBACK_INTENTS = {
    "invoice_lookup": "invoices_in_period",
    "order_payment_status": "recent_orders",
    "last_order_eligibility": "eligible_items",
}

MONTHS = "january february march april may june july august september october november december".split()

# Action requests, which read-only lookups cannot handle.
ACTION_REQUEST_PATTERN = (
    r"(?i)\b(cancel|change|update|delete|exchange)\s+(my|the|this|order)\b"
)

RETURN_ELIGIBILITY_PATTERN = (
    r"(?i)\b(can|could|may)\s+i\s+(still\s+)?(return|send\s+back)\b"
)


def train_router(labeled_requests: DataFrame) -> QuestionRouter:
    """Train a router on the seed examples and staff-labeled requests.

    The examples get about the same total weight as the labeled requests, so frequent phrases do not dominate.
    """
    labeled_df = labeled_requests.filter(col("intent").isin(*EXAMPLE_QUESTIONS))
    examples = [
        lit([text, intent])
        for intent, texts in EXAMPLE_QUESTIONS.items()
        for text in texts
    ]
    weight = max(1, labeled_df.count() // len(examples))
    examples_df = labeled_df.sparkSession.tvf.explode(array(*examples)).selectExpr(
        "col[0]", "col[1]", str(weight)
    )
    return QuestionRouter.train(
        labeled_df.selectExpr("question", "intent", "1 AS times").union(examples_df),
        "times",
    )


def parse_questions(
    questions: DataFrame,
    router: QuestionRouter,
    products: DataFrame,
    as_of: datetime,
    min_fuzzy_length: int = 5,
) -> DataFrame:
    """Parse ``request_id``, ``customer_ref`` and ``question`` rows into the format of staff-labeled requests.

    ``intent`` is null for unclear questions and action requests, so they are escalated to staff instead of being
    misrouted. Product names of at least ``min_fuzzy_length`` characters also match with one character missing;
    shorter names would often collide with ordinary words.
    """
    routed_df = router.route(questions.select("request_id", "customer_ref", "question"))
    refs_by_intent = {
        intent: upper(_extract_or_null(col("question"), rf"(?i)\b({pattern})"))
        for intent, pattern in REFERENCE_NUMBER_PATTERNS.items()
    }
    order_ref = refs_by_intent["order_payment_status"]
    candidate_intent = coalesce(
        when(
            order_ref.isNotNull() & col("question").rlike(RETURN_ELIGIBILITY_PATTERN),
            "last_order_eligibility",
        ),
        when(col("margin") >= MIN_MARGIN, col("predicted_intent")),
        *(when(ref.isNotNull(), intent) for intent, ref in refs_by_intent.items()),
    )
    intent = col("intent")
    start, end = _parse_period(lower_case("question"), as_of)
    is_misrouted_return = (intent == "order_payment_status") & col("question").rlike(
        r"(?i)\breturn\b"
    )
    is_unsupported = col("question").rlike(ACTION_REQUEST_PATTERN) | is_misrouted_return
    refs_by_intent |= {"last_order_eligibility": order_ref, "eligible_items": order_ref}
    parsed_df = (
        routed_df.withColumn("intent", candidate_intent)
        .join(
            _match_products(questions, products, min_fuzzy_length), "request_id", "left"
        )
        .select(
            "request_id",
            "customer_ref",
            "intent",
            coalesce(
                *(when(intent == name, ref) for name, ref in refs_by_intent.items())
            ).alias("record_ref"),
            when(intent == "last_order_eligibility", col("product")).alias(
                "search_text"
            ),
            start.alias("period_start"),
            end.alias("period_end"),
            is_unsupported.alias("beyond_lookup"),
        )
    )
    is_missing_param = expr(
        "if(intent = 'last_order_eligibility', search_text, record_ref) IS NULL"
    )
    fallbacks = (
        when(is_missing_param & (intent == original), fallback)
        for original, fallback in FALLBACK_INTENTS.items()
    )
    resolved_intent = when(col("beyond_lookup"), None).otherwise(
        coalesce(*fallbacks, intent)
    )
    return parsed_df.withColumn("intent", resolved_intent).drop("beyond_lookup")


def _match_products(
    questions: DataFrame, products: DataFrame, min_fuzzy_length: int
) -> DataFrame:
    """Match questions against catalog subcategories and return the best match per request as ``product``."""
    subcategory = col("product")
    words = col("words")
    subcategories_df = (
        products.select(normalize_text("subcategory").alias("product"))
        .filter("product <> ''")
        .distinct()
    )
    deletion_variants = transform(
        sequence(lit(1), length(subcategory)),
        lambda pos: overlay(subcategory, lit(""), pos, 1),
    )
    typos = when(length(subcategory) >= min_fuzzy_length, deletion_variants).otherwise(
        array()
    )
    variants_df = subcategories_df.withColumn(
        "phrase",
        explode(array_union(array(subcategory, concat(subcategory, lit("s"))), typos)),
    )

    # Use the first word as the join key, then filter on the full phrase, to support names of any word count.
    variants_df = variants_df.withColumn("word", substring_index("phrase", " ", 1))
    tokenized_df = questions.withColumn(
        "words", split(lower_case("question"), r"[^\p{L}\p{N}-]+")
    )
    tokens_df = tokenized_df.select(
        "request_id", "words", explode(array_distinct(words)).alias("word")
    )
    contains_phrase = expr(
        "contains(concat_ws(' ', '', words, ''), concat(' ', phrase, ' '))"
    )
    # Materialize the variants so Spark knows the table is small and can avoid shuffling the question tokens.
    matches_df = join_lookup(
        tokens_df, materialize_to_parquet(variants_df), "word"
    ).filter(contains_phrase)
    match_priority = struct(
        col("phrase") == subcategory, length(subcategory), subcategory
    )
    return matches_df.groupBy("request_id").agg(
        max_by(subcategory, match_priority).alias("product")
    )


def _parse_period(text: Column, as_of: datetime) -> tuple[Column, Column]:
    """Parse the start and exclusive end of "between A and B", "before B", "until B", "since A" or "in January 2026"."""
    dates = regexp_extract_all(text, lit(f"({DATE_PATTERN})"))
    first_date, second_date = (
        get(dates, position).try_cast("date") for position in (0, 1)
    )
    has_before = text.rlike(f"before {DATE_PATTERN}")
    has_until = text.rlike(f"(until|up to) {DATE_PATTERN}")

    month_pattern = rf"\b(from|in|for|of|since) ({'|'.join(MONTHS)})\b(?: (\d{{4}}))?"
    month = array_position(lit(MONTHS), _extract_or_null(text, month_pattern, 2)).cast(
        "int"
    )
    default_year = lit(as_of.year) - (month > as_of.month).cast("int")
    month_start = make_date(
        coalesce(_extract_or_null(text, month_pattern, 3).cast("int"), default_year),
        month,
        lit(1),
    )
    month_end = when(
        _extract_or_null(text, month_pattern) != "since", add_months(month_start, 1)
    )

    start_date = when(second_date.isNotNull() | ~(has_before | has_until), first_date)
    end_date = coalesce(second_date, when(has_before | has_until, first_date))
    return coalesce(start_date, month_start), coalesce(
        when(has_before, end_date), date_add(end_date, 1), month_end
    )


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))
