"""Match a user-entered email or customer id to customer records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    nullif,
    trim,
    when,
)

from aftersale.functions.text import lower_case
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import union_by_name


def match_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each request to every customer matching its ``customer_ref``, and add ``matched_by``.

    The reference is trimmed. Ids are case-sensitive and emails are not. A shared email matches multiple customers.
    """
    trimmed_ref = nullif(trim("customer_ref"), lit(""))
    id_matches = col("customer_id") == trimmed_ref
    email_matches = col("email") == lower_case(trimmed_ref)
    # Joining on "id OR email" would compare every request with every customer. Exploding the lowercase id and email
    # into a single join key allows an equi-join.
    keyed_customers = customers.select(
        "customer_id",
        "customer_name",
        "email",
        "loyalty_tier",
        explode(array_distinct(array(lower_case("customer_id"), "email"))).alias(
            "listed_as"
        ),
    )
    return (
        requests.join(
            keyed_customers,
            (lower_case(trimmed_ref) == col("listed_as"))
            & (id_matches | email_matches),
        )
        .withColumn("matched_by", when(id_matches, "customer_id").otherwise("email"))
        .drop("listed_as")
    )


def match_customers_keep_unmatched(
    requests: DataFrame, customers: DataFrame
) -> DataFrame:
    """Like :func:`match_customers`, but keep unmatched requests with null customer columns.

    Avoids an outer join, whose skewed partitions could not be split when many accounts share a placeholder email.
    """
    matched = match_customers(requests, customers)
    return union_by_name(
        [
            matched,
            join_lookup(
                requests,
                matched.select("request_id").distinct(),
                "request_id",
                "left_anti",
            ),
        ]
    )


def resolve_customer_id(customers: DataFrame, customer_ref: str) -> str:
    """Resolve an id or email to a customer id. Raise ``ValueError`` unless exactly one customer matches."""
    request = customers.sparkSession.range(1).select(
        lit(customer_ref).alias("customer_ref")
    )
    match match_customers(request, customers).select("customer_id").take(2):
        case [account]:
            return account.customer_id
        case []:
            raise ValueError(f"No customer has the id or email {customer_ref}")
        case _:
            raise ValueError(
                f"Several accounts share {customer_ref}; ask for the customer id"
            )
