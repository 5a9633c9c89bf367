"""Return abuse detection across linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    posexplode,
    regexp_replace,
    when,
)

from aftersale.functions.text import normalize_text
from aftersale.operators.components import connected_components
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import select_columns, union_by_name
from aftersale.plans.gold.abuse import risk_level
from aftersale.tables import Tables

# Values with fewer digits are placeholders such as 0 or n/a, not phone numbers.
MIN_PHONE_DIGITS = 7


def find_linked_accounts(customer_versions: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``group_id`` for accounts linked directly or transitively by shared contact details.

    All profile versions are used, so an address change does not remove a link. Each account is linked only to the
    minimum customer id with the same contact detail, so an address shared by n accounts yields n edges, not n squared.
    """
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    contact_details = array(
        normalize_text("email"),
        normalize_text("shipping_address"),
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    contacts = (
        customer_versions.filter("customer_id IS NOT NULL")
        .select("customer_id", posexplode(contact_details).alias("kind", "detail"))
        .filter("detail <> ''")
    )
    shared_contacts = (
        contacts.groupBy("kind", "detail")
        .agg(
            F.min("customer_id").alias("least_account"),
            F.max("customer_id").alias("greatest_account"),
        )
        .filter("least_account <> greatest_account")
    )
    edges = join_lookup(contacts, shared_contacts, ["kind", "detail"]).select(
        "customer_id", "least_account"
    )
    return select_columns(
        connected_components(edges), customer_id="node", group_id="component"
    )


def linked_account_abuse(customer_versions: DataFrame, silver: Tables) -> DataFrame:
    """Build one row per account in a group of two or more, with the group's order count, return count and risk level."""
    members = find_linked_accounts(customer_versions)
    orders = (
        join_lookup(silver["orders"], members, "customer_id")
        .select("group_id", "order_id")
        .distinct()
    )
    returns = (
        join_lookup(
            select_columns(silver["returns"], "order_id", "return_id"),
            orders,
            "order_id",
        )
        .drop("order_id")
        .distinct()
    )
    group_stats = (
        union_by_name([members, orders, returns])
        .groupBy("group_id")
        .agg(
            count("customer_id").alias("account_count"),
            count("order_id").alias("group_orders"),
            count("return_id").alias("group_returns"),
        )
        .withColumn(
            "group_risk_level", risk_level(col("group_returns"), col("group_orders"))
        )
    )
    return join_lookup(members, group_stats, "group_id").select(
        "customer_id", *group_stats.columns
    )
