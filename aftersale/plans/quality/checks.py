"""Row-level silver checks that flag rows without dropping them. Pass a rule to ``filter_valid`` to enforce it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from aftersale import codes
from aftersale.functions.text import title_case
from aftersale.operators.expectations import Rule

# Require exactly one @, a non-empty local part and a dot inside the domain. Possessive quantifiers avoid backtracking.
EMAIL_FORMAT_RULE = Rule.shaped_like(
    "email_form", "email", r"[^@]++@[^@][^@.]*+\.[^@]++"
)
INVOICE_NUMBER_FORMAT_RULE = Rule.shaped_like(
    "invoice_number_form", "invoice_number", codes.INVOICE_NUMBER_PATTERN
)


def check_emails(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "email", EMAIL_FORMAT_RULE.passed.alias("is_valid")
    )


def check_invoice_numbers(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "invoice_id",
        "order_id",
        "invoice_number",
        INVOICE_NUMBER_FORMAT_RULE.passed.alias("is_valid"),
    )


def check_return_flow(returns: DataFrame) -> DataFrame:
    """Check that ``completed_at`` is set if and only if the return is closed, and is not before ``requested_at``."""
    is_closed = col("return_status").isin(*codes.CLOSED_RETURN_STATUSES)
    completed_at = col("completed_at")
    violation = (
        when(is_closed & completed_at.isNull(), "missing_completion")
        .when(~is_closed & completed_at.isNotNull(), "completed_while_open")
        .when(completed_at < col("requested_at"), "completed_before_request")
    )
    return returns.select(
        "return_id",
        "return_status",
        "requested_at",
        "completed_at",
        violation.isNull().alias("is_valid"),
        violation.alias("violation"),
    )


def standardize_products(products: DataFrame) -> DataFrame:
    """Return each product's raw and title-cased category, with a flag for non-returnable products."""
    return products.select(
        "product_id",
        "product_name",
        col("category").alias("raw_category"),
        title_case("category").alias("category"),
        col("is_returnable").eqNullSafe(False).alias("is_non_returnable"),
    )
