"""Look up display labels that the business maintains in a table rather than in code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aftersale import codes
from aftersale.operators.joins import join_lookup
from aftersale.operators.latest import get_latest_per_key
from aftersale.operators.shapes import select_columns


def with_label(
    df: DataFrame, labels: DataFrame, code_column: str, label_column: str
) -> DataFrame:
    """Add ``label_column`` from a lookup table containing ``code_column``, ``label_column`` and ``ingested_at``.

    The lookup is deduplicated to the latest non-null label per code, so the join never fans out.
    """
    latest_labels = get_latest_per_key(
        labels.filter(col(label_column).isNotNull()),
        code_column,
        ["ingested_at", label_column],
    )
    return join_lookup(
        df, latest_labels.select(code_column, label_column), code_column, "left"
    ).select(*df.columns, label_column)


def label_reasons(returns: DataFrame, policy: DataFrame) -> DataFrame:
    """Label each return's reason using the default policy. Labels on other policy rows don't match their codes."""
    default_policy = policy.filter(
        col("product_category") == codes.DEFAULT_POLICY_CATEGORY
    )
    labels = select_columns(
        default_policy,
        "ingested_at",
        return_reason="reason_code",
        policy_label="reason_label",
    )
    return with_label(
        returns.select("return_id", "return_reason"),
        labels,
        "return_reason",
        "policy_label",
    )
