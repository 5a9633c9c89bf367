"""Format values for customer-facing text. Spark uses US English regardless of the system locale."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_number,
    lit,
    when,
)


def format_money(col_name: str) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50`` or ``-$5.00``."""
    return concat(
        when(col(col_name) < 0, "-$").otherwise("$"), format_number(F.abs(col_name), 2)
    )


def format_date(timestamp: Column | str) -> Column:
    """Format a date or timestamp as a long date, e.g. ``March 5, 2026``."""
    return date_format(timestamp, "MMMM d, y")


def map_code_to_text(col_name: str, labels: Mapping[str, str]) -> Column:
    """Map a column of codes to labels, returning null for unmapped codes."""
    code = col(col_name)
    return coalesce(*(when(code == key, label) for key, label in labels.items()))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def concat_phrase(*parts: Column | str) -> Column:
    """Concatenate string literals and column values, returning null if any value is null."""
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def join_sentences(*parts: Column | str) -> Column:
    """Join phrases with spaces, skipping nulls."""
    return concat_ws(" ", *(lit(part) for part in parts))
