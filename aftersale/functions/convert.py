"""Type conversions that return null for invalid values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, regexp_replace, trim, when

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"([T ]\d{2}(:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?)?"
)

# Required format of feed values for each type. Spark's casts alone are too lenient: they accept "1d" as a number,
# "y" as true, and "2026" as a date.
TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?",
    "boolean": r"(?i:true|false)",
    "date": DATE_PATTERN,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def safe_cast(text: Column, type_name: str) -> Column:
    """Cast a string to the given type, returning null if it does not match that type's format."""
    if type_name == "string":
        return text
    return when(is_full_match(text, TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def parse_date(col_name: str) -> Column:
    """Parse a YYYY-MM-DD date, ignoring leading and trailing spaces."""
    return safe_cast(trim(col_name), "date")


def parse_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp with a T or space separator. The time defaults to midnight and the offset to UTC."""
    text = trim(col_name)
    # Spark only parses an offset when seconds are present.
    with_seconds = regexp_replace(text, r"([T ]\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return when(
        is_full_match(text, TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )


def to_money(amount: Column | str, precision: int) -> Column:
    """Round to cents, half away from zero. Return null for NaN and amounts that overflow ``precision``."""
    return (col(amount) if isinstance(amount, str) else amount).try_cast(
        f"decimal({precision},2)"
    )
