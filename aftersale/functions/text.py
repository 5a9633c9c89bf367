"""Locale-independent case conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, initcap, lower, trim


def lower_case(text: Column | str) -> Column:
    """Lowercase regardless of JVM locale. In a Turkish locale, plain ``lower`` maps I to dotless i in non-ASCII text."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase text for comparison. Tabs are preserved."""
    return lower_case(trim(text))


def title_case(text: Column | str) -> Column:
    """Trim spaces and convert each space-delimited word to title case."""
    return initcap(normalize_text(text))
