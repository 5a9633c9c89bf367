"""Data quality reports for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aftersale.plans.quality import checks, drops, links
from aftersale.shop import open_shop


def expectation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each of the twelve drop rules."""
    return drops.count_expectation_results(open_shop(spark, data_dir).bronze)


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row removed by the drop rules, with its failed rules and source file."""
    return drops.quarantined_rows(open_shop(spark, data_dir).bronze)


def validate_invoice_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each invoice number matches the format INV-year-serial."""
    return checks.check_invoice_numbers(open_shop(spark, data_dir).silver["invoices"])


def validate_return_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each return's status and timestamps are consistent, and report any violation."""
    return checks.check_return_flow(open_shop(spark, data_dir).silver["returns"])


def validate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each silver foreign key, count the rows that gold joins would drop, leave unmatched or duplicate."""
    return links.check_referential_integrity(open_shop(spark, data_dir).silver)


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize product categories and flag non-returnable products."""
    return checks.standardize_products(open_shop(spark, data_dir).silver["products"])
