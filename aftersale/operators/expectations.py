"""Named data quality rules, with operators to drop, count or quarantine the rows that fail them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count_if, expr, inline, lit, struct

from aftersale.functions.display import matching_labels


@dataclass(frozen=True)
class Rule:
    """A SQL condition that must be true for a row to pass. A null result counts as a failure."""

    name: str
    condition: str

    @classmethod
    def present(cls, name: str, *columns: str) -> "Rule":
        return cls(name, " AND ".join(f"{column} IS NOT NULL" for column in columns))

    @classmethod
    def one_of(cls, name: str, column: str, allowed_values: Sequence[str]) -> "Rule":
        return cls(name, f"{column} IN ({', '.join(map(repr, allowed_values))})")

    @classmethod
    def shaped_like(cls, name: str, column: str, pattern: str) -> "Rule":
        return cls(name, rf"{column} RLIKE r'\A(?:{pattern})\z'")

    @property
    def passed(self) -> Column:
        """Whether the row passes this rule. Never null."""
        return coalesce(expr(self.condition), lit(False))


def passes_all(rules: Sequence[Rule]) -> Column:
    return reduce(and_, (rule.passed for rule in rules), lit(True))


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Conditions are applied as plain filters to allow predicate pushdown."""
    return reduce(lambda valid_df, rule: valid_df.filter(rule.condition), rules, df)


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`filter_valid` drops, with the names of the rules they fail in ``failed_rules``."""
    failed_rules = matching_labels({rule.name: ~rule.passed for rule in rules})
    return df.filter(~passes_all(rules)).withColumn("failed_rules", failed_rules)


def count_rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rule_name``, ``passed_rows`` and ``failed_rows`` for each rule, computed in a single pass."""
    rule_counts = (
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(rule.passed).alias("passed_rows"),
            count_if(~rule.passed).alias("failed_rows"),
        )
        for rule in rules
    )
    return df.agg(array(*rule_counts).alias("verdicts")).select(inline("verdicts"))
