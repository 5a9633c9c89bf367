"""A named set of dimensions and measures over one gold table."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, grouping, lit, when

from aftersale.operators.shapes import union_by_name
from aftersale.session import checkpoint


@dataclass(frozen=True)
class Term:
    """A dimension or measure. The expression is a SQL string so that the definition can be serialized."""

    name: str
    expression: str
    comment: str


@dataclass(frozen=True)
class MetricView:
    """A metric view, evaluated from source rows at every grain because distinct counts, means and ratios are non-additive."""

    name: str
    source: str
    comment: str
    dimensions: tuple[Term, ...]
    measures: tuple[Term, ...]

    @classmethod
    def from_dict(cls, definition: dict[str, Any]) -> "MetricView":
        """Deserialize a view from the output of ``dataclasses.asdict``."""
        terms = {
            kind: tuple(Term(**term) for term in definition[kind])
            for kind in ("dimensions", "measures")
        }
        return cls(**definition | terms)

    def evaluate(
        self,
        df: DataFrame,
        dimensions: Sequence[str] = (),
        measures: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Compute ``measures`` (all by default) grouped by ``dimensions``. With no dimensions, return a single row.

        ``df`` is the view's source table and ``where`` is an optional filter on its columns.
        """
        group_columns = self.dimension_columns(dimensions)
        aggregates = self.measure_columns(measures)
        return (
            (df if where is None else df.filter(where))
            .groupBy(*group_columns)
            .agg(*aggregates)
        )

    def evaluate_subsets(
        self,
        df: DataFrame,
        dimensions: Sequence[str],
        measures: Sequence[str] = (),
        where: Column | str | None = None,
    ) -> DataFrame:
        """Evaluate every subset of the dimensions (a cube). ``grain`` identifies the subset; other dimensions are null."""
        group_keys = [f"_{name}" for name in dimensions]
        filtered = df if where is None else df.filter(where)
        with_keys = filtered.withColumns(
            dict(zip(group_keys, self.dimension_columns(dimensions), strict=True))
        )
        if not group_keys:
            return self.evaluate(filtered, (), measures).select(
                lit("all").alias("grain"), "*"
            )
        grouping_sets = [
            list(subset)
            for size in range(len(group_keys) + 1)
            for subset in combinations(group_keys, size)
        ]
        grain = concat_ws(
            ",", *(when(grouping(f"_{name}") == 0, name) for name in dimensions)
        )
        grain = when(grain == "", "all").otherwise(grain)
        aggregated = checkpoint(
            with_keys.groupingSets(grouping_sets, *group_keys).agg(
                grain.alias("grain"), *self.measure_columns(measures)
            )
        )
        output_dimensions = (col(f"_{name}").alias(name) for name in dimensions)
        result = aggregated.select(
            "grain", *output_dimensions, *aggregated.drop("grain", *group_keys).columns
        )
        # Grouping sets return no rows for empty input, but the result must always include a grand total row.
        return (
            union_by_name(
                [result, self.evaluate_subsets(filtered.limit(0), (), measures)]
            )
            if aggregated.isEmpty()
            else result
        )

    def dimension_columns(self, names: Sequence[str]) -> list[Column]:
        return self._columns("dimension", self.dimensions, names)

    def measure_columns(self, names: Sequence[str] = ()) -> list[Column]:
        return self._columns(
            "measure", self.measures, names or [term.name for term in self.measures]
        )

    def _columns(
        self, kind: str, terms: Sequence[Term], names: Sequence[str]
    ) -> list[Column]:
        expressions = {term.name: term.expression for term in terms}
        if unknown_names := [name for name in names if name not in expressions]:
            raise ValueError(
                f"{self.name} has no {kind} {', '.join(unknown_names)}; choose from {', '.join(expressions)}"
            )
        return [expr(expressions[name]).alias(name) for name in names]
