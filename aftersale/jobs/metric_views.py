"""Publish metric views so that all dashboards and notebooks share the same definitions."""

import json
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from aftersale.plans.metrics.definitions import METRIC_VIEWS
from aftersale.plans.metrics.view import MetricView
from aftersale.sources.warehouse import Warehouse

LAYER = "metrics"

_FIELDS_SCHEMA = "array<struct<name: string, expression: string, comment: string>>"
_DEFINITIONS_SCHEMA = f"array<struct<name: string, source: string, comment: string, dimensions: {_FIELDS_SCHEMA}, measures: {_FIELDS_SCHEMA}>>"


def publish_views(warehouse: Warehouse, views: Iterable[MetricView]) -> None:
    """Upsert metric view definitions into the ``views`` table, keyed by name."""
    definitions = get_published_views(warehouse) | {view.name: view for view in views}
    definitions_json = lit(json.dumps([asdict(view) for view in definitions.values()]))
    definitions_df = warehouse.spark.tvf.inline(
        from_json(definitions_json, _DEFINITIONS_SCHEMA)
    )
    release = warehouse.releases(LAYER).draft().write({"views": definitions_df}).seal()
    warehouse.publish(
        LAYER,
        release,
        {"views": "A row per metric view: its gold table, dimensions and measures"},
    )


def get_published_views(warehouse: Warehouse) -> dict[str, MetricView]:
    release = warehouse.releases(LAYER).current()
    definitions = [] if release is None else release["views"].collect()
    return {
        row.name: MetricView.from_dict(row.asDict(recursive=True))
        for row in definitions
    }


def get_available_views(warehouse: Warehouse) -> dict[str, MetricView]:
    """Return the built-in and published views. Published views override built-in views of the same name."""
    return METRIC_VIEWS | get_published_views(warehouse)


def register_sql_function(view: MetricView, source_df: DataFrame) -> None:
    """Register a metric view as a temporary SQL table function that takes the dimensions to group by.

    ``SELECT * FROM order_metrics(array('order_month'))`` returns the measures by month, with other dimensions null.
    """
    temp_view_name = f"{view.name}_rows"
    source_df.createOrReplaceTempView(temp_view_name)
    dimension_exprs = (
        f"if(array_contains(dimensions, '{dim.name}'), {dim.expression}, NULL) AS {dim.name}"
        for dim in view.dimensions
    )
    measure_exprs = (
        f"{measure.expression} AS {measure.name}" for measure in view.measures
    )
    source_df.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {view.name}(dimensions ARRAY<STRING>) RETURNS TABLE "
        f"RETURN SELECT {', '.join([*dimension_exprs, *measure_exprs])} FROM {temp_view_name} GROUP BY ALL"
    )
