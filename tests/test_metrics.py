from dataclasses import replace
from decimal import Decimal

import pytest

from aftersale.jobs.metric_views import (
    publish_views,
    get_published_views,
    register_sql_function,
)
from aftersale.plans.metrics.definitions import (
    INVOICE_METRICS,
    METRIC_VIEWS,
    ORDER_METRICS,
)
from aftersale.plans.metrics.queries import approx_order_metrics
from aftersale.plans.metrics.summaries import invoice_metrics_per_invoice
from aftersale.specs import load_spec_sql
from tests.builders import make_shop, values
from tests.compare import run_sql


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        {"channel": "web"},
        {"order_id": "ORD-2", "channel": None, "status": "cancelled"},
    ]
    return make_shop(spark, orders=rows).gold["customer_orders"]


@pytest.mark.parametrize("view", METRIC_VIEWS.values(), ids=METRIC_VIEWS)
def test_view_can_group_by_all_dimensions(spark, view):
    dimensions = [dimension.name for dimension in view.dimensions]
    result = view.evaluate(make_shop(spark).gold[view.source], dimensions)
    assert result.columns == dimensions + [measure.name for measure in view.measures]
    assert len(result.collect()) == 1


def test_unknown_dimensions_and_measures_are_rejected(orders):
    with pytest.raises(ValueError, match="no dimension colour"):
        ORDER_METRICS.evaluate(orders, ["colour"])
    with pytest.raises(ValueError, match="no measure profit"):
        ORDER_METRICS.evaluate_subsets(orders, ["order_day"], ["profit"])


def test_filter_applies_to_every_grain(orders):
    result = ORDER_METRICS.evaluate_subsets(
        orders, ["order_channel"], ["total_orders"], "order_status = 'cancelled'"
    )
    assert values(result, "grain", "order_channel", "total_orders") == [
        ("all", None, 1),
        ("order_channel", None, 1),
    ]


def test_invoice_amount_is_summed_per_line_unless_aggregated_per_invoice(spark):
    details = make_shop(
        spark, order_items=[{"order_item_id": item_id} for item_id in "abc"]
    ).gold["invoice_details"]
    assert values(INVOICE_METRICS.evaluate(details), "total_invoiced_amount") == [
        Decimal(300)
    ]
    per_invoice = invoice_metrics_per_invoice(details, ["is_overdue"])
    assert values(
        per_invoice, "is_overdue", "total_invoiced_amount", "total_line_items"
    ) == [("false", Decimal(100), 3)]


def test_republishing_view_replaces_only_its_definition(warehouse):
    publish_views(warehouse, METRIC_VIEWS.values())
    updated_view = replace(ORDER_METRICS, measures=ORDER_METRICS.measures[:1])
    publish_views(warehouse, [updated_view])
    assert get_published_views(warehouse) == METRIC_VIEWS | {
        "order_metrics": updated_view
    }


def test_sql_function_groups_by_requested_dimensions(spark, orders):
    register_sql_function(ORDER_METRICS, orders)
    by_channel = spark.sql("SELECT * FROM order_metrics(array('order_channel'))")
    actual = values(by_channel, "order_channel", "order_status", "unique_customers")
    assert actual == [(None, None, 1), ("web", None, 1)]
    assert values(
        spark.sql("SELECT * FROM order_metrics(array())"),
        "total_orders",
        "unique_customers",
    ) == [(2, 1)]


def test_approximate_counts_are_within_five_percent(spark, sample_dir):
    def index_by_group(rows):
        return {
            (grain, month and month.date(), channel): measures
            for grain, month, channel, *measures in rows
        }

    result = approx_order_metrics(spark, sample_dir)
    estimates = index_by_group(values(result, *result.columns))
    exact = index_by_group(
        row.values()
        for row in run_sql(load_spec_sql("exact_order_counts"), sample_dir).to_pylist()
    )
    assert estimates.keys() == exact.keys()
    for group, (row_count, *counts) in exact.items():
        assert estimates[group] == [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
        ]
