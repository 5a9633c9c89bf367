"""Return rates, defined as distinct returns per 100 distinct non-cancelled orders.

An order counts once in each category or brand that it contains. Orders are assigned to periods by order date and
returns by request date, so a period's two counts may not refer to the same orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    row_number,
    when,
)

from aftersale.functions.arithmetic import trend_direction, percent
from aftersale.functions.periods import Period, truncate_to_month
from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import select_columns, union_by_name
from aftersale.tables import Tables

PRODUCT_DIMENSIONS = {"product_category": "category", "brand": "brand"}


def compute_return_rates(
    silver: Tables, dimension: str, period: Period | None = None, monthly: bool = False
) -> DataFrame:
    """Compute ``order_count``, ``return_count`` and ``return_rate_pct`` per ``product_category`` or ``brand``.

    Without a period, all rows are counted, even those with null dates. ``monthly`` also groups by ``month_start``.
    """
    return _aggregate_rates(
        build_order_and_return_events(silver, dimension, period, monthly)
    )


def build_order_and_return_events(
    silver: Tables, dimension: str, period: Period | None = None, monthly: bool = False
) -> DataFrame:
    """Build the events for :func:`compute_return_rates`: one row per group and ``order_id`` or ``return_id``."""
    month_columns = ["month_start"] if monthly else []

    def filter_and_add_month(df: DataFrame, time_column: str) -> DataFrame:
        return (df.filter(period.holds(time_column)) if period else df).withColumn(
            "month_start", truncate_to_month(time_column)
        )

    orders = (
        filter_and_add_month(silver["orders"], "order_date")
        .filter("status <> 'cancelled'")
        .select("order_id", *month_columns)
        .distinct()
    )
    sold_items = join_lookup(silver["order_items"], orders, "order_id")
    returns = filter_and_add_month(silver["returns"], "requested_at")
    # Union sales and returns so that they share one product join and one deduplication pass.
    events = union_by_name(
        [
            sold_items.select("product_id", *month_columns, "order_id"),
            returns.select("product_id", *month_columns, "return_id"),
        ]
    )
    products = select_columns(
        silver["products"], "product_id", **{dimension: PRODUCT_DIMENSIONS[dimension]}
    ).distinct()
    return join_lookup(events, products, "product_id").drop("product_id").distinct()


def rank_brands(silver: Tables) -> DataFrame:
    """Rank brands with at least one order by all-time return rate, highest first."""
    rank_window = Window.orderBy(desc("return_rate_pct"), asc_nulls_last("brand"))
    rates = compute_return_rates(silver, "brand").filter("order_count > 0")
    return rates.withColumn("rate_rank", row_number().over(rank_window))


def compare_to_overall_rate(
    silver: Tables, period: Period, events: DataFrame | None = None
) -> DataFrame:
    """Compare each category's return rate to the pooled rate of all categories, with the gap in percentage points.

    Pass the period's monthly, per-category :func:`build_order_and_return_events` as ``events`` to reuse them across reports.
    """
    dimension = "product_category"
    category_rates = (
        compute_return_rates(silver, dimension, period)
        if events is None
        else _aggregate_rates(events.drop("month_start").distinct())
    )
    global_window = Window.partitionBy()
    overall_rate = percent(
        F.sum("return_count").over(global_window),
        F.sum("order_count").over(global_window),
    )
    rates = category_rates.withColumn("overall_rate_pct", overall_rate)
    return rates.withColumn(
        "gap_points", col("return_rate_pct") - col("overall_rate_pct")
    )


def compute_monthly_trend(
    silver: Tables, period: Period, events: DataFrame | None = None
) -> DataFrame:
    """Compute each active category's return rate and month-over-month ``direction`` for every month in the period.

    See :func:`compare_to_overall_rate` for ``events``.
    """
    if events is None:
        events = build_order_and_return_events(
            silver, "product_category", period, monthly=True
        )
    observed_rates = _aggregate_rates(events).withColumnRenamed("month_start", "seen")
    count_exprs = (
        F.sum(when(col("seen") == col("month_start"), col(name)).otherwise(0)).alias(
            name
        )
        for name in ("order_count", "return_count")
    )
    previous_rate = lag("return_rate_pct").over(
        Window.partitionBy("product_category").orderBy("month_start")
    )
    return (
        observed_rates.withColumn("month_start", explode(lit(period.months)))
        .groupBy("product_category", "month_start")
        .agg(*count_exprs)
        .withColumn("return_rate_pct", _return_rate_pct())
        .withColumn("direction", trend_direction(col("return_rate_pct"), previous_rate))
    )


def _aggregate_rates(events: DataFrame) -> DataFrame:
    grouped_events = events.groupBy(*events.drop("order_id", "return_id").columns)
    counts = grouped_events.agg(
        count("order_id").alias("order_count"), count("return_id").alias("return_count")
    )
    return counts.withColumn("return_rate_pct", _return_rate_pct())


def _return_rate_pct() -> Column:
    return percent("return_count", "order_count")
