"""Deduplicate to the latest or earliest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest.

    The remaining columns break ties from left to right, so the result does not depend on row order, and the operator
    can be applied incrementally to its own output plus new rows. Null keys form one group. It uses an aggregation
    rather than a window, so each task shuffles only one row per key, however many versions it reads.
    """
    return _deduplicate_by_key(df, key, order_by, F.max)


def get_latest_per_load(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`get_latest_per_key`, but return one row per key and ``ingested_at``."""
    return get_latest_per_key(
        df.withColumn("_load", struct(key, "ingested_at")), "_load", order_by
    ).drop("_load")


def get_earliest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`get_latest_per_key`, but return the earliest row."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name != key and name not in order_by]
    # Aggregate the sort columns separately too, so queries that need only those prune the rest from scan and shuffle.
    deduplicated = df.groupBy(key).agg(
        agg_func(struct(*order_by)).alias("lead"),
        agg_func(struct(*order_by, *tie_breakers)).alias("winner"),
    )
    column_exprs = {key: key} | {name: f"lead.{name}" for name in order_by}
    return deduplicated.selectExpr(
        *(column_exprs.get(name, f"winner.{name}") for name in df.columns)
    )
