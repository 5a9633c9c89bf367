"""Joins structured so that Spark's skew join optimization can split hot keys.

One trade account or best-seller may make up a third of a table. Adaptive query execution (AQE) splits such a key across
tasks, but only if both join inputs come directly from a shuffle, and never on the null-supplying side of an outer join.
These functions keep joins within both constraints. None of them uses a broadcast hint: Spark broadcasts a side only
when its size is under the session's threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col

from aftersale.operators.shapes import union_by_name

_MAX_PARTITIONS = 2**31 - 1


def shuffle_for_skew_join(df: DataFrame) -> DataFrame:
    """Force a separate shuffle of ``df`` before a join so that AQE can split skewed partitions.

    The output of an aggregation or join is already partitioned by its key, so Spark would reuse that partitioning and
    send all of the other side's rows for a hot key to one task. Coalescing to a higher partition count moves no data
    but discards the known output partitioning. This costs one extra shuffle, or nothing if either side is broadcast.
    """
    return df.coalesce(_MAX_PARTITIONS)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was aggregated or deduplicated by the join key."""
    return df.join(shuffle_for_skew_join(lookup), on, how)


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_lookup(left, right.select(key).distinct(), key, "left_semi")


def pad_missing_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Add a null-padded row to ``children`` for each parent that has none. Parent keys must not be null.

    An inner join with the result is equivalent to a left join with the children, but AQE can split it on both sides.
    This matters when one order may have a third of all order lines. It costs one aggregation of both tables' keys.
    """
    keys = union_by_name(
        [
            parents.selectExpr(key, "false AS is_child"),
            children.selectExpr(key, "true AS is_child"),
        ]
    )
    unmatched_parents = (
        keys.groupBy(key)
        .agg(bool_or("is_child").alias("has_child"))
        .filter("NOT has_child")
    )
    return union_by_name([children, unmatched_parents.select(key)])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregated DataFrames on their grouping keys using null-safe equality."""
    renamed = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    conditions = [left[key].eqNullSafe(renamed[f"_other_{key}"]) for key in keys]
    return left.join(shuffle_for_skew_join(renamed), conditions, how).drop(
        *(f"_other_{key}" for key in keys)
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, origin: DataFrame | None = None
) -> DataFrame:
    """Perform a left join that AQE can split even if ``right`` is skewed. Null keys never match, as usual.

    ``origin`` is an optional, cheaper DataFrame that contains all the keys of ``left``.
    """
    padded = pad_missing_children(
        right.filter(col(key).isNotNull()), left if origin is None else origin, key
    )
    return null_safe_join(left, padded, [key])
