"""Rank rows within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from aftersale.operators.joins import join_lookup
from aftersale.session import checkpoint


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent in full to one task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def dense_rank_descending(
    df: DataFrame, group_col: str, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add ``dense_rank() OVER (PARTITION BY group_col ORDER BY order_by DESC)`` without sorting a group in one task.

    The distinct sort keys are range-partitioned evenly, so a large group spans several partitions. A key's rank is its
    row number within its partition plus the group's key count in earlier ones. Group and sort keys must not be null.
    """
    keys = [group_col, *order_by]
    descending = [desc(name) for name in order_by]
    # Range boundaries are sampled. Checkpoint so that both uses below, and any retry, see the same boundaries.
    partitioned = checkpoint(
        df.select(keys)
        .distinct()
        .repartitionByRange(group_col, *descending)
        .withColumn("_slice", spark_partition_id())
    )
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .count()
        .withColumn("_offset", running_count - col("count"))
    )
    local_rank = row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*descending)
    )
    ranks = partitioned.join(offsets, [group_col, "_slice"]).select(
        *keys, (col("_offset") + local_rank).cast("int").alias(rank_col)
    )
    return join_lookup(df, ranks, keys)
