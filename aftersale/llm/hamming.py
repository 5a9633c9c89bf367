"""Assign 64-bit fingerprints to small buckets so that any two within a Hamming radius share at least one bucket."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    lit,
    lower,
    lpad,
    transform,
    xxhash64,
)

from aftersale.llm.corpus import materialize
from aftersale.operators.joins import join_lookup

BITS = 64


def as_hex(col_name: str) -> Column:
    return lower(lpad(F.hex(col_name), BITS // 4, "0"))


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def assign_candidate_buckets(
    distinct_df: DataFrame, radius: int, skew_threshold: int
) -> DataFrame:
    """Explode a table of distinct ``fingerprint`` values into one row per candidate bucket (the ``cell`` column).

    Buckets are the entries of permuted block tables (Manku, Jain and Das Sarma, WWW 2007): neighbours match on at
    least two of ``radius + 2`` bit blocks. Clusters of near-duplicates skew a few buckets, so members of a bucket
    larger than ``skew_threshold`` are instead assigned to one bucket per value within half the radius. Neighbours then
    share the bucket of a midpoint value. This gives 65 buckets of at most 65 members at radius 2, and 2,081 buckets
    at radius 3 or 4. There are no false negatives.
    """
    if not 0 <= radius <= 4:
        raise ValueError("The Hamming radius must be between 0 and 4")
    fingerprint = col("fingerprint")
    blocks = [range(offset, BITS, radius + 2) for offset in range(radius + 2)]
    table_masks = _build_bit_masks(
        [(*left, *right) for left, right in combinations(blocks, 2)]
    )
    bucket_keys = transform(
        table_masks, lambda mask: xxhash64(mask, fingerprint.bitwiseAND(mask))
    )
    entries_df = distinct_df.withColumn("cell", explode(bucket_keys))
    candidates_df = materialize(
        join_lookup(
            entries_df, entries_df.groupBy("cell").count().filter("count > 1"), "cell"
        ),
        "block-tables",
    )

    flip_masks = _build_bit_masks(
        [
            bits
            for n_bits in range((radius + 1) // 2 + 1)
            for bits in combinations(range(BITS), n_bits)
        ]
    )
    skewed_df = (
        candidates_df.filter(col("count") > skew_threshold)
        .select(distinct_df.columns)
        .distinct()
    )
    rebucketed_df = skewed_df.withColumn(
        "cell",
        explode(transform(flip_masks, lambda mask: fingerprint.bitwiseXOR(mask))),
    )
    return (
        candidates_df.filter(col("count") <= skew_threshold)
        .drop("count")
        .unionByName(rebucketed_df)
    )


def _build_bit_masks(bit_sets: list[tuple[int, ...]]) -> Column:
    unsigned_masks = (sum(1 << bit for bit in bits) for bits in bit_sets)
    return lit([mask - (mask >> (BITS - 1) << BITS) for mask in unsigned_masks]).cast(
        "array<long>"
    )
