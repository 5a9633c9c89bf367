"""SimHash fingerprints of weighted terms (Charikar, STOC 2002) and their neighbours, in built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from aftersale.llm.corpus import WORD_PATTERN, coalesce_empty
from aftersale.llm.hamming import BITS, hamming_distance, assign_candidate_buckets

_HALF_BITS = BITS // 2


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), max_weight: int = 12
) -> DataFrame:
    """The 64-bit ``fingerprint`` of the ``text`` under each value of ``keys``.

    Each distinct lower-cased word votes for the set bits of its hash and against the others. Its weight is its length
    in bytes, up to ``max_weight``: long words are the rare ones, and a weight that needs no corpus statistics keeps
    fingerprints comparable between runs. A tied bit is 0, so a null or wordless text has fingerprint zero.

    Long texts are read whole and other columns are ignored. Rows with equal keys, null included, vote together and
    give one row; repeating a row does not change its fingerprint.
    """
    words = array_distinct(
        regexp_extract_all(lower(coalesce_empty("text")), lit(WORD_PATTERN), 0)
    )
    slots = {name: f"key{place}" for place, name in enumerate(keys)}
    terms = docs.select(
        *(col(name).alias(slots[name]) for name in keys),
        explode_outer(words).alias("term"),
    )
    weight = least(coalesce(octet_length("term"), lit(0)), lit(max_weight))
    ballots = terms.select(
        *slots.values(), xxhash64("term").alias("hash"), weight.alias("weight")
    )
    # One sum tallies two bits, in its two halves. A text's weights add up to less than its 2^31 bytes.
    tallies = [
        expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {1 << _HALF_BITS | 1}L) * weight)"
        )
        for bit in range(_HALF_BITS)
    ]
    votes = ballots.groupBy(*slots.values()).agg(
        array(*tallies).alias("ayes"), F.sum("weight").alias("total")
    )
    ayes = f"(shiftrightunsigned(ayes[bit % {_HALF_BITS}], bit - bit % {_HALF_BITS}) & {(1 << _HALF_BITS) - 1}L)"
    carried = f"if(2 * {ayes} > total, shiftleft(1L, bit), 0L)"
    fingerprint = expr(
        f"aggregate(sequence(0, {BITS - 1}), 0L, (bits, bit) -> bits | {carried})"
    )
    return votes.select(
        *(col(slots[name]).alias(name) for name in keys),
        fingerprint.alias("fingerprint"),
    )


def hamming_similarity(one: str, other: str) -> Column:
    """The share of bits on which two fingerprint columns agree: 1 for equal texts, about half for unrelated ones."""
    return 1 - hamming_distance(col(one), col(other)) / BITS


def find_neighbours(
    fingerprints: DataFrame, radius: int = 2, crowd: int = 64
) -> DataFrame:
    """Each distinct ``fingerprint`` that has others within ``radius`` bits, with all of them as sorted ``neighbours``.

    Candidates come from permuted block tables. The lists are bounded by the size of a Hamming ball, 2,080 at radius 2,
    however many documents are copies. Nulls are ignored, and ``crowd`` affects only the cost.
    """
    own = col("fingerprint")
    cells = assign_candidate_buckets(
        fingerprints.select(own).dropna().distinct(), radius, crowd
    )
    gathered = (
        cells.groupBy("cell")
        .agg(collect_list(own).alias("members"))
        .filter("size(members) > 1")
    )
    near = F.filter(
        "members", lambda other: hamming_distance(own, other).between(1, radius)
    )
    return (
        gathered.select(explode("members").alias("fingerprint"), "members")
        .select(own, near.alias("near"))
        .filter("size(near) > 0")
        .groupBy(own)
        .agg(
            sort_array(array_distinct(flatten(collect_list("near")))).alias(
                "neighbours"
            )
        )
    )
