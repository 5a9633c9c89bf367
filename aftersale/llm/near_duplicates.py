"""Cluster near-duplicate documents using SimHash and pivot distance tables (Mico, Oncina and Vidal, 1994).

By the triangle inequality, two fingerprints within the radius have similar distances to any third one. Each
fingerprint's distances to a fixed set of pivots are precomputed. A pair is pruned if its distances to any pivot differ
by more than the radius, and the remaining candidates are verified by exact Hamming distance. Fingerprints are
deduplicated first and split into small buckets, so the cost scales with the number of distinct fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby, repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, xxhash64
from xxhash import xxh64_intdigest

from aftersale.llm.corpus import map_records, materialize, select_utf8_texts
from aftersale.llm.hamming import BITS, assign_candidate_buckets
from aftersale.operators.components import connected_components
from aftersale.operators.joins import join_lookup

HASH_SEED = 42
_BATCH_ROWS = 50_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    pivots: int = 16,
    crowd: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum doc_id in its cluster).

    Clusters are connected components of fingerprints that differ by at most ``radius`` bits. ``pivots`` (the number of
    pivots) and ``crowd`` (the bucket skew threshold) affect only performance.

    A text with fewer than ``shingle`` words forms a single shingle. Null or blank text has a fingerprint of zero and is
    clustered like any other. Long texts are not truncated, other columns are ignored and rows with a null doc_id are
    dropped. Duplicate rows each produce an output row; rows with the same doc_id but different text may merge clusters.
    """
    if shingle < 1 or pivots < 1:
        raise ValueError("shingle and pivots must be positive")
    fingerprints_df = map_records(
        select_utf8_texts(docs).filter("doc_id IS NOT NULL"),
        lambda rows: ((doc_id, simhash(text, shingle)) for doc_id, text in rows),
        "doc_id long, fingerprint long",
    )
    fingerprints_df = materialize(fingerprints_df, "simhashes")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-simhashes",
    )
    candidates_df = assign_candidate_buckets(distinct_df, radius, crowd).select(
        "cell", "fingerprint", "node"
    )
    edges_df = map_records(
        candidates_df.repartition("cell").sortWithinPartitions("cell"),
        partial(_link_within_buckets, radius=radius, pivots=pivots),
        "one long, other long",
    )
    components_df = distinct_df.join(connected_components(edges_df), "node", "left")
    return join_lookup(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the minimum doc_id in each cluster, with all columns. If rows share that id, keep only one."""
    canonical_ids_df = (
        cluster_near_duplicates(docs, shingle, radius)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_df = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return (
        canonical_df.withColumn("turn", row_number).filter("turn = 1").select("row.*")
    )


def simhash(text: bytes, shingle: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the ASCII-lowercased shingles."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BATCH_ROWS):
        bits = np.unpackbits(hashes[start : start + _BATCH_ROWS].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _link_within_buckets(
    members: Iterator[tuple], radius: int, pivots: int
) -> Iterator[tuple[int, int]]:
    pivot_values = np.random.default_rng(HASH_SEED).integers(
        1 << BITS, size=pivots, dtype=np.uint64
    )
    buffer = []
    for _, bucket in groupby(members, itemgetter(0)):
        buffer += bucket
        if len(buffer) >= _BATCH_ROWS:
            yield from _find_spanning_edges(
                np.array(buffer, np.int64), pivot_values, radius
            )
            buffer = []
    if buffer:
        yield from _find_spanning_edges(
            np.array(buffer, np.int64), pivot_values, radius
        )


def _find_spanning_edges(
    members: np.ndarray, pivot_values: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Return a spanning forest of each bucket's near-duplicate pairs, with at most one edge per (cell, fingerprint, node) row."""
    distances = np.bitwise_count(members[:, 1:2].view(np.uint64) ^ pivot_values).astype(
        np.int8
    )
    order = np.lexsort((distances[:, 0], members[:, 0]))
    (buckets, fingerprints, nodes), distances = members[order].T, distances[order]
    fingerprints = fingerprints.view(np.uint64)
    left = np.arange(len(nodes))
    roots = np.arange(len(nodes))
    # Each bucket is sorted by distance to the first pivot, so a row's candidates immediately follow it.
    for offset in count(1):
        left = left[left + offset < len(nodes)]
        left = left[
            (buckets[left] == buckets[left + offset])
            & (distances[left + offset, 0] - distances[left, 0] <= radius)
        ]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1) <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= radius
        ]
        roots = _union_components(roots, matches, matches + offset)
    is_non_root = nodes != nodes[roots]
    return zip(nodes[is_non_root].tolist(), nodes[roots[is_non_root]].tolist())


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
