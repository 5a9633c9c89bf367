"""Deduplicate substrings using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, SPIRE 2010).

The reference is all earlier text in the corpus, which is too large for one task, so it is indexed as many small
reference blocks. Each window of words has an anchor, the minimum hash of its shorter n-grams, so identical windows
have identical anchors. Adjacent windows with the same anchor form a passage, and passages with the same anchor form a
block. A passage is factorised only against its own block, because no other can contain a long enough match. Hashes
are used only to partition passages: matches are always determined by comparing the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    rank,
    sqrt,
    when,
    xxhash64,
)

from aftersale.llm.corpus import map_records, split_batches, select_utf8_texts
from aftersale.operators.joins import join_lookup

Words = tuple[bytes, ...]
# Maps each window in a block to the passage and offset of its first occurrence.
BlockIndex = dict[Words, tuple[Words, int]]

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
# A minimum hash has predictable high bits and poorly mixed low bits. The middle six bytes suffice for partitioning.
_ANCHOR_BITS = 0x00FFFFFFFFFFFF00
_MAX_CACHE_BYTES = 32 << 20


def remove_repeats(
    docs: DataFrame, window: int = 20, block_passages: int = 128
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by doc_id and then start position.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans`` (end exclusive) and the remaining words
    as ``text``, joined by single spaces. ``block_passages`` affects only partitioning, never the result.

    Null text is treated as empty, long texts are not truncated and other columns are ignored. Rows with a null doc_id
    cannot be ordered and are dropped. Rows sharing a doc_id do not precede each other and have the same spans removed.
    """
    if window < 1 or block_passages < 1:
        raise ValueError("window and block_passages must be positive")
    texts_df = select_utf8_texts(docs).filter("doc_id IS NOT NULL")
    anchors_df = texts_df.mapInArrow(
        partial(_compute_anchors, window=window),
        "anchor long, doc_id long, extent long",
    )
    # Both joins below reuse a single shuffle of the compressed texts.
    compressed_df = map_records(texts_df, _compress, "doc_id long, text binary").filter(
        "doc_id IS NOT NULL"
    )
    passages_df = map_records(
        compressed_df.join(
            _find_candidate_passages(anchors_df, block_passages), "doc_id"
        ),
        partial(_extract_passages, window=window),
        "block long, split boolean, doc_id long, start int, end int, words binary",
    )
    factors_df = map_records(
        passages_df.repartition("block").sortWithinPartitions(passages_df.columns),
        partial(_factorise_blocks, window=window),
        "doc_id long, start int, end int, literal binary",
    )
    spans_df = (
        _find_duplicate_spans(factors_df)
        .groupBy("doc_id")
        .agg(collect_list(array("start", "end")).alias("spans"))
    )
    return map_records(
        compressed_df.join(spans_df, "doc_id", "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, text string",
    )


def _compress(docs: Iterator[tuple]) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return ((doc_id, compress(text)) for doc_id, text in docs)


def _decompress_words(docs: Iterator[tuple]) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (
        (doc_id, decompress(text).split(), joined_value)
        for doc_id, text, joined_value in docs
    )


def _compute_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's anchor and ``extent``, which packs its start and length (< 2 * window) into one integer."""
    ngram_size = max(1, window * 2 // 5)
    for batch in split_batches(batches):
        word_hashes, doc_ends = _hash_words(batch["text"].to_pylist())
        word_counts = np.diff(doc_ends, prepend=0)
        if word_counts.max() < window:
            continue
        ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
        for shift in range(ngram_size):
            ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
            ngram_hashes *= np.uint64(_ODD_MULTIPLIER)
        doc_indices = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), word_counts
        )
        starts = np.flatnonzero(
            doc_indices[: len(doc_indices) - window + 1] == doc_indices[window - 1 :]
        )
        anchor_positions = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
            starts
        ]
        boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        first_starts = starts[boundaries]
        last_starts = starts[np.append(boundaries[1:], len(starts)) - 1]
        doc_starts = (doc_ends - word_counts)[doc_indices[first_starts]]
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[boundaries]].view(np.int64)
                & _ANCHOR_BITS,
                "doc_id": batch["doc_id"].take(doc_indices[first_starts]),
                "extent": (first_starts - doc_starts) * 2 * window
                + last_starts
                + window
                - first_starts,
            }
        )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word's length and leading bytes, and the cumulative word count at the end of each text."""
    joined = b" ".join([b"", *texts, b" " * 8])
    content = np.frombuffer(joined, np.uint8)
    is_whitespace = (content == 32) | ((content >= 9) & (content <= 13))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = (ends - starts).view(np.uint64)
    hashes = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[starts]
    hashes &= np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).take(
        lengths.view(np.int64), mode="clip"
    )
    hashes += lengths
    return hashes, np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.view(np.int64) & 0xFFFFFFFF


def _find_candidate_passages(anchors_df: DataFrame, block_passages: int) -> DataFrame:
    """Collect each document's passages with a repeated anchor and assign their blocks. All other text is unique.

    An anchor with n passages is salted across at most sqrt(n) blocks. This bounds both the block size and the number
    of blocks whose literals must be compared afterwards.
    """
    n_passages = col("count")
    n_blocks = ceil(n_passages / greatest(lit(block_passages), sqrt(n_passages))).alias(
        "blocks"
    )
    repeated_df = (
        anchors_df.groupBy("anchor")
        .count()
        .filter(n_passages > 1)
        .select("anchor", n_blocks)
    )
    block_id = xxhash64("anchor", pmod(xxhash64("doc_id", "extent"), col("blocks")))
    candidate = array(block_id, (col("blocks") > 1).cast("long"), "extent")
    return (
        join_lookup(anchors_df, repeated_df, "anchor")
        .groupBy("doc_id")
        .agg(collect_list(candidate).alias("places"))
    )


def _extract_passages(docs: Iterator[tuple], window: int) -> Iterator[tuple]:
    """Yield each candidate passage with its block id.

    A passage this task has seen at an earlier position is already a complete factor. These factors are merged and
    emitted without their words, so heavily duplicated text is shuffled once per task.
    """
    first_positions, cache_bytes = {}, 0
    for doc_id, words, candidates in _decompress_words(docs):
        duplicate_spans = []
        for block_id, is_split, extent in sorted(candidates, key=itemgetter(2)):
            start, length = divmod(extent, 2 * window)
            passage = b" ".join(words[start : start + length])
            position = (doc_id, start)
            if first_positions.get(passage, position) < position:
                duplicate_spans.append((start, start + length))
                continue
            if (cache_bytes := cache_bytes + len(passage)) > _MAX_CACHE_BYTES:
                first_positions, cache_bytes = {}, len(passage)
            first_positions[passage] = position
            yield block_id, bool(is_split), doc_id, start, start + length, passage
        for start, end in _merge_spans(duplicate_spans):
            yield doc_id, False, doc_id, start, end, None


def _factorise_blocks(passages: Iterator[tuple], window: int) -> Iterator[tuple]:
    """Factorise each passage against earlier passages in its block. Split blocks also emit their literal windows."""
    for (_, is_split), block_rows in groupby(passages, itemgetter(0, 1)):
        index: BlockIndex = {}
        seen_passages = set()
        for (doc_id, start), rows in groupby(block_rows, itemgetter(2, 3)):
            *_, passage_end, passage = next(rows)
            if passage is None or passage in seen_passages:
                yield doc_id, start, passage_end, None
                continue
            seen_passages.add(passage)
            words = tuple(passage.split())
            for begin, end, is_match in _factorise(words, index, window):
                if is_match or is_split:
                    yield doc_id, start + begin, start + end, (
                        None if is_match else b" ".join(words[begin:end])
                    )


def _factorise(
    words: Words, index: BlockIndex, window: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield greedy factors of at least ``window`` words and the literal windows between them, indexing the literals."""
    pos = 0
    while pos + window <= len(words):
        end = pos + window
        if match := index.get(words[pos:end]):
            source, offset = match
            limit = min(len(words), len(source) - offset + pos)
            while end < limit and words[end] == source[end - pos + offset]:
                end += 1
        else:
            index[words[pos:end]] = words, pos
        yield pos, end, match is not None
        # A window across the factor's boundary may match another source, so parsing resumes at the first such window.
        pos = end - window + 1


def _find_duplicate_spans(factors_df: DataFrame) -> DataFrame:
    """Return all matched factors, plus literals that occur earlier in another block with the same anchor."""
    is_match = col("literal").isNull()
    window_spec = Window.partitionBy("literal", when(is_match, col("doc_id"))).orderBy(
        "doc_id", "start"
    )
    return factors_df.withColumn("turn", rank().over(window_spec)).filter(
        is_match | (col("turn") > 1)
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, words, spans in _decompress_words(docs):
        removed_spans = _merge_spans(
            (start, min(end, len(words)))
            for start, end in spans or ()
            if start < len(words)
        )
        remaining_words, cursor = [], 0
        for start, end in removed_spans:
            remaining_words += words[cursor:start]
            cursor = end
        remaining_words += words[cursor:]
        yield doc_id, len(words), len(words) - len(
            remaining_words
        ), removed_spans, b" ".join(remaining_words)
