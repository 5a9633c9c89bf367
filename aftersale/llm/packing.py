"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of bounded size, each a random sample of the corpus. Within a pool, a document
belongs to the smallest tier that fits it. Tiers are packed longest first: each sequence starts with the longest
remaining document, and its free space is filled by best fit with documents from shorter tiers. If nothing fits, the
shortest document is split and its prefix fills the space, so only a pool's last sequence needs padding. Each tier's
sequences are then grouped into steps with equal token counts and similar attention cost to balance load across devices.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from aftersale.llm.corpus import map_records, select_utf8_texts
from aftersale.llm.tokens import Encode, broadcast_encoder

TIERS = (256, 512, 1024, 2048)

_MAX_POOL_PIECES = 50_000
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, ids binary"
)


class _Piece(NamedTuple):
    doc_id: int | None
    tokens: np.ndarray
    start: int
    length: int


PackedSequence = tuple[int, list[_Piece]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = 16_384,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per document piece.

    Columns: ``ids`` (little-endian 32-bit token ids), ``start`` (position in the document), ``offset`` (position in the
    sequence), ``doc_id``, ``length``, ``doc_tokens``, ``sequence_id``, ``tier`` (context size) and ``step_id``. Sequence
    and step ids are unique but not consecutive, and are deterministic across task retries. Changing the number of
    shuffle partitions produces a different but equally good packing.

    Every row is packed as a separate document, including duplicates and rows with a null doc_id. Null or empty text is
    encoded as just ``end_id``. Text longer than the largest tier is split into full-length pieces plus a remainder.
    Other columns are ignored, and empty input returns no rows.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive context sizes")
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    doc_hash = xxhash64("doc_id", "text")
    shuffled_df = (
        select_utf8_texts(docs)
        .repartition(doc_hash)
        .sortWithinPartitions(doc_hash, "doc_id")
    )
    pack = partial(
        _pack_partition,
        encode=encode,
        tiers=sorted(tiers),
        step_tokens=step_tokens,
        pool_tokens=pool_tokens,
    )
    return map_records(shuffled_df, pack, _PIECES_SCHEMA)


def _pack_partition(
    docs: Iterator[tuple],
    encode: Encode,
    tiers: list[int],
    step_tokens: int,
    pool_tokens: int,
) -> Iterator[tuple]:
    first_id = TaskContext.get().partitionId() << 32
    sequence_ids = count(first_id)
    step_ids = count(first_id)
    for pool in _build_pools(docs, encode, tiers[-1], pool_tokens):
        for step, step_id in zip(
            _group_into_steps(_pack_sequences(pool, tiers), step_tokens), step_ids
        ):
            for (tier, pieces), sequence_id in zip(step, sequence_ids):
                offset = 0
                for doc_id, ids, start, length in pieces:
                    token_bytes = ids[start : start + length].tobytes()
                    yield doc_id, start, length, len(
                        ids
                    ), sequence_id, offset, tier, step_id, token_bytes
                    offset += length


def _build_pools(
    docs: Iterator[tuple], encode: Encode, max_length: int, pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, n_tokens = [], 0
    for doc_id, text in docs:
        ids = encode(text)
        pool += (
            _Piece(doc_id, ids, start, min(max_length, len(ids) - start))
            for start in range(0, len(ids), max_length)
        )
        n_tokens += len(ids)
        if n_tokens >= pool_tokens or len(pool) >= _MAX_POOL_PIECES:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def _pack_sequences(pool: list[_Piece], tiers: list[int]) -> Iterator[PackedSequence]:
    get_length = attrgetter("length")
    pending = sorted(pool, key=get_length)
    while pending:
        tier = next(size for size in tiers if size >= pending[-1].length)
        pieces, free_space = [], tier
        while free_space and pending:
            piece = pending.pop(
                max(0, bisect_right(pending, free_space, key=get_length) - 1)
            )
            if piece.length > free_space:
                insort(
                    pending,
                    piece._replace(
                        start=piece.start + free_space, length=piece.length - free_space
                    ),
                    key=get_length,
                )
                piece = piece._replace(length=free_space)
            pieces.append(piece)
            free_space -= piece.length
        yield tier, pieces


def _group_into_steps(
    sequences: Iterator[PackedSequence], step_tokens: int
) -> Iterator[list[PackedSequence]]:
    """Group sequences into steps by tier and cost. Attention is per piece, so cost is the sum of squared piece lengths."""
    sorted_sequences = sorted(
        sequences,
        key=lambda sequence: (
            sequence[0],
            sum(piece.length**2 for piece in sequence[1]),
        ),
    )
    for tier, group in groupby(sorted_sequences, itemgetter(0)):
        tier_sequences, batch_size = list(group), max(1, step_tokens // tier)
        yield from (
            tier_sequences[start : start + batch_size]
            for start in range(0, len(tier_sequences), batch_size)
        )
