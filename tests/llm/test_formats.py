import base64
import gzip
import hashlib
import io
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from aftersale.llm.packing import pack_documents
from aftersale.llm.token_store import read_shard, read_token_store, write_token_store
from aftersale.llm.tokens import default_tokenizer_path
from aftersale.llm.warc import (
    format_record,
    read_archives,
    read_records,
    write_archives,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
TEXTS = [
    *EDGE_CASE_TEXTS,
    make_random_text(0, 9000),
    *(make_random_text(n, 3 * n).title() + "." for n in range(120)),
]


def encode_texts(texts, tokenizer_path, end_id):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.mark.parametrize(
    "vocabulary, end_id", [("word_bpe_49k", 2), ("byte_bpe_50k", 70_000)]
)
def test_token_store_round_trip_preserves_order(spark, tmp_path, vocabulary, end_id):
    tokenizer_path = default_tokenizer_path().replace("word_bpe_49k", vocabulary)
    store_dir = str(tmp_path / "a store")
    docs = table(
        spark, [*enumerate(TEXTS), (None, "no id"), (len(TEXTS) - 1, TEXTS[-1])][::-1]
    )
    write_token_store(docs, store_dir, tokenizer_path, end_id, shard_tokens=9000)
    expected = encode_texts([*TEXTS, TEXTS[-1]], tokenizer_path, end_id)
    actual = sorted(read_token_store(spark, store_dir).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert sorted(read_token_store(spark, store_dir, [70, 3, -1]).collect()) == [
        actual[3],
        actual[70],
    ]


def test_corrupt_frame_fails_checksum_and_other_frames_stay_readable(spark, tmp_path):
    write_token_store(
        table(spark, [(1, "one"), (2, "two")]),
        str(tmp_path),
        default_tokenizer_path(),
        2,
    )
    (shard,) = tmp_path.glob("*.zst")
    content = bytearray(shard.read_bytes())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(content), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(
        encode_texts(["one", "two"], default_tokenizer_path(), 2), []
    )
    # Simulate corruption by flipping a bit in the first frame's token IDs.
    content[10] ^= 1
    assert [
        doc_id for doc_id, *_ in read_shard(io.BytesIO(content), np.array([2]))
    ] == [2]
    with pytest.raises(ValueError, match="checksum"):
        list(read_shard(io.BytesIO(content)))


def test_packing_preserves_all_tokens_and_fills_length_tiers(spark):
    pieces = pack_documents(
        table(spark, enumerate(TEXTS)), default_tokenizer_path(), 1
    ).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    steps = defaultdict(set)
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == encode_texts(
        TEXTS, default_tokenizer_path(), 1
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.tier]
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
        steps[piece.step_id].add((piece.sequence_id, piece.tier))
    assert all(length <= tier for (_, tier), length in sequence_lengths.items())
    assert sum(length < tier for (_, tier), length in sequence_lengths.items()) <= 1
    assert len({tier for _, tier in sequence_lengths}) > 2
    assert all(
        len({t for _, t in step}) == 1 and sum(t for _, t in step) <= 16_384
        for step in steps.values()
    )


def test_duplicate_and_null_id_rows_are_all_packed(spark):
    pieces = pack_documents(
        table(spark, [(1, "a"), (1, "a"), (None, None)]),
        default_tokenizer_path(),
        1,
        pool_tokens=1,
    )
    assert Counter((row.doc_id, row.length) for row in pieces.collect()) == {
        (1, 2): 2,
        (None, 1): 1,
    }


@pytest.mark.parametrize("least, revisits", [(0, {2: 1, 4: 3}), (1, {4: 3})])
def test_warc_round_trip(spark, tmp_path, least, revisits):
    header_like_html = "é\r\n\r\nWARC/1.1\r\n"
    html_by_id = {
        4: header_like_html,
        1: None,
        2: "",
        3: header_like_html,
        5: make_random_text(1, 60_000),
        None: header_like_html,
    }
    rows = [
        (page_id, "http://a/b\r\nc" if page_id else None, text)
        for page_id, text in html_by_id.items()
    ]
    write_archives(
        table(spark, rows * 2, PAGES_SCHEMA), str(tmp_path), least, archive_bytes=900
    )
    records = read_archives(spark, str(tmp_path)).collect()
    assert Counter(record.page_id for record in records) == dict.fromkeys(html_by_id, 2)
    for page_id, url, record_type, refers_to, size, digest, payload in records:
        content = (html_by_id[page_id] or "").encode()
        assert (size, digest) == (
            len(content),
            base64.b32encode(hashlib.sha1(content).digest()).decode(),
        )
        assert (record_type, payload) == (
            ("revisit", None) if page_id in revisits else ("response", content)
        )
        assert (url, refers_to) == (
            "http://a/b%0D%0Ac" if page_id else None,
            revisits.get(page_id),
        )


def test_corrupt_archives_are_rejected():
    record = format_record(1, "http://a", b"hello", None, "2026-01-01T00:00:00Z")
    assert (
        len(list(read_records(io.BytesIO(gzip.compress(record) * 3), chunk_bytes=7)))
        == 3
    )
    # Deliberately corrupted archives, keyed by the expected error message.
    corrupt_archives = {
        "digest": gzip.compress(record.replace(b"hello", b"jello")),
        "Content-Length": gzip.compress(record.replace(b"hello", b"hello!")),
        "ends inside": gzip.compress(record)[:-9],
    }
    for expected_error, archive in corrupt_archives.items():
        with pytest.raises(ValueError, match=expected_error):
            list(read_records(io.BytesIO(archive)))


def test_empty_tables(spark, tmp_path):
    write_token_store(
        table(spark, []), f"{tmp_path}/tokens", default_tokenizer_path(), 2
    )
    write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/pages")
    assert read_token_store(spark, f"{tmp_path}/tokens").collect() == []
    assert read_archives(spark, f"{tmp_path}/pages").collect() == []
    assert pack_documents(table(spark, []), default_tokenizer_path(), 1).collect() == []
