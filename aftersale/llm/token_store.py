"""Store token ids in seekable Zstandard files that support random access by document.

A shard holds one independent frame per document, then a skippable frame with the directory (doc_id and token count),
then the seek table of the Zstandard seekable format: each frame's compressed and decompressed sizes and the low 32
bits of its XXH64. A frame's ids are stored as little-endian uint16 if they all fit, and as uint32 otherwise.

The Parquet table ``manifest`` lists the shards and is committed last. Orphan files from failed task attempts are not
listed and are never read.
"""

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from aftersale.llm.corpus import create_file, map_records, open_file, select_utf8_texts
from aftersale.llm.tokens import Encode, broadcast_encoder
from aftersale.sources.files import qualify_path, exists

# Constants of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"

_DIRECTORY_ENTRY_FORMAT = "<qq"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each text, append ``end_id``, and write shards in ascending doc_id order to a new ``folder``.

    Null or empty text is stored as just ``end_id``, and long texts are never split. Rows that share a doc_id are all
    stored, ordered by text. Rows with a null doc_id cannot be looked up and are dropped. Other columns are ignored.
    Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    encode = broadcast_encoder(spark, tokenizer_path, end_id)
    texts_df = select_utf8_texts(docs).filter("doc_id IS NOT NULL")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write = partial(
        _write_shards,
        folder=qualify_path(spark, folder),
        encode=encode,
        shard_tokens=shard_tokens,
    )
    map_records(sorted_df, write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and little-endian uint32 ``ids``.

    If ``doc_ids`` is given, only those documents' frames are fetched and decompressed; unknown ids are skipped. A
    corrupt frame or table fails the job.
    """
    wanted = None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # The unpartitioned window processes only one row per shard.
    shard_offset = F.sum("n_tokens").over(
        Window.orderBy("first_doc_id", "last_doc_id", "file")
    ) - col("n_tokens")
    shards_df = manifest_df.select(
        "file", "first_doc_id", "last_doc_id", shard_offset.alias("start")
    )
    return map_records(
        shards_df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))),
        partial(_read_shards, folder=qualify_path(spark, folder), wanted=wanted),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _write_shards(
    docs: Iterator[tuple], folder: str, encode: Encode, shard_tokens: int
) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor(level=1)
    for first_doc in docs:
        filename, stream = create_file(folder, ".tokens.zst")
        seek_table = bytearray()
        directory = bytearray()
        n_docs = 0
        n_tokens = 0
        with stream:
            for doc_id, text in chain([first_doc], docs):
                ids = encode(text)
                content = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()
                frame = compressor.compress(content)
                stream.write(frame)
                seek_table += struct.pack(
                    _ENTRY, len(frame), len(content), _checksum(content)
                )
                directory += struct.pack(_DIRECTORY_ENTRY_FORMAT, doc_id, len(ids))
                n_docs, n_tokens = n_docs + 1, n_tokens + len(ids)
                if n_tokens >= shard_tokens:
                    break
            frame = _build_skippable_frame(
                SKIPPABLE_MAGIC, directory + struct.pack("<I", _checksum(directory))
            )
            seek_table += struct.pack(_ENTRY, len(frame), 0, _checksum(b""))
            footer = struct.pack(_FOOTER, n_docs + 1, CHECKSUM_FLAG, SEEKABLE_MAGIC)
            stream.write(
                frame + _build_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer)
            )
        yield filename, first_doc[0], doc_id, n_docs, n_tokens


def _read_shards(
    shards: Iterator[tuple], folder: str, wanted: np.ndarray | None
) -> Iterator[tuple]:
    for filename, first_doc_id, last_doc_id, shard_offset in shards:
        if wanted is None or ((wanted >= first_doc_id) & (wanted <= last_doc_id)).any():
            with open_file(folder, filename) as stream:
                for doc_id, start, ids in read_shard(stream, wanted):
                    yield doc_id, shard_offset + start, len(ids), ids.astype(
                        "<u4"
                    ).tobytes()


def read_shard(
    stream: BinaryIO, wanted: np.ndarray | None = None
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each document's doc_id, token offset within the shard and checksum-verified token ids.

    If ``wanted`` is given, only those doc_ids are read.
    """

    def read_at(offset: int, size: int) -> bytes:
        if offset < 0:
            raise ValueError("The token shard is cut short")
        stream.seek(offset)
        return stream.read(size)

    footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER)
    n_frames, flags, magic = struct.unpack(
        _FOOTER, read_at(footer_offset, struct.calcsize(_FOOTER))
    )
    if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC):
        raise ValueError("The token shard does not end in a seek table")
    table_size = n_frames * struct.calcsize(_ENTRY)
    seek_table = (
        np.frombuffer(read_at(footer_offset - table_size, table_size), "<u4")
        .reshape(-1, 3)
        .astype(np.int64)
    )
    sizes, _, checksums = seek_table.T
    offsets = sizes.cumsum() - sizes
    directory = read_at(int(offsets[-1]), int(sizes[-1]))[struct.calcsize(_HEADER) :]
    if struct.pack("<I", _checksum(directory[:-4])) != directory[-4:]:
        raise ValueError("The token shard's directory fails its checksum")
    doc_ids, lengths = np.frombuffer(directory[:-4], "<i8").reshape(-1, 2).T
    starts = lengths.cumsum() - lengths
    decompressor = zstandard.ZstdDecompressor()
    for i in (
        range(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted))
    ):
        content = decompressor.decompress(read_at(int(offsets[i]), int(sizes[i])))
        if _checksum(content) != checksums[i]:
            raise ValueError(f"The frame of document {doc_ids[i]} fails its checksum")
        yield int(doc_ids[i]), int(starts[i]), np.frombuffer(
            content, f"<u{len(content) // lengths[i]}"
        )
