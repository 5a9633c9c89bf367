"""Write and read WARC 1.1 archives (ISO 28500) with one gzip member per record.

Payloads are deduplicated: the first page gets a response record and later pages get revisit records. The Parquet table
``manifest`` lists the archives and is committed last, so files left by failed task attempts are never read.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2, unhex

from aftersale.llm.corpus import create_file, map_records, open_file, coalesce_empty
from aftersale.operators.joins import join_lookup
from aftersale.sources.files import qualify_path, exists

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = zlib.MAX_WBITS + 16
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "urn:page:unknown"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page_id gets the response and the
    others get revisits. Null html becomes an empty payload, and long payloads are not truncated. A null url reads back
    as null; whitespace and non-ASCII characters in a url are percent-encoded. Duplicate rows each get a record, and a
    row with a null page_id is always a response. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds archives")
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    # Find duplicates by digest only. Payloads are shuffled only by page, so a frequent payload does not cause skew.
    eligible = df.filter(
        (F.length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    originals = eligible.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    revisits = join_lookup(
        eligible.select("page_id", "content"), originals.filter("copies > 1"), "content"
    )
    revisits = (
        revisits.filter("page_id > refers_to")
        .groupBy("page_id", "content")
        .agg(F.min("refers_to").alias("first"))
    )
    records = df.join(revisits, ["page_id", "content"], "left").select(
        "page_id", "url", "payload", "first"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=qualify_path(spark, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    map_records(records, write_partition, "file string").write.parquet(
        f"{folder}/manifest"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`write_archives`. See :func:`read_archive_files` for the output schema."""
    manifest = spark.read.schema("file string").parquet(f"{folder}/manifest")
    return read_archive_files(
        manifest.select(
            concat(lit(f"{qualify_path(spark, folder)}/"), "file").alias("path")
        )
    )


def read_archive_files(files: DataFrame) -> DataFrame:
    """Read the archives listed in the ``path`` column, one row per record. Each file is streamed by a single task.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (base32) and
    ``payload``. A revisit has the size and digest of the full payload, but a null payload. Records from other writers
    have no page ids. A corrupt record fails the job.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            with open_file(*path.rsplit("/", 1)) as stream:
                yield from read_records(stream)

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_records(
        files.select("path").repartition(num_partitions),
        read_partition,
        _RECORDS_SCHEMA,
    )


def read_records(stream: BinaryIO, chunk_bytes: int = 1 << 14) -> Iterator[tuple]:
    """Decompress an archive in chunks and yield its verified records, holding one record in memory at a time."""
    pending = b""
    while pending := pending or stream.read(chunk_bytes):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        member = io.BytesIO()
        member.write(decompressor.decompress(pending))
        while not decompressor.eof:
            if not (chunk := stream.read(chunk_bytes)):
                raise ValueError("The archive ends inside a record")
            member.write(decompressor.decompress(chunk))
        pending = decompressor.unused_data
        yield _parse_record(member.getvalue())


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize one uncompressed record: a response, or a revisit that contains only the HTTP headers."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    digest = _digest(payload)
    if refers_to is None:
        block += payload
        fields = {"WARC-Type": "response"}
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
        }
    fields |= {
        "WARC-Record-ID": (
            f"<urn:sha1:{digest}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _PLACEHOLDER_URL if url is None else quote(url, safe=punctuation)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_files(
    pages: Iterator[tuple], folder: str, date: str, archive_bytes: int
) -> Iterator[tuple]:
    for first_page in pages:
        file_name, stream = create_file(folder, ".warc.gz")
        with stream:
            for page in chain([first_page], pages):
                stream.write(
                    zlib.compress(
                        format_record(*page, date), level=3, wbits=_GZIP_WBITS
                    )
                )
                if stream.tell() >= archive_bytes:
                    break
        yield (file_name,)


def _parse_record(member: bytes) -> tuple:
    if not member.startswith(b"WARC/1."):
        raise ValueError("A gzip member does not hold a WARC record")
    fields, body = _split_headers(member)
    length = int(fields.get("content-length", -1))
    if length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not have its Content-Length"
        )
    block = body[:length]
    record_type = fields.get("warc-type")
    _verify_digest(fields, "warc-block-digest", block)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    if record_type == "revisit":
        size = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(payload)
        digest = _verify_digest(fields, "warc-payload-digest", payload)
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    page_id = _parse_page_id(fields.get("warc-record-id"))
    refers_to = _parse_page_id(fields.get("warc-refers-to"))
    return (
        page_id,
        None if url == _PLACEHOLDER_URL else url,
        record_type,
        refers_to,
        size,
        digest,
        payload,
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _digest(content: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> str:
    """Return the content's digest, validating it against the given header field (base32 or hex) if present."""
    algorithm, _, expected = fields.get(field_name, "sha1:").partition(":")
    digest = _digest(content, algorithm.lower())
    if (
        expected
        and expected.upper() != digest
        and expected.lower() != base64.b32decode(digest).hex()
    ):
        raise ValueError(
            f"Record {fields.get('warc-record-id')} fails its {field_name}"
        )
    return digest


def _parse_page_id(record_id: str | None) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(match[1]) if match else None
