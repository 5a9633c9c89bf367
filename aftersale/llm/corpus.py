"""Corpus table schemas and readers, and utilities shared by the operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftersale.session import configure, new_staging_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_ROWS = 8192
_BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{folder}/documents.parquet")
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return configure(spark).read.schema(PAGES_SCHEMA).parquet(f"{folder}/pages.parquet")


def coalesce_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, encoding the text as UTF-8 bytes and treating null text as empty."""
    return docs.select(
        col("doc_id").cast("long"), coalesce_empty("text").cast("binary").alias("text")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark has no subexpression elimination inside array functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared staging directory and read it back, so the result survives executor loss."""
    path = new_staging_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes, since intermediate arrays are many times larger than the input text."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferring data in Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    var_width_indices = [
        index
        for index, dtype in enumerate(arrow_schema.types)
        if dtype in (pa.string(), pa.binary())
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [_to_pylist(column) for column in batch.columns]
            for batch in split_batches(batches)
        )
        buffer, buffer_size = [], 0
        for record in func(
            record for columns in column_batches for record in zip(*columns)
        ):
            buffer.append(record)
            for index in var_width_indices:
                buffer_size += len(record[index] or "")
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy where possible to avoid creating an Arrow scalar per value."""
    if pa.types.is_list(column.type):
        values = _to_pylist(column.flatten())
        end_offsets = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        valid_mask = column.is_valid().to_numpy(zero_copy_only=False)
        return [
            values[start:end] if valid else None
            for start, end, valid in zip([0, *end_offsets], end_offsets, valid_mask)
        ]
    if (
        column.null_count
        or pa.types.is_nested(column.type)
        or pa.types.is_temporal(column.type)
    ):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file and return its name and output stream. Names are unique, so task attempts cannot overwrite each other."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    name = uuid.uuid4().hex + suffix
    return name, file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves spaces and percent signs in local paths unescaped, which a URI parser would misread.
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
