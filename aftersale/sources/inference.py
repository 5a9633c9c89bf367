"""Read feeds that have no declared schema by inferring their columns and types from all records.

Spark's built-in inference applies one CSV file's header to all files, and cannot load JSON fields whose names differ
only in case. Here a record is three parallel arrays, ``names``, ``values`` and ``quoted``, and types are inferred in a
single aggregation over them. A source may use data values as field names, so only a feed's most populated fields become
top-level columns. The rest are stored together in ``OTHER_FIELDS_COLUMN``.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    asc,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from aftersale.functions.convert import TYPE_PATTERNS, is_full_match, safe_cast
from aftersale.operators.joins import join_lookup
from aftersale.operators.ranking import top_n_per_group
from aftersale.operators.shapes import empty_dataframe, union_by_name
from aftersale.session import checkpoint
from aftersale.sources import json_text
from aftersale.sources.feeds import INGESTION_METADATA_COLUMNS, Feed
from aftersale.sources.landing import lineage_columns
from aftersale.sources.records import (
    Reader,
    split_csv_line,
    csv_value,
    read_csv_lines,
    read_lines,
)

OTHER_FIELDS_COLUMN = "_other_fields"


class ObservedType(IntFlag):
    """Bit flags for the value types observed in a column."""

    INTEGER = 1
    HUGE_INTEGER = 2
    FRACTION = 4
    BOOLEAN = 8
    TEXT = 16


# Each rule is (allowed types, logical type, storage type). The first rule that covers all observed types applies.
_TYPE_INFERENCE_RULES = (
    (ObservedType.INTEGER, "integer", "bigint"),
    (ObservedType.INTEGER | ObservedType.HUGE_INTEGER, "integer", "string"),
    (
        ObservedType.INTEGER | ObservedType.HUGE_INTEGER | ObservedType.FRACTION,
        "number",
        "double",
    ),
    (ObservedType.BOOLEAN, "boolean", "boolean"),
)


@dataclass(frozen=True)
class InferredColumn:
    """A field's source name and logical type (``kind``), and the column name and Spark type used to store it."""

    name: str
    kind: str
    stored_name: str
    stored_type: str


class UntypedFeed:
    """Schemaless reader for a feed's files."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.path = path
        self.feed = feed
        if feed.file_format == "csv":
            self._headers = _extract_csv_headers(read_lines(spark.read, path))

    def records(self, reader: Reader) -> DataFrame:
        return (
            self._csv_records(reader)
            if self.feed.file_format == "csv"
            else self._json_records(reader)
        )

    def evidence(self, spark: SparkSession) -> DataFrame:
        """Return the inference input: all records, plus a row without values per CSV header to cover header-only files."""
        if self.feed.file_format != "csv":
            return self.records(spark.read)
        headers_df = self._headers.selectExpr(
            "names", "array() AS values", "array() AS quoted"
        )
        return union_by_name([self.records(spark.read), headers_df])

    def _csv_records(self, reader: Reader) -> DataFrame:
        values = transform(split_csv_line("value"), csv_value)
        records_df = read_csv_lines(reader, self.path).select(
            _normalized_file_path(), values.alias("values"), *lineage_columns()
        )
        missing_header_error = raise_error(
            concat(
                lit("Run again: a file arrived after the headers were read: "), "file"
            )
        )
        return join_lookup(records_df, self._headers, "file", "left").select(
            coalesce("names", missing_header_error).alias("names"),
            "values",
            array().cast("array<string>").alias("quoted"),
            "source_file",
            "file_mod_time",
        )

    def _json_records(self, reader: Reader) -> DataFrame:
        line = col("value")
        parsed_df = read_lines(reader, self.path).select(
            json_text.parse(line).alias("all"),
            json_text.parse_unquoted_as_null(line).alias("quoted"),
            *lineage_columns()
        )
        # Exploding a null or single-element array drops malformed lines. A filter would parse every line again.
        valid_record_array = when(
            json_text.extract_fields("all").isNotNull(), F.slice("all", 1, 1)
        )
        return parsed_df.withColumn("members", explode(valid_record_array)).select(
            map_keys("members").alias("names"),
            map_values("members").alias("values"),
            map_values(json_text.extract_fields("quoted")).alias("quoted"),
            "source_file",
            "file_mod_time",
        )


def profile_fields(spark: SparkSession, feeds: Mapping[str, UntypedFeed]) -> DataFrame:
    """Profile all feeds in one pass, returning ``feed``, ``name``, ``kind``, ``stored_type`` and ``filled_rows`` per field."""
    empty_df = empty_dataframe(
        spark,
        "feed string, names array<string>, values array<string>, quoted array<string>",
    )
    records_df = union_by_name(
        [
            empty_df,
            *(
                feed.evidence(spark).withColumn("feed", lit(name))
                for name, feed in feeds.items()
            ),
        ]
    )
    fields_df = records_df.select(
        "feed",
        inline(arrays_zip("names", "values", "quoted")).alias(
            "name", "value", "quoted"
        ),
    )
    observed_types = col("seen")
    rule_matches = (
        when(
            (observed_types > 0)
            & (observed_types.bitwiseAND(allowed_types.value) == observed_types),
            lit(type_names),
        )
        for allowed_types, *type_names in _TYPE_INFERENCE_RULES
    )
    inferred_type = coalesce(*rule_matches, lit(["text", "string"]))
    return checkpoint(
        fields_df.filter("name IS NOT NULL")
        .groupBy("feed", "name")
        .agg(
            bit_or(_infer_value_type()).alias("seen"),
            count("value").alias("filled_rows"),
        )
        .select(
            "feed",
            "name",
            inferred_type[0].alias("kind"),
            inferred_type[1].alias("stored_type"),
            "filled_rows",
        )
    )


def choose_columns(
    profile_df: DataFrame, feed_names: Iterable[str], max_columns: int
) -> dict[str, list[InferredColumn]]:
    """Return up to ``max_columns`` of each feed's most populated fields, sorted by name."""
    columns_by_feed: dict[str, list[InferredColumn]] = {feed: [] for feed in feed_names}
    top_fields_df = top_n_per_group(
        profile_df, "feed", [desc("filled_rows"), asc("name")], max_columns, "rank"
    )
    for feed, name, kind, type_name in sorted(
        top_fields_df.select("feed", "name", "kind", "stored_type").collect()
    ):
        columns_by_feed[feed].append(
            InferredColumn(
                name,
                kind,
                _make_unique_column_name(name, columns_by_feed[feed]),
                type_name,
            )
        )
    return columns_by_feed


def apply_inferred_schema(
    records_df: DataFrame, columns: Sequence[InferredColumn]
) -> DataFrame:
    """Project records to the inferred typed columns, the remaining fields as name/value strings, and lineage columns."""

    def extract_typed_column(column: InferredColumn) -> Column:
        raw_value = get(
            "values", (array_position("names", column.name) - 1).cast("int")
        )
        return safe_cast(raw_value, column.stored_type).alias(column.stored_name)

    fields = zip_with(
        "names",
        "values",
        lambda name, value: struct(name.alias("name"), value.alias("value")),
    )
    inferred_names = [column.name for column in columns]
    other_fields = F.filter(
        fields,
        lambda field: field["name"].isNotNull() & ~field["name"].isin(inferred_names),
    )
    return records_df.select(
        *map(extract_typed_column, columns),
        other_fields.alias(OTHER_FIELDS_COLUMN),
        "source_file",
        "file_mod_time"
    )


def _infer_value_type() -> Column:
    value = col("value")
    integer_type = when(
        value.try_cast("bigint").isNull(), ObservedType.HUGE_INTEGER.value
    ).otherwise(ObservedType.INTEGER.value)
    numeric_type = when(
        is_full_match(value, TYPE_PATTERNS["bigint"]), integer_type
    ).otherwise(ObservedType.FRACTION.value)
    return (
        when(value.isNull(), 0)
        .when(col("quoted").isNotNull(), ObservedType.TEXT.value)
        .when(is_full_match(value, TYPE_PATTERNS["double"]), numeric_type)
        .when(
            is_full_match(value, TYPE_PATTERNS["boolean"]), ObservedType.BOOLEAN.value
        )
        .otherwise(ObservedType.TEXT.value)
    )


def _make_unique_column_name(
    name: str, existing_columns: Sequence[InferredColumn]
) -> str:
    """Sanitize ``name`` and avoid case-insensitive collisions with existing and reserved column names."""
    used_names = {
        *INGESTION_METADATA_COLUMNS,
        OTHER_FIELDS_COLUMN,
        *(column.stored_name.lower() for column in existing_columns),
    }
    candidate = re.sub(r"\W", "_", name) or "_"
    while candidate.lower() in used_names:
        candidate += "_"
    return candidate


def _normalized_file_path() -> Column:
    """Return the file path without its URI scheme, which batch and streaming reads format differently."""
    return regexp_replace("_metadata.file_path", r"\A\w+:/+", "").alias("file")


def _extract_csv_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``file`` with its header fields in ``names``."""
    first_splits_df = lines_df.filter("_metadata.file_block_start = 0")
    numbered_df = first_splits_df.select(
        _normalized_file_path(),
        "value",
        monotonically_increasing_id().alias("position"),
    )
    headers_df = numbered_df.groupBy("file").agg(
        min_by("value", "position").alias("header")
    )
    return checkpoint(
        headers_df.select(
            "file", transform(split_csv_line("header"), csv_value).alias("names")
        )
    )
