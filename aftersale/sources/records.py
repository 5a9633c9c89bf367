"""Parse feed files into bronze rows, rescuing data that does not match the declared schema.

Every non-blank line except a CSV header becomes a row. Values that cannot be cast to their column type become null and
are preserved, along with unknown fields and malformed lines, in ``_rescued_data``, a JSON array matching
``PROBLEMS_SCHEMA``. The same functions support batch and streaming reads.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline_outer,
    left,
    length,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from aftersale.functions.convert import safe_cast
from aftersale.sources import json_text
from aftersale.sources.feeds import FEEDS, JSON_FEEDS, Feed
from aftersale.sources.landing import feed_glob, is_non_blank, lineage_columns

Reader = DataFrameReader | DataStreamReader

# problem is wrong_type, unknown_field or malformed. For malformed lines, field_name is null and raw_value is the line.
PROBLEMS_SCHEMA = "array<struct<field_name:string,problem:string,raw_value:string>>"

# RFC 4180: quotes inside a field are escaped by doubling them; there is no other escape character.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'

# This separator cannot occur within a line, so Spark's CSV reader only skips headers and never hits its column limit.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\x01\n\x01",
    "quote": "",
}


def read_feed(reader: Reader, landing: str, feed: Feed) -> DataFrame:
    """Read a feed into its declared columns plus ``_rescued_data``, ``source_file`` and ``file_mod_time``."""
    path = feed_glob(landing, feed)
    if feed.file_format == "csv":
        lines = read_csv_lines(reader, path).select(
            "value", split_csv_line("value").alias("_fields"), *lineage_columns()
        )
        fields = {
            name: csv_value(get("_fields", index))
            for index, name in enumerate(feed.columns)
        }
        records, raw_values = lines.withColumns(fields), {
            name: col(name) for name in fields
        }
        problems = _collect_problems(
            feed, raw_values, when(size("_fields") != len(fields), col("value"))
        )
    else:
        records = _with_json_fields(
            read_lines(reader, path).select("value", *lineage_columns()), "value"
        )
        raw_values = _json_field_columns(feed)
        problems = _validate_json_record(feed, "value")
    typed_cols = (
        safe_cast(raw_values[name], type_name).alias(name)
        for name, type_name in feed.columns.items()
    )
    return records.select(
        *typed_cols,
        to_json(problems).alias("_rescued_data"),
        "source_file",
        "file_mod_time",
    )


def read_lines(reader: Reader, path: str) -> DataFrame:
    """Read the non-blank lines of all files under a path into ``value``. Supports LF and CRLF line endings."""
    return _clean_lines(reader.text(path, lineSep="\n", recursiveFileLookup=True))


def read_csv_lines(reader: Reader, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, skipping each file's header."""
    return _clean_lines(
        reader.options(**_WHOLE_LINE_CSV_OPTIONS).csv(
            path, schema="value string", recursiveFileLookup=True
        )
    )


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into any number of raw fields. An unclosed quote extends to the end of the line."""
    return regexp_extract_all(
        concat(lit(","), line_col), lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"), 1
    )


def csv_value(field: Column) -> Column:
    """Unquote a raw field from :func:`split_csv_line`, returning null if it is empty."""
    quoted_pattern = rf"\A{_QUOTED_FIELD_PATTERN}\z"
    unquoted = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    value = when(
        field.startswith('"') & field.rlike(quoted_pattern), unquoted
    ).otherwise(field)
    return when(~field.isin("", '"', '""'), value)


def find_json_problems(lines: DataFrame) -> DataFrame:
    """Return one row per problem a load would rescue, given rows of ``line_id``, ``feed`` and ``line_text``."""
    records = _with_json_fields(
        lines.filter(col("feed").isin(JSON_FEEDS) & is_non_blank("line_text")),
        "line_text",
    )
    feed_problems = (
        when(col("feed") == name, _validate_json_record(FEEDS[name], "line_text"))
        for name in JSON_FEEDS
    )
    # inline_outer prevents Spark from inferring a filter that would parse every line a second time.
    return (
        records.withColumn("problems", coalesce(*feed_problems))
        .select("line_id", "feed", inline_outer("problems"))
        .filter("problem IS NOT NULL")
    )


def _clean_lines(lines: DataFrame) -> DataFrame:
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return lines.filter(is_non_blank("value")).select(
        stripped_line.alias("value"), "_metadata"
    )


def _with_json_fields(lines: DataFrame, line_col: str) -> DataFrame:
    parsed = lines.withColumn("_parsed", json_text.parse(col(line_col)))
    return parsed.withColumn("_members", json_text.extract_fields("_parsed"))


def _json_field_columns(feed: Feed) -> dict[str, Column]:
    return {name: col(f"_members.{name}") for name in feed.columns}


def _validate_json_record(feed: Feed, line_col: str) -> Column:
    fields = col("_members")
    known_count_sql = " + ".join(
        f"int(map_contains_key(_members, '{name}'))" for name in feed.columns
    )
    unknown_names = array_except(map_keys(fields), lit(list(feed.columns)))
    unknown_entries = transform(
        unknown_names, lambda name: _problem_struct(name, "unknown_field", fields[name])
    )
    has_unknown = (size(fields) > expr(known_count_sql)) & (size(unknown_names) > 0)
    return _collect_problems(
        feed,
        _json_field_columns(feed),
        when(fields.isNull(), col(line_col)),
        (has_unknown, unknown_entries),
    )


def _collect_problems(
    feed: Feed,
    raw_values: Mapping[str, Column],
    malformed_line: Column,
    *extra_checks: tuple[Column, Column],
) -> Column:
    """Return a record's problems, or null if none. Each check pairs a cheap condition with the entries it emits."""
    checks = [
        (
            malformed_line.isNotNull(),
            array(
                _problem_struct(lit(None).cast("string"), "malformed", malformed_line)
            ),
        )
    ]
    for name, type_name in feed.columns.items():
        if type_name != "string":
            cast_failed = (
                raw_values[name].isNotNull()
                & safe_cast(raw_values[name], type_name).isNull()
            )
            checks.append(
                (
                    cast_failed,
                    array(_problem_struct(lit(name), "wrong_type", raw_values[name])),
                )
            )
    checks += extra_checks
    problems = concat(
        *(when(condition, entries).otherwise(array()) for condition, entries in checks)
    )
    return when(reduce(or_, (condition for condition, _ in checks)), problems)


def _problem_struct(field_name: Column, problem: str, raw_value: Column) -> Column:
    return struct(
        field_name.alias("field_name"),
        lit(problem).alias("problem"),
        raw_value.alias("raw_value"),
    )
