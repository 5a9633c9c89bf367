"""Parse a JSON line into a map of strings, so that no data is lost before a schema is applied.

Spark's JSON reader silently drops unknown fields, turns an array of objects into several rows, and ignores trailing
content after the first object. Bronze ingestion must detect all three cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | _UNLIMITED_PARSER_OPTIONS

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NESTED_VALUE_PATTERN = r'"\s*+:\s*+[\[{]'
_NEXT_BRACKET_PATTERN = rf'\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'

# In a line without nested values, group 2 is the next number or boolean and group 1 is the text since the last match.
_UNQUOTED_VALUE_PATTERN = rf'((?:\A\s*+\{{|\G(?!\A))(?:[^"\[\]{{}}\dtf-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN}|true|false)(?=\s*+[,}}])'

# Matches numeric fields other than plain integers and decimal amounts, whose formatting Spark already preserves.
_NONCANONICAL_NUMBER_PATTERN = (
    r'"\s*+:\s*+(?=[-\d])(?!(?:0|-?[1-9]\d*+|-?\d{1,7}+\.\d[1-9]?)\s*+[,}])'
)


def parse(line: Column) -> Column:
    """Parse a JSON line for :func:`extract_fields`. Store the result in its own column, so that each line is parsed once.

    Spark would reformat 1.50 as 1.5 and 10000000.0 as 1.0E7, so such numbers are quoted first.
    """

    def quote_literals(flat_json: Column) -> Column:
        return regexp_replace(flat_json, _UNQUOTED_VALUE_PATTERN, '$1"$2"')

    nested_case = when(
        line.rlike(_NESTED_VALUE_PATTERN),
        quote_literals(_stringify_nested_values(line)),
    )
    return _parse_strict(
        nested_case.when(
            line.rlike(_NONCANONICAL_NUMBER_PATTERN), quote_literals(line)
        ).otherwise(line)
    )


def parse_unquoted_as_null(line: Column) -> Column:
    """Parse like :func:`parse`, but replace unquoted numbers and booleans with null to distinguish them from strings."""
    flat_json = when(
        line.rlike(_NESTED_VALUE_PATTERN), _stringify_nested_values(line)
    ).otherwise(line)
    return _parse_strict(regexp_replace(flat_json, _UNQUOTED_VALUE_PATTERN, "$1null"))


def extract_fields(parsed_column: str) -> Column:
    """Return the top-level fields as a string map, with nested values as raw JSON; null unless the line is one object."""
    return when(size(parsed_column) == 2, get(parsed_column, 0))


def _stringify_nested_values(line: Column) -> Column:
    """Replace each nested value, of any depth, with a JSON string of its raw text. Return null for a malformed line."""

    def track_nesting(acc: Column, token: Column) -> Column:
        end_offset = acc["end"] + length(token)
        depth = acc["depth"] + when(
            token.endswith("{") | token.endswith("["), 1
        ).otherwise(-1)
        split_offset = when(depth == 2, end_offset - 1).otherwise(end_offset)
        crosses_top_level = least(depth, acc["depth"]) == 1
        split_offsets = when(
            crosses_top_level, concat(acc["cuts"], array(split_offset))
        ).otherwise(acc["cuts"])
        return struct(
            end_offset.alias("end"), depth.alias("depth"), split_offsets.alias("cuts")
        )

    def join_segments(acc: Column) -> Column:
        def format_segment(start_offset: Column, index: Column) -> Column:
            segment = substring(
                line,
                start_offset + 1,
                coalesce(get(acc["cuts"], index + 1), length(line)) - start_offset,
            )
            return when(index % 2 == 0, segment).otherwise(
                btrim(to_json(array(segment)), lit("[]"))
            )

        return array_join(transform(acc["cuts"], format_segment), "")

    initial_state = struct(
        lit(0).alias("end"), lit(0).alias("depth"), lit([0]).alias("cuts")
    )
    flat_json = aggregate(
        regexp_extract_all(line, lit(_NEXT_BRACKET_PATTERN), 0),
        initial_state,
        track_nesting,
        join_segments,
    )
    return when(size(_parse_strict(line, "struct<>")) == 2, flat_json)


def _parse_strict(line: Column, record_type: str = "map<string,string>") -> Column:
    # Wrap the line in an array, so that trailing content causes a syntax error or changes the array length.
    return from_json(
        concat(lit("["), line, lit(",null]")),
        f"array<{record_type}>",
        _STRICT_JSON_OPTIONS,
    )
