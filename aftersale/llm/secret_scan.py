"""Detect and redact credentials by regex and Shannon entropy, using only built-in functions and no shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    col,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from aftersale.llm.corpus import bind, coalesce_empty

# Patterns that are always reported. An assignment counts only if its value (group 2) meets the minimum length.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
KINDS = (*PATTERNS, "entropy")

# Character sets of random keys. The window slides over each set's runs separately, so a prefix or an identifier
# cannot mask a key.
WINDOW = 20
ALPHABETS = ("0-9A-Fa-f", "0-9a-z", "0-9A-Z", "A-Za-z0-9+/_=-")

# Window entropy thresholds per character class, in bits per character; the lowest applicable threshold is used.
# The first two and MIXED_CASE_ENTROPY_THRESHOLD are the highest values, in steps of 0.1 bit, that 99% of random
# 20-character keys reach. The last two classes also match words mixed with a number, so their thresholds are higher.
CHARACTER_CLASSES = {
    "hexadecimal": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.9),
    "one case, scattered digits": (
        r"^(?=.*[0-9][A-Za-z]++[0-9])([0-9a-z]+|[0-9A-Z]+)$",
        3.3,
    ),
    "one case": (r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-z]+|[0-9A-Z]+)$", 3.7),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 4.0),
}

# A base64 run needs no digit if one of its windows is mixed-case and has more segments than a typical identifier.
MIXED_CASE_ENTROPY_THRESHOLD = 3.6
_MIXED_CASE_SEGMENT_THRESHOLD = 8
_SEGMENT_PATTERN = r"(?:[AEIOU]|[A-Z](?=[a-z]?[aeiouy]))[a-z]+|[A-Z]+|[a-z]+|[0-9]+"
_MIXED_CASE_PATTERN = r"^(?=(?:[^A-Z]*+[A-Z]){3})(?=(?:[^a-z]*+[a-z]){3})"

# Known high-entropy false positives: UUIDs, integrity hashes, placeholders and sequential characters.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|0123456789",
)

_RUN_PATTERNS = [f"[{alphabet}]{{{WINDOW},}}" for alphabet in ALPHABETS]
_CANDIDATE_PATTERN = _RUN_PATTERNS[-1]
_KNOWN_SECRET_PATTERN = f"^(?:{PATTERNS['access']}|{PATTERNS['hex']})$"
_SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"
_CHUNK_SIZE = 256


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (start, end, kind), sorted by start and then ``KINDS`` order.

    A span covers a full match, with zero-based code point offsets and an exclusive end. High-entropy strings are
    included unless a pattern's span covers them or they match ``allow_list``, which never suppresses pattern matches.
    An identifier attached to a high-entropy key is included in its span.

    Null or empty text has no spans, and long texts are not truncated. Duplicate rows and rows with a null doc_id are
    scanned normally. Other columns are ignored, and empty input returns no rows.
    """
    # A generator is evaluated once per row, however often downstream projections and filters reference its result.
    return docs.select(
        "doc_id",
        explode(array(find_secret_spans(coalesce_empty("text"), allow_list))).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each group of overlapping secret spans with a single ``marker``.

    All rows and columns are preserved. Null text and text without secrets are unchanged.
    """
    text = col("text")

    def redact_text(spans: Column) -> Column:
        def redact_span(acc: Column, span: Column) -> Column:
            clean_text = substring(text, acc["done"] + 1, span["start"] - acc["done"])
            output = when(
                span["start"] >= acc["done"],
                concat(acc["out"], clean_text, lit(marker)),
            )
            cursor = greatest(acc["done"], span["end"])
            return struct(
                output.otherwise(acc["out"]).alias("out"), cursor.alias("done")
            )

        initial = struct(lit("").alias("out"), lit(0).alias("done"))
        return aggregate(
            spans,
            initial,
            redact_span,
            lambda acc: concat(acc["out"], substr(text, acc["done"] + 1)),
        )

    return docs.withColumn(
        "text", when(text.isNotNull(), redact_text(find_secret_spans(text, allow_list)))
    )


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in a text column, as described in :func:`scan_secrets`."""

    def is_secret(kind: str, matched_text: Column) -> Column:
        if kind == "assign":
            return (
                length(regexp_extract(matched_text, PATTERNS[kind], 2))
                >= MIN_ASSIGNED_LENGTH
            )
        return (
            _looks_random(matched_text, allow_list) if kind == "entropy" else lit(True)
        )

    def find_spans(kind: str) -> Column:
        matches = F.filter(
            _find_matches(text, PATTERNS.get(kind, _CANDIDATE_PATTERN)),
            lambda match: is_secret(kind, match["found"]),
        )
        return transform(
            matches,
            lambda match: struct(
                match["end"] - length(match["found"]), match["end"], lit(kind)
            ),
        ).cast(_SPANS_SCHEMA)

    def add_entropy_spans(pattern_spans: Column) -> Column:
        def is_uncovered(span: Column) -> Column:
            return ~exists(
                pattern_spans,
                lambda other: (other["start"] <= span["start"])
                & (other["end"] >= span["end"]),
            )

        return concat(pattern_spans, F.filter(find_spans("entropy"), is_uncovered))

    # The sort is stable, so spans with the same start stay in KINDS order.
    spans = bind(concat(*map(find_spans, PATTERNS)), add_entropy_spans)
    return array_sort(spans, lambda left, right: left["start"] - right["start"])


def max_window_entropy(word: Column, window: int = WINDOW) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of an ASCII word.

    A window of w characters with character counts c has entropy log2(w) - sum(c log2 c) / w. Each step changes two
    counts, so the sum is updated incrementally. Returns 0 for words shorter than ``window``.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def update_histogram(hist: Column, code: Column, delta: int) -> Column:
        count = hist["counts"][code]
        counts = concat(
            F.slice(hist["counts"], 1, code),
            array(count + delta),
            F.slice(hist["counts"], code + 2, 128),
        )
        return struct(
            counts.alias("counts"),
            (hist["sum"] - entropy_term(count) + entropy_term(count + delta)).alias(
                "sum"
            ),
        )

    def compute_max_entropy(codes: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            trimmed = when(
                i >= window, update_histogram(acc["tally"], codes[i - window], -1)
            ).otherwise(acc["tally"])

            def update_max(hist: Column) -> Column:
                entropy = when(
                    i >= window - 1, log2(lit(window)) - hist["sum"] / window
                )
                return struct(
                    hist.alias("tally"), greatest(acc["peak"], entropy).alias("peak")
                )

            return bind(
                bind(trimmed, lambda hist: update_histogram(hist, codes[i], 1)),
                update_max,
            )

        empty_hist = struct(
            array_repeat(lit(0), 128).alias("counts"), lit(0.0).alias("sum")
        )
        initial = struct(empty_hist.alias("tally"), lit(0.0).alias("peak"))
        return aggregate(transform(codes, lambda _, i: i), initial, slide_window)[
            "peak"
        ]

    return bind(
        transform(split(word, ""), lambda character: F.ascii(character)),
        compute_max_entropy,
    )


def _looks_random(word: Column, allow_list: Sequence[str]) -> Column:
    def is_high_entropy(run: Column) -> Column:
        class_thresholds = (
            when(run.rlike(pattern), bits)
            for pattern, bits in CHARACTER_CLASSES.values()
        )
        threshold = when(
            ~run.rlike(_KNOWN_SECRET_PATTERN),
            least(
                *class_thresholds,
                when(_is_random_mixed_case(run), MIXED_CASE_ENTROPY_THRESHOLD),
            ),
        )
        return bind(
            threshold,
            lambda bits: when(bits.isNull(), False).otherwise(
                max_window_entropy(run) >= bits
            ),
        )

    runs = array_distinct(
        concat(
            *(regexp_extract_all(word, lit(pattern), 0) for pattern in _RUN_PATTERNS)
        )
    )
    is_allowed = reduce(
        or_, (word.rlike(pattern) for pattern in allow_list), lit(False)
    )
    return when(is_allowed, False).otherwise(exists(runs, is_high_entropy))


def _is_random_mixed_case(run: Column) -> Column:
    return exists(
        regexp_extract_all(run, lit(f"(?=(.{{{WINDOW}}}))"), 1),
        lambda window: window.rlike(_MIXED_CASE_PATTERN)
        & (
            regexp_count(window, lit(_SEGMENT_PATTERN)) >= _MIXED_CASE_SEGMENT_THRESHOLD
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each leftmost match as ``found`` with its ``end`` offset, the cumulative length of matches and gaps."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = bind(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            _running_totals,
        )
        ends = when(size(matches) > 0, ends).otherwise(array())
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("found"), end.alias("end")),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _running_totals(numbers: Column) -> Column:
    """Compute an array's cumulative sums in small chunks, because each append copies the accumulated array."""

    def accumulate_chunk(offset: Column) -> Column:
        prefix_sum = aggregate(
            F.slice(numbers, 1, offset), lit(0), lambda acc, x: acc + x
        )
        totals = aggregate(
            F.slice(numbers, offset + 1, _CHUNK_SIZE),
            array(prefix_sum),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )
        return F.slice(totals, 2, _CHUNK_SIZE)

    return flatten(
        transform(sequence(lit(0), size(numbers), lit(_CHUNK_SIZE)), accumulate_chunk)
    )
