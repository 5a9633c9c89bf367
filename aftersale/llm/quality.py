"""Document quality filters, applied as a cascade that short-circuits on the first failed rule.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order of rejections per
second, so most low-quality documents are dropped before the expensive rules run. The order affects only performance:
a document is kept if it passes every rule.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg

from aftersale.llm.corpus import map_records, coalesce_empty, select_utf8_texts

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per non-whitespace code point.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class Text:
    """A document's UTF-8 bytes with lazily computed quality metrics."""

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def words(self) -> list[bytes]:
        return self.content.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.content.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.content.translate(None, _NON_WORD_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        return self.occurrences(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

    def occurrences(self, characters: bytes) -> int:
        return len(self.content) - len(self.content.translate(None, characters))


Rules = Mapping[str, Callable[[Text], bool]]

# Each rule returns True to reject a text. None uses a vocabulary, so they work for any whitespace-delimited language.
RULES: Rules = {
    "too_short": lambda text: text.n_words < 50,
    "repeated_phrases": lambda text: 2 * text.n_repeat_words > text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "many_symbols": lambda text: 4 * text.n_symbols > text.n_words,
    "odd_word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 20 * text.n_words,
    "mostly_digits": lambda text: 2 * text.occurrences(b"0123456789") > text.word_chars,
}


def profile_rules(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = 2000
) -> DataFrame:
    """Measure each rule's ``rejection_rate`` and mean ``seconds`` in isolation on about ``sample_size`` documents."""

    def time_rules(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, content in rows:
            for name, should_reject in rules.items():
                start_time = perf_counter()
                yield name, float(
                    should_reject(Text(content))
                ), perf_counter() - start_time

    sample_df = select_utf8_texts(docs).sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    timings_df = map_records(
        sample_df, time_rules, "rule string, rejected double, seconds double"
    )
    return timings_df.groupBy("rule").agg(
        avg("rejected").alias("rejection_rate"), avg("seconds").alias("seconds")
    )


def order_rules_by_efficiency(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = 2000
) -> Rules:
    """Sort rules by descending rejections per second, then ascending cost. An empty sample keeps the input order."""
    profile = profile_rules(docs, rules, sample_size).collect()
    sort_keys = {
        name: (-rate / max(seconds, 1e-9), seconds) for name, rate, seconds in profile
    }
    return {
        name: rules[name]
        for name in sorted(rules, key=lambda name: sort_keys.get(name, (0, 0)))
    }


def judge_quality(
    docs: DataFrame,
    rules: Rules = RULES,
    measures: Sequence[str] = MEASURES,
    sample_size: int = 2000,
) -> DataFrame:
    """Return each row's ``doc_id``, the requested :class:`Text` ``measures``, ``kept`` and the ``rejected_by`` rule.

    Metrics are also reported for rejected documents. If several rules fail, the one reported depends on the profiled
    order and may differ between runs. Null text is treated as empty and rejected as too short; long texts are not
    truncated. Duplicate rows and rows with a null doc_id are evaluated normally. Other columns are ignored, and empty
    input returns no rows.
    """
    find_failed_rule = partial(
        _first_failed_rule, order_rules_by_efficiency(docs, rules, sample_size)
    )

    def evaluate_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content in rows:
            text = Text(content)
            failed_rule = find_failed_rule(text)
            yield doc_id, *(
                getattr(text, name) for name in measures
            ), failed_rule is None, failed_rule

    fields = "".join(f"{name} long, " for name in measures)
    return map_records(
        select_utf8_texts(docs),
        evaluate_rows,
        f"doc_id long, {fields}kept boolean, rejected_by string",
    )


def keep_quality(
    docs: DataFrame, rules: Rules = RULES, sample_size: int = 2000
) -> DataFrame:
    """Filter to the rows that :func:`judge_quality` keeps, preserving all columns and avoiding a shuffle."""
    cascade = order_rules_by_efficiency(docs, rules, sample_size)

    @arrow_udf("boolean")
    def passes_rules(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_first_failed_rule(cascade, Text(text.as_py())) is None for text in texts],
            pa.bool_(),
        )

    return docs.filter(passes_rules(coalesce_empty("text").cast("binary")))


def _first_failed_rule(cascade: Rules, text: Text) -> str | None:
    return next(
        (name for name, should_reject in cascade.items() if should_reject(text)), None
    )
