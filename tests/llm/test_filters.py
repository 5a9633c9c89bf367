import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from aftersale.llm.mixing import apply_mixture, plan_mixture, solve_exponent
from aftersale.llm.quality import judge_quality, keep_quality, order_rules_by_efficiency
from aftersale.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets
from tests.llm.samples import EDGE_CASE_TEXTS, make_random_text, table

# All credentials in this file are fake test data.
RANDOM_KEY = "q7Zk2Xv9LmB4tRw8YcN1pHs6Ud"
DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_quality_metrics_and_filtering(spark):
    texts = [
        None,
        "é b c\n \né b c\n \n#x <y>",
        make_random_text(1, 49),
        make_random_text(1, 50),
        make_random_text(2, 50_000),
        "so it goes " * 40,
    ]
    texts.append(make_random_text(3, 80).replace(" ", "# "))
    docs = table(spark, [*enumerate(texts), (3, texts[3]), (None, texts[3])])
    quality_rows = judge_quality(docs).collect()
    metrics = {row.doc_id: row[1:6] for row in quality_rows}
    assert (metrics[0], metrics[1], metrics[5]) == (
        (0, 0, 0, 0, 0),
        (8, 11, 3, 1, 6),
        (120, 320, 0, 0, 120),
    )
    assert Counter(row.doc_id for row in quality_rows if row.kept) == {
        3: 2,
        4: 1,
        None: 1,
    }
    assert Counter(row.doc_id for row in keep_quality(docs).collect()) == {
        3: 2,
        4: 1,
        None: 1,
    }


def test_cheap_selective_rules_run_first(spark):
    rules = {
        "idle": lambda text: False,
        "dear": lambda text: sum(range(10**6)) > 0,
        "cheap": lambda text: True,
    }
    assert list(
        order_rules_by_efficiency(table(spark, enumerate(EDGE_CASE_TEXTS)), rules)
    ) == ["cheap", "dear", "idle"]


def test_secret_spans_match_reference_regex_search(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "api_key",
        ":",
        " = ",
        '"',
        "😀",
        " ",
        "\n",
        "abc",
        "0f" * 12,
        "AKIA",
        "X7" * 8,
    ]
    texts = [*EDGE_CASE_TEXTS, "token:token:abcdefg", "é secret=hunter22 " * 600]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(60)]
    patterns = [
        (
            "assign",
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    actual = dict(scan_secrets(table(spark, enumerate(texts))).collect())
    for doc_id, text in enumerate(texts):
        expected = [
            (*match.span(), kind)
            for kind, pattern, group, min_length in patterns
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        assert [
            tuple(span) for span in actual[doc_id] if span.kind != "entropy"
        ] == sorted(expected)


def test_incremental_entropy_matches_per_window_computation(spark):
    words = [RANDOM_KEY, "a" * 30, "a" * 30 + RANDOM_KEY + "b" * 30, "short", ""]
    for word, max_entropy in (
        table(spark, enumerate(words))
        .select("text", max_window_entropy(col("text")))
        .collect()
    ):
        window_counts = (
            Counter(word[i : i + 20]).values() for i in range(len(word) - 19)
        )
        entropies = (
            -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
        )
        assert max_entropy == pytest.approx(max(entropies, default=0), abs=1e-9)


def test_redaction_preserves_clean_and_allowlisted_text(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        f"sha256-{RANDOM_KEY}",
        "Donaudampfschifffahrtsgesellschaft",
        make_random_text(1, 20_000),
    ]
    cases = [(text, text) for text in clean_texts] + 2 * [
        (f"😀 {RANDOM_KEY} é", "😀 [REDACTED] é"),
        (f"token={'0f' * 20} and passwd: hunter22", "[REDACTED] and [REDACTED]"),
    ]
    actual = redact_secrets(table(spark, [(None, text) for text, _ in cases])).collect()
    assert [row.text for row in actual] == [expected for _, expected in cases]


def test_redacts_short_and_prefixed_random_keys(spark):
    # The keys are fake, generated with a seeded RNG.
    key_formats = [
        ("{}", digits + "ABCDEF"),
        ("AUTH_KEY={}", digits + "ABCDEF"),
        ("{}", digits + ascii_lowercase),
        ("key-{}", digits + ascii_lowercase),
        ("LIVE_{}/V", digits + ascii_uppercase),
        ("{}", digits + ascii_letters + "+/"),
        ("the_name_of_a_setting={}", digits + ascii_letters + "-_"),
    ]
    rng = random.Random(2)
    key_specs = [
        (template, alphabet, length)
        for template, alphabet in key_formats
        for length in (20, 24, 32, 40)
    ]
    keys = [
        (spec, "".join(rng.choices(spec[1], k=spec[2])))
        for spec in key_specs
        for _ in range(500)
    ]
    docs = table(
        spark,
        [(n, f"use {spec[0].format(key)} here") for n, (spec, key) in enumerate(keys)],
    )
    miss_counts = Counter(
        keys[row.doc_id][0]
        for row in redact_secrets(docs).collect()
        if row.text != "use [REDACTED] here"
    )
    assert max(miss_counts.values(), default=0) <= 0.03 * 500, miss_counts


def test_redacts_keys_without_digits_but_preserves_identifiers_and_paths(spark):
    clean_texts = [
        "createOrReplaceGlobalTempView",
        "AbstractSingletonProxyFactoryBean",
        "internationalization2024",
        "org/wiki/History_of_the_World",
        "how-to-bake-bread-in-10-quick-steps",
        "MAX_RETRY_COUNT_FOR_HTTP_503",
        "id=550e8400-e29b-41d4-a716-446655440000",
    ]
    # The key and the digest are fake test data.
    cases = [
        ("qZkXvLmBtRwYcNpHsUdJgE", "[REDACTED]"),
        ("commit/9f3c1e7a5b20d48f6c91e03ab7", "commit/[REDACTED]"),
    ]
    cases += [(text, text) for text in clean_texts]
    actual = redact_secrets(table(spark, [(None, text) for text, _ in cases])).collect()
    assert [row.text for row in actual] == [expected for _, expected in cases]


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    sizes = {100: 1, 900: 1}
    target_entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert solve_exponent(
        sizes, target_entropy, max_epochs=9, budget=1
    ) == pytest.approx(0.5)
    assert solve_exponent(sizes, 1.0, max_epochs=2.5, budget=1) == pytest.approx(0.5)
    assert solve_exponent(sizes, 0.1, max_epochs=9, budget=1) == 1


def test_mixture_meets_source_budgets_regardless_of_partitioning(spark):
    rows = [
        (n, make_random_text(n, 10), "hot" if n < 90 else None) for n in range(100)
    ] + [(100, None, "hot"), (None, "", "x")]
    docs = table(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    plan = plan_mixture(docs, target_entropy=1.0, max_epochs=2.5)
    mixed_rows = apply_mixture(docs, plan).collect()
    assert Counter(row.source for row in mixed_rows) == {"hot": 75, None: 25}
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source is None).values()
    ) == {2, 3}
    assert set(plan.collect()) == set(
        plan_mixture(docs.repartition(5), 1.0, 2.5).collect()
    )


def test_duplicate_and_null_id_rows_are_each_sampled_once(spark):
    docs = table(
        spark,
        [(1, "a b", "s"), (1, "a b", "s"), (None, make_random_text(1, 20_000), "s")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    assert Counter(apply_mixture(docs, plan_mixture(docs)).collect()) == Counter(
        docs.collect()
    )


@pytest.mark.parametrize(
    "operator",
    [judge_quality, keep_quality, scan_secrets, redact_secrets, plan_mixture],
)
def test_empty_tables(spark, operator):
    assert operator(table(spark, [], DOCS_WITH_SOURCE_SCHEMA)).collect() == []
