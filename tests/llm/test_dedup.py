import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from aftersale.llm.fingerprints import fingerprint_texts, find_neighbours
from aftersale.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from aftersale.llm.substrings import remove_repeats
from tests.llm.samples import EDGE_CASE_TEXTS, make_random_text, table

UINT64_MODULUS = 2**64


def words_of(text):
    return (text or "").encode().split()


def weighted_bit_majority(weighted_hashes):
    total = sum(weight for _, weight in weighted_hashes)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(w for value, w in weighted_hashes if value >> bit & 1) > total
    )


@pytest.mark.parametrize("window, block_passages", [(20, 128), (6, 1)])
def test_remove_repeats_matches_brute_force_window_scan(spark, window, block_passages):
    rng = random.Random(1)
    passage = make_random_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 300,
        make_random_text(1, 30_000) + " " + passage,
        make_random_text(2, window),
        make_random_text(2, window),
    ]
    texts += [
        f"{make_random_text(seed, seed % 25)}\n{passage} {make_random_text(seed + 1, 9)}"
        for seed in range(200)
    ]
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(20)]
    seen, expected = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed_positions.update(range(i, i + window))
            seen.add(ngram)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), deduped_text.decode())
        )
    docs = table(spark, [*enumerate(texts), (8, texts[8]), (None, passage)])
    actual = remove_repeats(docs, window, block_passages).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in actual) == sorted(
        [*expected, expected[8]]
    )
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in actual
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_clusters_match_brute_force_pairwise_comparison(spark, crowd):
    texts = [
        *EDGE_CASE_TEXTS,
        "Go on " * 30_000,
        *(
            f"{make_random_text(n % 3, 250)} {make_random_text(n, n % 5)}"
            for n in range(150)
        ),
    ]
    fingerprints = []
    for text in texts:
        words = [word.lower() for word in words_of(text)]
        shingles = [
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        fingerprints.append(
            weighted_bit_majority(
                [(xxh64_intdigest(shingle, 42), 1) for shingle in shingles]
            )
        )
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    assert len(set(labels)) < len(set(fingerprints))
    actual = cluster_near_duplicates(
        table(spark, enumerate(texts)), crowd=crowd
    ).collect()
    assert [
        (row.fingerprint % UINT64_MODULUS, row.component_id) for row in sorted(actual)
    ] == list(zip(fingerprints, labels))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = make_random_text(1, 80)
    docs = table(
        spark,
        [
            (2, text.upper()),
            (1, text),
            (1, text),
            (None, text),
            (3, None),
            (4, ""),
            (5, make_random_text(2, 80)),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 5]


def test_weighted_simhash_matches_reference_implementation(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:5],
                make_random_text(1, 20_000),
                "Twice twice extraordinarily",
            ]
        )
    ) | {None: "no id"}
    expected = {}
    for doc_id, text in texts.items():
        terms = set(words_of((text or "").lower()))
        expected[doc_id] = weighted_bit_majority(
            [(xxh64_intdigest(term, 42), min(len(term), 12)) for term in terms]
        )
    actual = fingerprint_texts(table(spark, [*texts.items(), (6, texts[6])])).collect()
    assert {row.doc_id: row.fingerprint % UINT64_MODULUS for row in actual} == expected


@pytest.mark.parametrize("radius, crowd", [(2, 3), (3, 20)])
def test_blocking_finds_all_neighbours_within_hamming_radius(spark, radius, crowd):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(150)
    )
    fingerprints = [(rng.choice(centres) ^ mask) - 2**63 for mask in noise_masks]
    expected = {
        a: sorted(
            {
                b
                for b in fingerprints
                if 0 < ((a ^ b) % UINT64_MODULUS).bit_count() <= radius
            }
        )
        for a in fingerprints
    }
    df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    assert dict(find_neighbours(df, radius, crowd).collect()) == {
        a: neighbours for a, neighbours in expected.items() if neighbours
    }


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeats,
        drop_near_duplicates,
        lambda df: find_neighbours(fingerprint_texts(df)),
    ],
)
def test_empty_tables(spark, operator):
    assert operator(table(spark, [])).collect() == []
