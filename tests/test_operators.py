import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import dense_rank, desc

from aftersale.operators.components import connected_components
from aftersale.operators.expectations import (
    Rule,
    count_rule_results,
    filter_valid,
    quarantine,
)
from aftersale.operators.joins import pad_missing_children, null_safe_join
from aftersale.operators.latest import get_earliest_per_key, get_latest_per_key
from aftersale.operators.ranking import dense_rank_descending
from tests.builders import table, values
from tests.compare import assert_same_rows


def test_deduplication_keeps_whole_row_and_breaks_ties_on_remaining_columns(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        (None, 1, None),
        (None, 0, "w"),
    ]
    versions = table(spark, "key string, version int, note string", rows)
    assert values(
        get_latest_per_key(versions, "key", ["version"]), *versions.columns
    ) == [(None, 1, None), ("a", 2, "y")]
    assert values(get_earliest_per_key(versions, "key", ["version"]), "note") == [
        "w",
        "z",
    ]


def test_inner_join_with_padded_children_matches_left_join(spark):
    parents = table(
        spark, "key string, parent int", [("a", 1), ("a", 1), ("b", 2), ("b", 3)]
    )
    children = table(
        spark,
        "key string, child int",
        [("a", 7), ("a", 7), ("a", None), ("c", 8), (None, 9)],
    )
    assert_same_rows(
        parents.join(pad_missing_children(children, parents, "key"), "key"),
        parents.join(children, "key", "left"),
    )


def test_null_safe_join_matches_null_keys(spark):
    left = table(spark, "key string, a int", [(None, 1), ("x", 2)])
    right = table(spark, "key string, b int", [(None, 3)])
    assert values(null_safe_join(left, right, ["key"], "left"), "key", "a", "b") == [
        (None, 1, 3),
        ("x", 2, None),
    ]


def test_dense_rank_descending_matches_window_function(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(9), rng.choice("xyzé")) for _ in range(400)
    ]
    events = table(spark, "who string, day int, name string", rows)
    window_rank = dense_rank().over(
        Window.partitionBy("who").orderBy(desc("day"), desc("name"))
    )
    ranked_df = dense_rank_descending(events, "who", ["day", "name"], "rank")
    assert_same_rows(ranked_df, events.withColumn("rank", window_rank))


def test_rules_split_rows_into_valid_and_quarantined(spark):
    df = table(
        spark,
        "id string, state string",
        [("a", "on"), ("b", "ON"), ("c", None), (None, None)],
    )
    rules = [
        Rule.present("has_id", "id"),
        Rule.one_of("known_state", "state", ["on", "off"]),
    ]
    assert values(filter_valid(df, rules), "id") == ["a"]
    failures = [
        (None, ["has_id", "known_state"]),
        ("b", ["known_state"]),
        ("c", ["known_state"]),
    ]
    assert values(quarantine(df, rules), "id", "failed_rules") == failures
    counts = values(
        count_rule_results(df, rules), "rule_name", "passed_rows", "failed_rows"
    )
    assert counts == [("has_id", 3, 1), ("known_state", 1, 3)]


def find_components_by_flood_fill(edges):
    edges = [(src, dst) for src, dst in edges if src != dst and None not in (src, dst)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sorted(labels.items())


def build_test_graphs():
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    return {
        "long chain": list(zip(chain, chain[1:], strict=False)),
        "hub with the greatest id": [(500, spoke) for spoke in range(200)],
        "sparse, with loops and nulls": [
            (rng.randrange(150), rng.randrange(150)) for _ in range(110)
        ]
        + [(900, 900), (901, None)],
        "empty": [],
    }


@pytest.mark.parametrize("shape", build_test_graphs())
@pytest.mark.parametrize("edges_per_batch", ["4", "10000"])
def test_connected_components_match_flood_fill(spark, settings, shape, edges_per_batch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    edges = build_test_graphs()[shape]
    components = connected_components(
        table(spark, "one int, other int", edges), chunk_edges=int(edges_per_batch)
    )
    assert values(components, "node", "component") == find_components_by_flood_fill(
        edges
    )
