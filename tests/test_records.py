"""Test feed file parsing. The malformed lines are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from aftersale.sources import json_text, landing
from aftersale.sources.extract import INPUT_SCHEMAS
from aftersale.sources.feeds import FEEDS
from aftersale.sources.records import read_feed
from tests.builders import INGESTED_AT, write_feed_file, table, values


def collect_rescued_fields(df, key_column):
    """Map each row's key to its rescued (field, problem, raw value) tuples, or None if nothing was rescued."""
    return {
        key: rescued_json
        and [
            (p.get("field_name"), p["problem"], p.get("raw_value"))
            for p in json.loads(rescued_json)
        ]
        for key, rescued_json in values(df, key_column, "_rescued_data")
    }


def parse_json_members(spark, lines):
    df = table(spark, "line string", [(line,) for line in lines])
    parsed_df = df.withColumn("parsed", json_text.parse(col("line")))
    return dict(parsed_df.select("line", json_text.extract_fields("parsed")).collect())


def test_json_values_keep_original_formatting(spark):
    line = r'{"a": 1.50, "b": {"n": [1, "}"]}, "c": "x\"7, \\", "d": 10000000.0, "e": -1E3, "f": true, "g": null}'
    numeric_fields = {"a": "1.50", "d": "10000000.0", "e": "-1E3"}
    expected = numeric_fields | {
        "b": '{"n": [1, "}"]}',
        "c": 'x"7, \\',
        "f": "true",
        "g": None,
    }
    assert parse_json_members(spark, [line]) == {line: expected}


def test_long_line_is_parsed_without_truncation(spark):
    record = {"text": 'a "quoted" \\ 1, ' * 50_000, "list": [[1]] * 20_000, "last": 2.5}
    [actual] = parse_json_members(spark, [json.dumps(record)]).values()
    assert (actual["text"], json.loads(actual["list"]), actual["last"]) == (
        record["text"],
        record["list"],
        "2.5",
    )


def test_malformed_json_handling_matches_strict_parser(spark):
    def parse_strict(line):
        try:
            record = json.loads(line, parse_int=str, parse_float=str)
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        return {
            name: json.dumps(value) if isinstance(value, bool) else value
            for name, value in record.items()
        }

    rng = random.Random(11)
    valid = '{"id": "A-1", "qty": 20, "price": -1.50, "ok": true, "note": null}'
    lines = {
        "{}",
        "null",
        "[]",
        "12",
        valid * 2,
        f"[{valid}]",
        f"{valid},{valid}",
        f"{valid}]",
    }
    lines.add(valid.replace('"', "'"))
    for _ in range(1500):
        pos = rng.randrange(len(valid))
        lines.add(
            valid[:pos]
            + rng.choice(['"', ",", "}", "{", "0", "e", "-", " ", ":", "\\", ""])
            + valid[pos + 1 :]
        )
    assert parse_json_members(spark, lines) == {
        line: parse_strict(line) for line in lines
    }


def test_json_keeps_valid_fields_and_rescues_invalid_data(spark, tmp_path):
    lines = [
        {"order_item_id": "quoted", "quantity": "3"},
        {"order_item_id": "misfit", "quantity": 1.5, "Order_ID": None},
        '{"order_item_id": 7700}',
        "  ",
        '{"order_item_id": "cut',
    ]
    write_feed_file(tmp_path, "order_items", "a.json", lines)
    df = read_feed(spark.read, str(tmp_path), FEEDS["order_items"])
    actual = values(df, "order_item_id", "quantity", "unit_price")
    assert actual == [
        (None, None, None),
        ("7700", None, None),
        ("misfit", None, 100.0),
        ("quoted", 3, 100.0),
    ]
    assert collect_rescued_fields(df, "order_item_id") == {
        None: [(None, "malformed", '{"order_item_id": "cut')],
        "7700": None,
        "misfit": [
            ("quantity", "wrong_type", "1.5"),
            ("Order_ID", "unknown_field", None),
        ],
        "quoted": None,
    }


def test_csv_keeps_valid_fields_and_rescues_invalid_data(spark, tmp_path):
    lines = [
        "",
        "any,header",
        'fits,30,0," a, ""b"" \\",TRUE,"",',
        "#short,14",
        "long,1,2,,,,,x",
        "misfit,two,5,,,,",
    ]
    write_feed_file(tmp_path, "return_policy", "a.csv", lines)
    df = read_feed(spark.read, str(tmp_path), FEEDS["return_policy"])
    actual = values(
        df,
        "product_category",
        "return_window_days",
        "conditions_text",
        "is_final_sale",
        "reason_code",
    )
    assert actual == [
        ("#short", 14, None, None, None),
        ("fits", 30, ' a, "b" \\', True, None),
        ("long", 1, None, None, None),
        ("misfit", None, None, None, None),
    ]
    assert collect_rescued_fields(df, "product_category") == {
        "#short": [(None, "malformed", "#short,14")],
        "fits": None,
        "long": [(None, "malformed", "long,1,2,,,,,x")],
        "misfit": [("return_window_days", "wrong_type", "two")],
    }


@pytest.mark.parametrize("feed", ["products", "order_items"])
def test_all_corrupt_lines_are_rescued_without_failing_load(spark, tmp_path, feed):
    rng = random.Random(4)
    corrupt_lines = [
        b"x" + rng.randbytes(60).replace(b"\n", b'"').replace(b"\r", b",")
        for _ in range(300)
    ]
    corrupt_lines += [
        b"," * 100_000,
        b'{"a":' * 5000,
        b'{"quantity": 1e999999999999, "\\ud800": 1}',
    ]
    corrupt_lines.append(b'{"a":' + b"9" * 5000 + b"}")
    write_feed_file(tmp_path, feed, "junk", []).write_bytes(
        b"\n".join([b"first line", *corrupt_lines])
    )
    rescued_data = values(
        read_feed(spark.read, str(tmp_path), FEEDS[feed]), "_rescued_data"
    )
    assert len(rescued_data) == len(corrupt_lines) + (FEEDS[feed].file_format == "json")
    assert None not in rescued_data


def test_source_file_name_is_preserved_in_nested_directories(spark, tmp_path):
    write_feed_file(tmp_path, "orders", "2026/04/day 1+2 100%.json", [{}])
    assert values(
        read_feed(spark.read, str(tmp_path), FEEDS["orders"]), "source_file"
    ) == ["day 1+2 100%.json"]


def test_large_landing_file_is_split_without_losing_or_adding_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LINES_PER_PART", 10)
    lines = ["", "product_id", *(f"P{i:02}" for i in range(45))]
    rows = [
        (i, "products", "big é.csv", INGESTED_AT, line) for i, line in enumerate(lines)
    ]
    landing_dir = tmp_path / "landing"
    landing.write_landing_files(
        table(spark, INPUT_SCHEMAS["landing_lines"], reversed(rows)), str(landing_dir)
    )
    assert len(list(landing_dir.rglob("part-*"))) == 5
    actual = values(
        read_feed(spark.read, str(landing_dir), FEEDS["products"]),
        "product_id",
        "source_file",
    )
    assert actual == [(line, "big é.csv") for line in lines[2:]]


def test_nested_json_is_preserved_verbatim_at_any_depth(spark):
    nested = [
        "[" * depth + '{"é😀": 1.50,\t"b": 12345678901234567890.12}' + "]" * depth
        for depth in (0, 9, 50, 3000)
    ]
    expected = {
        f'{{"a": {text}, "n": 12345678.50, "z":[]}}': {
            "a": text,
            "n": "12345678.50",
            "z": "[]",
        }
        for text in nested
    }
    expected |= dict.fromkeys(
        [
            '{"a": [1}, "b": 2}',
            '{"a": {1}}',
            '{"a": [1,]}',
            '{"a": []} {}',
            '[{"a": []}]',
        ]
    )
    assert parse_json_members(spark, expected) == expected


def test_only_line_feed_terminates_record(spark, tmp_path):
    write_feed_file(
        tmp_path,
        "shipping_tracking",
        "a.json",
        ['{"tracking_id":"cr",\r"carrier":"UPS"}\r', "\r"],
    )
    write_feed_file(
        tmp_path,
        "return_policy",
        "a.csv",
        ["header\r", 'Toys,30,0,"a\rb",true,,label\r', "\r"],
    )
    tracking, policy = (
        read_feed(spark.read, str(tmp_path), FEEDS[name])
        for name in ("shipping_tracking", "return_policy")
    )
    assert values(tracking, "tracking_id", "carrier", "_rescued_data") == [
        ("cr", "UPS", None)
    ]
    assert values(policy, "conditions_text", "reason_label", "_rescued_data") == [
        ("a\rb", "label", None)
    ]


def test_csv_line_with_over_a_million_fields_is_rescued(spark, tmp_path):
    line = "wide,30" + "," * 1_100_000
    write_feed_file(tmp_path, "return_policy", "a.csv", ["header", line])
    df = read_feed(spark.read, str(tmp_path), FEEDS["return_policy"])
    assert collect_rescued_fields(df, "return_window_days") == {
        30: [(None, "malformed", line)]
    }
