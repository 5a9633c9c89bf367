import os
from datetime import UTC, datetime

import pytest

from aftersale.plans.quality.deliveries import count_order_lines_per_file
from aftersale.streaming.inferred import describe_columns, load_inferred
from aftersale.streaming.ingest import load_bronze
from tests.builders import make_bronze_df, write_feed_file, remove_last_commit, values


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def load_orders(warehouse, landing, **options):
    load_bronze(warehouse, str(landing), feeds=["orders"], **options)
    return values(warehouse.spark.table("test_bronze.orders"), "order_id")


def test_each_file_is_ingested_once_regardless_of_age(warehouse, landing):
    write_feed_file(landing, "orders", "b.json", [{"order_id": "1"}, {"order_id": "1"}])
    assert load_orders(warehouse, landing) == ["1", "1"]
    assert load_orders(warehouse, landing) == ["1", "1"]
    old_mtime = datetime(2020, 1, 1, tzinfo=UTC).timestamp()
    os.utime(
        write_feed_file(landing, "orders", "a.json", [{"order_id": "2"}]),
        (old_mtime, old_mtime),
    )
    assert load_orders(warehouse, landing) == ["1", "1", "2"]


def test_restart_does_not_lose_or_duplicate_rows(warehouse, landing):
    write_feed_file(landing, "orders", "a.json", [{"order_id": "1"}])
    load_orders(warehouse, landing)
    remove_last_commit(warehouse.read("bronze").location("_progress/orders"))
    write_feed_file(landing, "orders", "b.json", [{"order_id": "2"}])
    assert load_orders(warehouse, landing) == ["1", "2"]


def test_only_full_refresh_reloads_modified_file_and_incremental_loads_resume(
    warehouse, landing
):
    write_feed_file(landing, "orders", "a.json", [{"order_id": "old"}])
    load_orders(warehouse, landing)
    write_feed_file(landing, "orders", "a.json", [{"order_id": "new"}])
    assert load_orders(warehouse, landing) == ["old"]
    assert load_orders(warehouse, landing, full_refresh=True) == ["new"]
    write_feed_file(landing, "orders", "b.json", [{"order_id": "next"}])
    assert load_orders(warehouse, landing) == ["new", "next"]


def test_ingestion_timestamps_increase_despite_clock_skew(
    spark, warehouse, landing, tmp_path
):
    future_ts = datetime(2999, 1, 1, tzinfo=UTC)
    make_bronze_df(spark, "orders", [{"ingested_at": future_ts}]).write.parquet(
        str(tmp_path / "old/raw_orders.parquet")
    )
    write_feed_file(landing, "orders", "new.json", [{}])
    orders = load_bronze(
        warehouse, str(landing), extract=str(tmp_path / "old"), feeds=["orders"]
    )["orders"]
    ingested_at_by_file = dict(values(orders, "source_file", "ingested_at"))
    assert ingested_at_by_file["new.json"] > ingested_at_by_file["a"] == future_ts


def test_extract_rows_are_ingested_once_with_original_lineage(
    spark, warehouse, tmp_path
):
    for rows in ([{}, {}], [{"order_item_id": None}, {"source_file": "b"}], []):
        make_bronze_df(spark, "order_items", rows).write.mode("append").parquet(
            f"{tmp_path}/raw_order_items.parquet"
        )
        bronze = load_bronze(warehouse, extract=str(tmp_path), feeds=["order_items"])
    counts = count_order_lines_per_file(bronze["order_items"])
    assert values(counts, "source_file", "row_count", "item_ids", "order_ids") == [
        ("a", 3, 1, 1),
        ("b", 1, 1, 1),
    ]


def test_changing_source_path_requires_full_refresh(warehouse, landing, tmp_path):
    write_feed_file(landing, "orders", "a.json", [{}])
    load_orders(warehouse, landing)
    with pytest.raises(ValueError, match="full refresh"):
        load_orders(warehouse, tmp_path)


def test_missing_source_directory_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="The landing folder"):
        load_orders(warehouse, tmp_path / "typo")
    with pytest.raises(FileNotFoundError, match="The landing folder"):
        load_orders(
            warehouse, tmp_path / "typo", extract=str(tmp_path), full_refresh=True
        )
    with pytest.raises(FileNotFoundError, match="The extract folder"):
        load_orders(warehouse, tmp_path, extract=str(tmp_path / "typo"))


def test_schema_inference_uses_all_records_and_per_file_headers(warehouse, landing):
    write_feed_file(
        landing, "products", "a.csv", ["", 'id,"on, sale"', "1,TRUE,surplus", "2"]
    )
    write_feed_file(landing, "products", "b.csv", ["price,id,unused", "1.5,3,", "2,,"])
    # The last record is intentionally malformed.
    records = [
        '{"n": 1, "N": "1", "big": 99999999999999999999, "at": {"x": 1}}',
        '{"n": 1e2, "big": null}',
        '{"x": 1',
    ]
    write_feed_file(landing, "orders", "a.json", records)
    tables = load_inferred(warehouse, str(landing))
    assert values(
        describe_columns(tables), "feed", "column_name", "value_kind", "filled_rows"
    ) == [
        ("orders", "N", "text", 1),
        ("orders", "at", "text", 1),
        ("orders", "big", "integer", 1),
        ("orders", "n", "number", 2),
        ("products", "id", "integer", 3),
        ("products", "on, sale", "boolean", 1),
        ("products", "price", "number", 2),
        ("products", "unused", "text", 0),
    ]
    actual = values(tables["products"], "source_file", "id", "price")
    assert actual == [
        ("a.csv", 1, None),
        ("a.csv", 2, None),
        ("b.csv", None, 2.0),
        ("b.csv", 3, 1.5),
    ]


def test_inferred_tables_are_appended_to_until_a_type_changes(warehouse, landing):
    snapshots = []
    for file_name, value in (("a.csv", "1"), ("b.csv", "2"), ("c.csv", "many")):
        write_feed_file(landing, "products", file_name, ["stock", value])
        tables = load_inferred(warehouse, str(landing))
        snapshots.append((tables.version, values(tables["products"], "stock")))
    assert snapshots == [
        ("v000001", [1]),
        ("v000001", [1, 2]),
        ("v000002", ["1", "2", "many"]),
    ]


def test_schema_inference_handles_header_only_files_and_wide_records(
    warehouse, landing
):
    write_feed_file(landing, "products", "a.csv", ["id,price"])
    wide_record = "{" + ",".join(f'"k{i}": {i}' for i in range(10_001)) + "}"
    write_feed_file(landing, "orders", "a.json", [wide_record, '{"k7": 1.5}'])
    tables = load_inferred(warehouse, str(landing), width=3)
    expected = {("orders", f"k{i}", "integer", 1) for i in range(10_001) if i != 7}
    expected |= {
        ("orders", "k7", "number", 2),
        ("products", "id", "text", 0),
        ("products", "price", "text", 0),
    }
    assert values(
        describe_columns(tables), "feed", "column_name", "value_kind", "filled_rows"
    ) == sorted(expected)
    stored_df = tables["orders"].selectExpr("k7", "size(_other_fields) AS others")
    assert values(stored_df, "k7", "others") == [(1.5, 0), (7.0, 9998)]
