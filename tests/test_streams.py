from datetime import timedelta

import pytest

from aftersale.sources.feeds import FEEDS
from aftersale.streaming.customers import (
    compact_customers,
    read_current_customers,
    upsert_customers,
)
from aftersale.streaming.ingest import stream_extract
from aftersale.streaming.return_analysis import (
    read_current_return_analysis,
    update_return_analysis,
)
from aftersale.streaming.shards import ShardedTables
from tests.builders import (
    INGESTED_AT,
    TODAY,
    make_bronze_df,
    remove_last_commit,
    make_shop,
    values,
)
from tests.compare import assert_same_rows

NEXT_LOAD_TIME = INGESTED_AT + timedelta(hours=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to a feed and returns a streaming DataFrame over all its batches."""

    def append_batch(feed, rows):
        make_bronze_df(spark, feed, rows).write.mode("append").parquet(
            f"{tmp_path}/raw_{feed}.parquet"
        )
        return stream_extract(spark, str(tmp_path), FEEDS[feed])

    return append_batch


def test_late_records_do_not_overwrite_newer_data_or_restore_removed_customers(
    spark, arrive, folder
):
    batches = [
        [
            {"customer_name": "new", "ingested_at": NEXT_LOAD_TIME},
            {"customer_id": "C2"},
        ],
        [
            {"customer_id": "C2", "email": None, "ingested_at": NEXT_LOAD_TIME},
            {"customer_id": None},
        ],
        [
            {"customer_name": "old"},
            {"customer_id": "C2", "source_file": "z"},
            {"customer_id": "C3"},
        ],
    ]
    for rows in batches:
        upsert_customers(arrive("customers", rows), folder)
    current_df = read_current_customers(spark, folder, TODAY)
    assert values(current_df, "customer_id", "customer_name") == [
        ("C1", "new"),
        ("C3", "Ada"),
    ]
    assert_same_rows(
        current_df, make_shop(spark, customers=sum(batches, [])).silver["customers"]
    )


def test_upsert_writes_incrementally_and_compaction_preserves_rows(
    spark, arrive, folder
):
    upsert_customers(
        arrive("customers", [{"customer_id": f"C{i}"} for i in range(50)]),
        folder,
        shards=4,
    )
    stream_df = arrive(
        "customers", [{"customer_name": "new", "ingested_at": NEXT_LOAD_TIME}, {}]
    )
    upsert_customers(stream_df, folder, shards=4)
    assert spark.read.parquet(f"{folder}/v000002/customers").count() == 1
    pre_compaction_df = read_current_customers(spark, folder, TODAY)
    compact_customers(spark, folder, shards=4)
    assert_same_rows(read_current_customers(spark, folder, TODAY), pre_compaction_df)
    assert ShardedTables(spark, folder).read("customers").count() == 50
    assert ShardedTables(spark, folder).superseded() == [
        f"file:{folder}/v000001",
        f"file:{folder}/v000002",
    ]
    with pytest.raises(ValueError, match="sharded by 4"):
        upsert_customers(stream_df, folder, shards=8)


def test_return_analysis_matches_full_rebuild_after_crash_replay_and_late_data(
    spark, arrive, folder, monkeypatch
):
    first_batch = [{}, {"return_id": "undated", "requested_at": None}]
    second_batch = [
        {},
        {"return_id": "late", "requested_at": "2025-01-05"},
        {"return_status": "lost"},
    ]
    silver = make_shop(spark).silver
    update_return_analysis(arrive("returns", first_batch), silver, folder, TODAY)

    def fail_commit(*_):
        raise RuntimeError("stopped before the commit")

    stream_df = arrive("returns", second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before the commit"
    ):
        patch.setattr(ShardedTables, "commit", fail_commit)
        update_return_analysis(stream_df, silver, folder, TODAY)
    assert_same_rows(
        read_current_return_analysis(spark, folder),
        make_shop(spark, returns=first_batch).gold["return_analysis"],
    )

    update_return_analysis(stream_df, silver, folder, TODAY)
    remove_last_commit(f"{folder}/_progress")
    update_return_analysis(arrive("returns", []), silver, folder, TODAY)
    rebuilt_df = make_shop(spark, returns=first_batch + second_batch).gold[
        "return_analysis"
    ]
    assert_same_rows(read_current_return_analysis(spark, folder), rebuilt_df)
