from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from aftersale import Warehouse, open_shop
from aftersale.cli import main
from aftersale.sources.feeds import JSON_FEEDS
from tests.builders import TODAY, write_feed_file, values
from tests.compare import assert_same_rows


def deliver_purchase_files(landing_dir):
    for feed in JSON_FEEDS:
        write_feed_file(landing_dir, feed, "1.json", [{}])
    write_feed_file(
        landing_dir, "customers", "5.csv", ["header", "C1,Ada,ada@shop.example,,,,,,"]
    )
    write_feed_file(
        landing_dir,
        "products",
        "1.csv",
        ["header", "P1,Blue Kettle,Kitchen,,,100,,30,true"],
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return a warehouse populated by the CLI refresh command, with no return policy file in the input."""
    base_dir = tmp_path_factory.mktemp("refreshed")
    deliver_purchase_files(base_dir / "landing")
    main(
        f"refresh --landing {base_dir}/landing --warehouse {base_dir}/tables --name once --as-of 2026-04-17".split()
    )
    return Warehouse(spark, f"{base_dir}/tables", "once")


def test_all_tables_are_published_with_comments(spark, refreshed):
    all_tables = [
        table
        for layer in ("bronze", "silver", "gold")
        for table in spark.catalog.listTables(f"once_{layer}")
    ]
    tables = [table for table in all_tables if not table.isTemporary]
    assert len(tables) == 24
    for table in tables:
        schema = spark.table(f"{table.database}.{table.name}").schema
        assert table.description
        assert [
            field.name for field in schema if not field.metadata.get("comment")
        ] == []
    assert values(
        spark.table("once_gold.return_eligibility"), "days_remaining_to_return"
    ) == [14]
    assert spark.table("once_bronze.return_policy").count() == 0


def test_warehouse_reports_read_materialized_gold_tables(spark, refreshed):
    shop = open_shop(spark, refreshed.folder)
    assert shop.as_of == TODAY
    assert all("/gold/" in path for path in shop.gold["customer_orders"].inputFiles())


def test_catalog_reflects_new_rows_and_schema_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "changing")
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(3).withColumn("twice", col("id") * 2),
    ):
        release = warehouse.releases("gold").draft().write({"numbers": df}).seal()
        warehouse.publish("gold", release, {"numbers": "Some numbers"})
        assert_same_rows(spark.table("changing_gold.numbers"), df)


def test_publish_does_not_drop_existing_managed_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "taken")
    spark.range(3).write.saveAsTable(f"{warehouse.namespace('gold')}.numbers")
    release = (
        warehouse.releases("gold").draft().write({"numbers": spark.range(1)}).seal()
    )
    with pytest.raises(ValueError, match="was not published"):
        warehouse.publish("gold", release, {"numbers": "Some numbers"})
    assert spark.table("taken_gold.numbers").count() == 3


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("report refund_status", "Your return request is being reviewed"),
        ('report compare_reasons --set categories=["Kitchen","Toys"]', "kitchen"),
        ("metrics order_metrics --by order_day --measures total_revenue", "100.00"),
        ("lookup invoice_lookup --customer C1 --record-ref INV-2026-1", "Blue Kettle"),
    ],
)
def test_cli_commands_query_warehouse(refreshed, capsys, command, shown):
    main([*command.split(), "--data", refreshed.folder])
    assert shown in capsys.readouterr().out


def test_warehouse_can_be_attached_for_sql(refreshed, capsys):
    statement = """
        SELECT sum(total_invoices) + (SELECT max(line_total) FROM again_silver.order_items) AS answer
        FROM invoice_metrics(array('is_overdue', 'brand'))
    """
    main(["sql", statement, "--warehouse", refreshed.folder, "--name", "again"])
    assert "101.00" in capsys.readouterr().out
