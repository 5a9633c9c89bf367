"""Account for every bronze row that does not reach silver.

Counts come from separate queries rather than metrics collected during the write, because a task retried after
executor loss may double-count those metrics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json

from aftersale.operators.expectations import count_rule_results, passes_all, quarantine
from aftersale.operators.shapes import union_by_name
from aftersale.plans.silver.tables import SILVER_TABLES, SilverTable
from aftersale.sources.feeds import FEEDS
from aftersale.tables import Tables


def count_expectation_results(bronze: Tables) -> DataFrame:
    """Count passed and failed rows per table and drop rule. Each rule is evaluated independently on every row."""
    return union_by_name(
        count_rule_results(table.candidates(bronze[table.feed]), table.rules).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in SILVER_TABLES.items()
    )


def quarantined_rows(bronze: Tables) -> DataFrame:
    """Return each dropped row as JSON, with its failed rules and source file, so it can be fixed upstream."""
    return union_by_name(
        quarantine(table.candidates(bronze[table.feed]), table.rules).select(
            lit(name).alias("table_name"),
            col(table.key).alias("record_id"),
            "failed_rules",
            "source_file",
            "ingested_at",
            to_json(struct(*FEEDS[table.feed].columns)).alias("record"),
        )
        for name, table in SILVER_TABLES.items()
    )


def reconcile_silver(bronze: Tables, silver: Tables) -> DataFrame:
    """Count raw, superseded, dropped and stored rows per table.

    Stored rows are counted in ``silver`` and the rest in ``bronze``, so counts reconcile only if the layers are in sync.
    """
    outcomes = union_by_name(
        _count_row_outcomes(table, bronze[table.feed], silver[name])
        for name, table in SILVER_TABLES.items()
    )
    return outcomes.groupBy("table_name").agg(
        F.sum("raw").alias("raw_rows"),
        (F.sum("raw") - F.sum("judged")).alias("superseded_rows"),
        F.sum("dropped").alias("dropped_rows"),
        F.sum("stored").alias("row_count"),
    )


def _count_row_outcomes(
    table: SilverTable, bronze_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    row_count = count("*")
    validation_aggs = [
        row_count.alias("judged"),
        count_if(~passes_all(table.rules)).alias("dropped"),
    ]
    if table.version_order:
        counts = [
            bronze_df.agg(row_count.alias("raw")),
            table.candidates(bronze_df).agg(*validation_aggs),
        ]
    else:
        counts = [bronze_df.agg(row_count.alias("raw"), *validation_aggs)]
    return union_by_name(
        [*counts, silver_df.agg(row_count.alias("stored"))]
    ).withColumn("table_name", lit(table.name))
