"""Incrementally update silver customers between refreshes, handling late and out-of-order records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from aftersale.plans.silver.tables import SILVER_TABLES
from aftersale.streaming.shards import ShardedTables, process_new_batches

CUSTOMERS = SILVER_TABLES["customers"]

# Aim for about 1 GB per shard. The shard count is fixed when the table is created.
DEFAULT_SHARDS = 16


def upsert_customers(
    updates: DataFrame, folder: str, shards: int = DEFAULT_SHARDS
) -> None:
    """Upsert a stream of bronze customer rows into the table in ``folder``.

    Each micro-batch appends its latest version of each customer without reading stored rows, so its cost depends only
    on the batch size. The latest version is retained even if it fails a drop rule: it acts as a tombstone that removes
    the customer and takes precedence over older versions that arrive late.
    """

    def upsert_batch(batch: DataFrame, tables: ShardedTables) -> None:
        tables.append(CUSTOMERS.name, CUSTOMERS.candidates(batch), _shard_id(shards))

    process_new_batches(updates, folder, _describe_shard_layout(shards), upsert_batch)


def read_current_customers(
    spark: SparkSession, folder: str, as_of: datetime
) -> DataFrame:
    """Return the silver customers as of the last committed batch."""
    return CUSTOMERS.build(ShardedTables(spark, folder).read(CUSTOMERS.name), as_of)


def compact_customers(
    spark: SparkSession, folder: str, shards: int = DEFAULT_SHARDS
) -> None:
    """Compact the table to one version per customer to keep reads fast. Run this between upserts."""
    tables = ShardedTables(spark, folder)
    if tables.layout != _describe_shard_layout(shards):
        raise ValueError(
            f"{folder} is sharded by {tables.layout}, not by {_describe_shard_layout(shards)}"
        )
    tables.replace(
        CUSTOMERS.name,
        CUSTOMERS.candidates(tables.read(CUSTOMERS.name)),
        _shard_id(shards),
    )
    tables.commit(tables.last_batch, tables.layout)


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64(CUSTOMERS.key), lit(shards))


def _describe_shard_layout(shards: int) -> str:
    return f"{shards} hashes of {CUSTOMERS.key}"
