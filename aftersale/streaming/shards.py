"""Sharded tables for streaming updates, where each micro-batch rewrites only the affected shards.

Each batch writes its shards to a new release and commits it with the batch ID and all active shard directories.
Partially written batches are never visible, and committed batches that Spark replays after a restart are skipped.
"""

from collections.abc import Callable, Collection
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession

from aftersale.operators.shapes import empty_dataframe
from aftersale.sources import files
from aftersale.sources.releases import Release, ReleaseStore
from aftersale.streaming.ingest import run_available_now


class ShardedTables:
    """A snapshot of a directory's tables as of the last committed batch, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self._releases = ReleaseStore(spark, folder)
        self._draft: Release | None = None
        current = self._releases.current()
        self._schemas = {} if current is None else current.schemas
        metadata = {} if current is None else current.facts
        self._folders: dict[str, dict[str, list[str]]] = metadata.get("folders", {})
        self.last_batch: int = metadata.get("batch", -1)
        self.layout: str | None = metadata.get("layout")

    def __contains__(self, table: str) -> bool:
        return table in self._schemas

    def read(self, table: str, shards: Collection[int] | None = None) -> DataFrame:
        """Read the given shards of a table, or all shards by default."""
        if table not in self:
            raise FileNotFoundError(
                f"No batch has reached {table} in {self._releases.folder} yet"
            )
        shard_dirs = self._folders[table]
        spark = self._releases.spark
        shard_ids = shard_dirs if shards is None else map(str, shards)
        paths = [
            f"{self._releases.folder}/{folder}"
            for shard_id in shard_ids
            for folder in shard_dirs.get(shard_id, [])
        ]
        schema = self._schemas[table]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def append(self, table: str, df: DataFrame, shard_expr: Column) -> list[int]:
        """Append rows to the shards given by the integer expression ``shard_expr`` and return those shard IDs."""
        shard_dirs = self._write(table, df, shard_expr)
        for shard_id, folder in shard_dirs.items():
            self._folders[table].setdefault(shard_id, []).append(folder)
        return [int(shard_id) for shard_id in shard_dirs]

    def replace(self, table: str, df: DataFrame, shard_expr: Column) -> None:
        """Overwrite the shards that have rows in ``df``, leaving the others unchanged."""
        shard_dirs = self._write(table, df, shard_expr)
        self._folders[table].update(
            {shard_id: [folder] for shard_id, folder in shard_dirs.items()}
        )

    def superseded(self) -> list[str]:
        """Return the paths of older releases with no active shards, which can be deleted once their readers finish."""
        active_versions = {
            folder.partition("/")[0]
            for shards in self._folders.values()
            for folder in chain(*shards.values())
        }
        current = self._releases.current()
        return (
            []
            if current is None
            else self._releases.before(current.version, keep=active_versions)
        )

    def commit(self, batch_id: int, layout: str) -> None:
        release = self._release()
        release.schemas = self._schemas
        release.seal(batch=batch_id, layout=layout, folders=self._folders)

    def _release(self) -> Release:
        if self._draft is None:
            self._draft = self._releases.draft()
        return self._draft

    def _write(self, table: str, df: DataFrame, shard_expr: Column) -> dict[str, str]:
        release = self._release()
        # Rebalance so small shards produce a single file and large shards are split across tasks.
        df.withColumn("shard", shard_expr).hint("rebalance", "shard").write.parquet(
            release.location(table), partitionBy="shard"
        )
        self._schemas[table] = df.schema
        self._folders.setdefault(table, {})
        partitions = (
            name
            for name in files.list_dir(release.spark, release.location(table))
            if name.startswith("shard=")
        )
        return {
            name.removeprefix("shard="): f"{release.version}/{table}/{name}"
            for name in partitions
        }


def process_new_batches(
    df: DataFrame,
    folder: str,
    layout: str,
    update_fn: Callable[[DataFrame, ShardedTables], None],
) -> None:
    """Apply ``update_fn`` once to each micro-batch not yet committed to the tables in ``folder``.

    ``layout`` describes how rows are assigned to shards. It must not change for the lifetime of the tables.
    """
    stored_layout = ShardedTables(df.sparkSession, folder).layout
    if stored_layout not in (None, layout):
        raise ValueError(f"{folder} is sharded by {stored_layout}, not by {layout}")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = ShardedTables(batch.sparkSession, folder)
        if batch_id > tables.last_batch:
            update_fn(batch, tables)
            tables.commit(batch_id, layout)

    run_available_now(df.writeStream.foreachBatch(process_batch), f"{folder}/_progress")
