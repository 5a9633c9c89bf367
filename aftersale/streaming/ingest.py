"""Load feed files into bronze tables.

Each feed streams from a file source to Spark's Parquet sink. The checkpoint tracks the files read and the sink's
metadata log tracks the files written, so a run can be interrupted at any point and restarted without losing or
duplicating rows. Both are stored inside the bronze release, so a full refresh resets data and checkpoints together by
starting a new release.
"""

from collections.abc import Collection, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from aftersale.operators.shapes import union_by_name
from aftersale.session import PARQUET_OPTIONS, run_concurrently
from aftersale.sources import files
from aftersale.sources.extract import raw_table_name, read_bronze
from aftersale.sources.feeds import FEEDS, Feed
from aftersale.sources.records import read_feed
from aftersale.sources.releases import Release
from aftersale.sources.warehouse import Warehouse

FILE_STREAM_OPTIONS = {
    # Commit a large backlog in multiple micro-batches, so a failure only requires reprocessing one.
    "maxFilesPerTrigger": "100000",
    # By default, Spark silently skips files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(**FILE_STREAM_OPTIONS)


def stream_extract(spark: SparkSession, extract: str, feed: Feed) -> DataFrame:
    """Stream a feed's bronze rows from an extract's existing and future Parquet files."""
    # Use a glob so the table can be a single file, a directory, or not exist yet.
    return (
        create_file_stream_reader(spark)
        .schema(feed.bronze_schema)
        .parquet(f"{extract}/{{{raw_table_name(feed)}}}")
    )


def stream_table(bronze: Release, table: str) -> DataFrame:
    """Stream rows from a bronze table as they are committed."""
    return (
        create_file_stream_reader(bronze.spark)
        .schema(bronze.schemas[table])
        .parquet(bronze.location(table))
    )


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all currently available data, checkpointing progress to ``checkpoint_path``."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(df: DataFrame, release: Release, table: str) -> None:
    """Append a stream's unprocessed rows to a table in the release."""
    writer = (
        df.writeStream.format("parquet")
        .options(**PARQUET_OPTIONS)
        .option("path", release.location(table))
    )
    run_available_now(writer, _checkpoint_path(release, table))
    release.schemas[table] = df.schema


def load_bronze(
    warehouse: Warehouse,
    landing: str | None = None,
    *,
    extract: str | None = None,
    feeds: Collection[str] = FEEDS,
    full_refresh: bool = False,
) -> Release:
    """Incrementally load new files into the bronze tables and publish the tables.

    ``landing`` contains CSV and JSON files. ``extract`` contains rows ingested elsewhere, which keep their original
    lineage. Files are tracked by path, so a file overwritten in place is only reprocessed by a ``full_refresh``, which
    reloads everything and replaces the old tables on success.
    """
    spark = warehouse.spark
    releases = warehouse.releases("bronze")
    # An extract may be loaded before the landing directory exists.
    inputs = _validate_input_paths(
        spark, landing, extract, landing_may_follow=bool(extract) and not full_refresh
    )
    current = None if full_refresh else releases.current()
    if current is not None and (
        current.facts != inputs or not set(feeds) <= set(current)
    ):
        raise ValueError(
            f"Bronze holds {', '.join(current)} from {current.facts}; only a full refresh can change that"
        )
    release = releases.draft() if current is None else current

    existing_tables = [release[name] for name in release] + (
        _read_extract_tables(spark, extract, feeds) if extract else []
    )
    ingested_at = next_ingestion_time(existing_tables) if landing else None

    def load_feed(name: str) -> None:
        sources = [stream_extract(spark, extract, FEEDS[name])] if extract else []
        if landing:
            landing_df = read_feed(
                create_file_stream_reader(spark), landing, FEEDS[name]
            )
            sources.append(landing_df.withColumn("ingested_at", lit(ingested_at)))
        append_stream(union_by_name(sources), release, name)

    run_concurrently(spark, load_feed, feeds)
    if current is None:
        release.seal(**inputs)
    warehouse.publish("bronze", release, {name: FEEDS[name].comment for name in feeds})
    return release


def count_loaded_batches(bronze: Release) -> dict[str, int]:
    """Return the number of committed batches per table. An unchanged count means the table's rows are unchanged."""

    def count_batches(table: str) -> int:
        commits = files.list_dir(
            bronze.spark, f"{_checkpoint_path(bronze, table)}/commits"
        )
        return max((int(name) + 1 for name in commits if name.isdigit()), default=0)

    return {table: count_batches(table) for table in bronze}


def read_without_load_timestamps(bronze: Release, feed: Feed) -> DataFrame:
    """Return a feed's rows with ``is_rescued`` and ``source_file``, omitting the load timestamps."""
    # JSON fields are unordered, so sort them by name.
    columns = feed.columns if feed.file_format == "csv" else sorted(feed.columns)
    return bronze[feed.name].select(
        *columns, col("_rescued_data").isNotNull().alias("is_rescued"), "source_file"
    )


def next_ingestion_time(tables: Collection[DataFrame]) -> datetime:
    """Return a run's ``ingested_at``: the current time, advanced past all loaded rows in case of clock skew."""
    now = datetime.now(UTC)
    if not tables:
        return now
    # Predicate pushdown uses Parquet statistics to skip files that contain only past timestamps.
    future_df = union_by_name(table.select("ingested_at") for table in tables).filter(
        col("ingested_at") >= now
    )
    clock_skew = future_df.agg(F.max("ingested_at") - lit(now)).first()[0]
    return now if clock_skew is None else now + clock_skew + timedelta.resolution


def _validate_input_paths(
    spark: SparkSession,
    landing: str | None,
    extract: str | None,
    landing_may_follow: bool,
) -> dict[str, str]:
    """Return absolute input paths, checking that they exist so a typo is not mistaken for an empty directory."""
    raw_paths = {"landing": landing, "extract": extract}
    inputs = {
        kind: files.qualify_path(spark, folder)
        for kind, folder in raw_paths.items()
        if folder
    }
    if not inputs:
        raise ValueError("Name a landing folder, an extract or both")
    for kind, folder in inputs.items():
        if not (
            files.exists(spark, folder) or (kind == "landing" and landing_may_follow)
        ):
            raise FileNotFoundError(f"The {kind} folder {folder} does not exist")
    return inputs


def _checkpoint_path(release: Release, table: str) -> str:
    return release.location(f"_progress/{table}")


def _read_extract_tables(
    spark: SparkSession, extract: str, feeds: Iterable[str]
) -> list[DataFrame]:
    existing_names = files.list_dir(spark, extract)
    tables = read_bronze(spark, extract)
    return [
        tables[name] for name in feeds if raw_table_name(FEEDS[name]) in existing_names
    ]
