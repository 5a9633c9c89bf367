"""Utilities for the landing zone, the directory where raw feed files are delivered.

A feed's files can be at any depth under ``<landing>/<feed>/``. When deliveries are captured as a table of text lines
instead, :func:`write_landing_files` writes them to ``feed=<feed>/file=<name>@<part>/``. Each partition directory is
read as part of the source file it names, so no renaming is needed and multiple tasks can write a large file.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    replace,
    sequence,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from aftersale.operators.joins import join_lookup
from aftersale.session import materialize_to_parquet
from aftersale.sources import files
from aftersale.sources.feeds import CSV_FEEDS, FEEDS, Feed

LINES_PER_PART = 1_000_000

_FILE_PARTITION_PREFIX = "/file="


def feed_glob(landing: str, feed: Feed) -> str:
    """Return a glob for the feed's directory. Streaming from a glob yields no rows while the directory is missing."""
    return f"{landing}/{{{','.join(_feed_dir_names(feed))}}}"


def discover_feeds(spark: SparkSession, landing: str) -> dict[str, str]:
    """Map each feed that has a directory in the landing zone to its input path."""
    existing_dirs = files.list_dir(spark, landing)
    paths = {}
    for name, feed in FEEDS.items():
        if folders := [
            folder for folder in _feed_dir_names(feed) if folder in existing_dirs
        ]:
            paths[name] = (
                f"{landing}/{folders[0]}"
                if len(folders) == 1
                else feed_glob(landing, feed)
            )
    return paths


def is_non_blank(line_col: str) -> Column:
    """Return a predicate that excludes blank lines, which no feed treats as records."""
    return col(line_col).rlike(r"\S")


def lineage_columns() -> list[Column]:
    """Return the ``source_file`` and ``file_mod_time`` columns for rows read directly from a file source."""
    path = col("_metadata.file_path")
    encoded_name = substring_index(
        substring_index(path, _FILE_PARTITION_PREFIX, -1), "@", 1
    )
    # Spark reports paths as URIs. Directory names are encoded twice more: by write_landing_files and by partitionBy.
    file_name = when(
        path.contains(_FILE_PARTITION_PREFIX), _unescape(encoded_name, 3)
    ).otherwise(_unescape(col("_metadata.file_name"), 1))
    return [
        file_name.alias("source_file"),
        col("_metadata.file_modification_time").alias("file_mod_time"),
    ]


def write_landing_files(
    lines: DataFrame,
    landing: str,
    feeds: Collection[str] = FEEDS,
    compression: str = "none",
) -> None:
    """Write rows of ``feed``, ``file_name``, ``line_id`` and ``line_text`` as files in a new landing zone.

    Files with more than ``LINES_PER_PART`` lines are split across tasks, and each CSV part starts with the header.
    """
    file_keys = ["feed", "file_name"]
    records = lines.filter(col("feed").isin(*feeds) & is_non_blank("line_text"))
    file_stats = records.groupBy(file_keys).agg(
        F.min("line_id").alias("first_line"),
        ceil(count("*") / LINES_PER_PART).alias("parts"),
    )
    is_header = col("feed").isin(CSV_FEEDS) & (col("line_id") == col("first_line"))
    hashed_part = array(pmod(xxhash64("line_id"), "parts"))
    part_ids = when(is_header, sequence(lit(0), col("parts") - 1)).otherwise(
        hashed_part
    )
    # Some file systems do not support non-ASCII names.
    encoded_name = replace(url_encode("file_name"), lit("+"), lit("%20"))
    # Materialize the file stats so Spark knows their size and can broadcast them instead of shuffling the lines.
    (
        join_lookup(records, materialize_to_parquet(file_stats), file_keys)
        .withColumn("part", explode(part_ids))
        .select(
            "feed",
            concat_ws("@", encoded_name, "part").alias("file"),
            "line_id",
            "line_text",
        )
        .repartition("feed", "file")
        .sortWithinPartitions("feed", "file", "line_id")
        .drop("line_id")
        .write.partitionBy("feed", "file")
        .text(landing, compression=compression)
    )


def _feed_dir_names(feed: Feed) -> tuple[str, str]:
    return feed.name, f"feed={feed.name}"


def _unescape(text: Column, num_passes: int) -> Column:
    decoded = text
    for _ in range(num_passes):
        decoded = url_decode(replace(decoded, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
