"""Spark session configuration and helpers for materializing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

PARQUET_OPTIONS = {"compression": "zstd"}

# Each default applies only if the session has not already set the key.
RUNTIME_DEFAULTS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default a partition must be 5 times the median and 256 MB to be split, which leaves stragglers in smaller jobs.
    # This does not over-partition large jobs: a split is never smaller than the job's mean partition size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Unlike INT96, these timestamps get Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These take effect only when the session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the library. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("aftersale").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply runtime defaults to a session. Day and month boundaries use UTC, so the time zone is always overridden."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would be a different disk on each
    machine, so the setting is required there.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aftersale-"))
    return spark.sparkContext.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back. The files are not cleaned up.

    Compared with the row-based output of :func:`checkpoint`, Parquet files are smaller, support column pruning, and
    give Spark accurate size statistics for join planning.
    """
    staging_path = new_staging_path(df.sparkSession, "rows")
    df.write.options(**PARQUET_OPTIONS).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], table_names: Iterable[str]
) -> dict[str, Result]:
    """Run one Spark action per table concurrently, so that small tables don't leave the cluster idle.

    All actions finish before the first failure is raised. They inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in table_names
        }
    return {name: future.result() for name, future in futures.items()}
