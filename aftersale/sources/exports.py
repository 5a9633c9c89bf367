"""Export tables to other systems as CSV or JSON Lines files that round-trip without loss.

An export directory holds versioned releases, like a warehouse layer. Each export atomically replaces the files that
readers see and leaves any other contents of the directory untouched.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size
from pyspark.sql.types import StructType

from aftersale.sources.records import CSV_DIALECT
from aftersale.sources.releases import ReleaseStore

# Multiline CSV is not splittable on read, so limit the size of each file.
RECORDS_PER_FILE = 1_000_000

# An explicit line separator keeps the parser from normalising the line breaks inside fields.
_CSV_OPTIONS = CSV_DIALECT | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILES_DIR = "files"


def write_csv(rows: DataFrame, folder: str) -> str:
    """Export UTF-8 CSV files with headers and return the output path. Nulls and empty strings become empty fields."""
    return _replace(
        rows.sparkSession,
        folder,
        rows.write.format("csv").options(**_CSV_OPTIONS, emptyValue=""),
    )


def write_json_lines(rows: DataFrame, folder: str) -> str:
    """Export one JSON object per line, including null fields, and return the output path."""
    return _replace(
        rows.sparkSession,
        folder,
        rows.write.format("json").option("ignoreNullFields", False),
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).csv(
        _get_current_export_path(spark, folder), schema, multiLine=True, mode="FAILFAST"
    )


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current export, adding a ``field_count`` column with the number of fields on each line."""
    lines_df = spark.read.text(_get_current_export_path(spark, folder))
    return lines_df.select(
        from_json("value", schema, {"mode": "FAILFAST"}).alias("row"),
        size(json_object_keys("value")).alias("field_count"),
    ).select("row.*", "field_count")


def _replace(spark: SparkSession, folder: str, writer: DataFrameWriter) -> str:
    release = ReleaseStore(spark, folder).draft()
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).save(
        release.location(_FILES_DIR)
    )
    return release.seal().location(_FILES_DIR)


def _get_current_export_path(spark: SparkSession, folder: str) -> str:
    release = ReleaseStore(spark, folder).current()
    if release is None:
        raise FileNotFoundError(f"Nothing has been exported to {folder}")
    return release.location(_FILES_DIR)
