"""Storage layout and Spark catalog registration for the warehouse layers."""

import logging
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aftersale.session import configure, new_staging_path, run_concurrently
from aftersale.sources.glossary import with_comments
from aftersale.sources.releases import Release, ReleaseStore

log = logging.getLogger(__name__)


class Warehouse:
    """A directory containing each layer's releases. Tables are published as ``<name>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, folder: str, name: str = "shop"):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} cannot start the name of a namespace")
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")
        self.name = name

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse with its own namespaces in the shared staging directory."""
        folder = new_staging_path(spark, "trial")
        return cls(spark, folder, f"trial_{folder[-12:]}")

    def releases(self, layer: str) -> ReleaseStore:
        return ReleaseStore(self.spark, f"{self.folder}/{layer}")

    def read(self, layer: str) -> Release:
        """Return the layer's current release."""
        release = self.releases(layer).current()
        if release is None:
            raise FileNotFoundError(f"{self.folder} has no {layer} tables yet")
        return release

    def namespace(self, layer: str) -> str:
        """Create the layer's namespace if it does not exist and return its name."""
        namespace = f"{self.name}_{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION :folder",
            {"folder": self.releases(layer).folder},
        )
        return namespace

    def publish(
        self, layer: str, release: Release, comments: Mapping[str, str]
    ) -> None:
        """Register a release's tables in the catalog. ``comments`` maps each table to publish to its description."""
        namespace = self.namespace(layer)

        def publish_table(name: str) -> None:
            schema = with_comments(layer, name, release.schemas[name])
            self._register(
                f"{namespace}.{name}", release.location(name), schema, comments[name]
            )

        run_concurrently(self.spark, publish_table, comments)
        log.info("Published %s from %s", namespace, release.path)

    def _register(
        self, table: str, location: str, schema: StructType, comment: str
    ) -> None:
        """Create or replace an external table.

        If the definition is unchanged, only the location is updated, so the table stays available to queries.
        """
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            existing = catalog.getTable(table)
            # Dropping an external table preserves its files. Other table types were not published by a warehouse.
            if existing.tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and was not published from a warehouse; choose another name"
                )
            columns = [
                (
                    field.name,
                    field.dataType.simpleString(),
                    field.metadata.get("comment"),
                )
                for field in schema
            ]
            if (
                existing.description == comment
                and self.spark.sql(f"DESCRIBE TABLE {table}").collect() == columns
            ):
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :location",
                    {"location": location},
                )
                return
            self.spark.sql(f"DROP TABLE {table}")
        catalog.createTable(table, location, "parquet", schema, comment)
