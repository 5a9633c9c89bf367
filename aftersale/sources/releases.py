"""Atomically replace a set of tables without deleting existing data.

Overwriting Parquet in place exposes a partial table to readers if the job fails. Instead, each run writes to a new
versioned directory (a release) and commits it by adding a manifest. Readers use the latest committed release, so they
see all of a run's tables or none, and reports still reading the previous release are unaffected. A release store
supports only one writer at a time. Unchanged tables can remain in the directory of the release that wrote them.
"""

import json
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aftersale.session import PARQUET_OPTIONS, configure, run_concurrently
from aftersale.sources import files
from aftersale.tables import Tables

MANIFEST_FILE = "_manifest.json"


class Release(Mapping[str, DataFrame]):
    """The Parquet tables of one run, keyed by name, with run metadata in ``facts``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schemas: dict[str, StructType] = {}
        self.facts: dict[str, Any] = {}
        self.kept: dict[str, str] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Release":
        manifest = json.loads(files.read_text(spark, f"{path}/{MANIFEST_FILE}"))
        release = cls(spark, path)
        release.schemas = {
            name: StructType.fromJson(schema)
            for name, schema in manifest["tables"].items()
        }
        release.facts = manifest["facts"]
        release.kept = manifest.get("kept", {})
        return release

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.location(name))

    def __contains__(self, name: object) -> bool:
        return name in self.schemas

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.schemas))

    def __len__(self) -> int:
        return len(self.schemas)

    @property
    def version(self) -> str:
        return self.path.rpartition("/")[2]

    def origin(self, name: str) -> str:
        """Return the version of the release that wrote a table."""
        return self.kept.get(name, self.version)

    def location(self, name: str) -> str:
        return f"{self.path.removesuffix(self.version)}{self.origin(name)}/{name}"

    def keep(self, previous: "Release", names: Iterable[str]) -> None:
        """Reuse tables from an earlier release in the same store without copying them."""
        for name in names:
            self.kept[name], self.schemas[name] = (
                previous.origin(name),
                previous.schemas[name],
            )

    def write(self, tables: Tables, **options: str) -> "Release":
        """Write tables concurrently, skipping those reused from an earlier release.

        They are readable through this instance immediately, and by other readers after :meth:`seal` commits them.
        """

        def write_table(name: str) -> None:
            tables[name].write.options(**PARQUET_OPTIONS, **options).parquet(
                self.location(name)
            )
            self.schemas[name] = tables[name].schema

        run_concurrently(
            self.spark, write_table, [name for name in tables if name not in self.kept]
        )
        return self

    def seal(self, **facts: Any) -> "Release":
        self.facts = facts
        table_schemas = {
            name: schema.jsonValue() for name, schema in self.schemas.items()
        }
        manifest = {"facts": facts, "tables": table_schemas, "kept": self.kept}
        files.write_text_atomically(
            self.spark, f"{self.path}/{MANIFEST_FILE}", json.dumps(manifest)
        )
        return self


class ReleaseStore:
    """A directory of releases named ``v000001``, ``v000002`` and so on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = files.qualify_path(spark, folder)

    def versions(self) -> list[str]:
        """List all release versions, oldest first, including uncommitted ones."""
        names = [
            name
            for name in files.list_dir(self.spark, self.folder)
            if re.fullmatch(r"v\d+", name)
        ]
        return sorted(names, key=lambda name: int(name[1:]))

    def open(self, version: str) -> Release:
        return Release.open(self.spark, f"{self.folder}/{version}")

    def current(self) -> Release | None:
        for version in reversed(self.versions()):
            if files.exists(self.spark, f"{self.folder}/{version}/{MANIFEST_FILE}"):
                return self.open(version)
        return None

    def before(self, version: str, keep: Collection[str] = ()) -> list[str]:
        """Return the paths of releases older than ``version``, excluding the versions in ``keep``."""
        versions = self.versions()
        return [
            f"{self.folder}/{older}"
            for older in versions[: versions.index(version)]
            if older not in keep
        ]

    def draft(self) -> Release:
        """Create an empty release that is invisible to readers until it is committed."""
        next_version = (
            max((int(version[1:]) for version in self.versions()), default=0) + 1
        )
        release = Release(self.spark, f"{self.folder}/v{next_version:06d}")
        files.make_dir(self.spark, release.path)
        return release
