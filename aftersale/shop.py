"""A point-in-time snapshot of the shop's bronze, silver and gold layers."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from aftersale.functions.periods import to_utc
from aftersale.plans.gold.tables import build_gold
from aftersale.plans.silver.tables import build_silver
from aftersale.sources.extract import read_bronze
from aftersale.sources.warehouse import Warehouse
from aftersale.tables import Tables

# The as-of date for reports on an extract. The session config overrides the default.
AS_OF_CONF_KEY = "spark.aftersale.asOf"
DEFAULT_AS_OF = datetime(2026, 4, 17, tzinfo=UTC)


@dataclass(frozen=True)
class Shop:
    """Bronze, silver and gold tables, materialized or lazy, and their as-of timestamp."""

    bronze: Tables
    silver: Tables
    gold: Tables
    as_of: datetime

    @property
    def layers(self) -> dict[str, Tables]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    @classmethod
    def from_bronze(cls, bronze: Tables, as_of: datetime) -> "Shop":
        """Build silver and gold as lazy plans, so that Spark computes only what a report needs."""
        silver = build_silver(bronze, as_of)
        return cls(bronze, silver, build_gold(silver), to_utc(as_of))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Shop":
        """Load the current gold tables and their upstream releases. The snapshot is consistent even during a refresh."""
        gold = warehouse.read("gold")
        silver = warehouse.releases("silver").open(gold.facts["silver"])
        if "extract" in silver.facts:
            bronze = read_bronze(warehouse.spark, silver.facts["extract"])
        else:
            bronze = warehouse.releases("bronze").open(silver.facts["bronze"])
        return cls(bronze, silver, gold, datetime.fromisoformat(silver.facts["as_of"]))


def get_as_of_time(spark: SparkSession) -> datetime:
    """Return the as-of timestamp for reports on an extract, which does not record its own extraction time."""
    configured_as_of = spark.conf.get(AS_OF_CONF_KEY, None)
    return (
        to_utc(datetime.fromisoformat(configured_as_of))
        if configured_as_of
        else DEFAULT_AS_OF
    )


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Load the shop from ``data_dir``, which is either a refreshed warehouse or an extract of bronze tables."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.releases("gold").versions():
        return Shop.from_warehouse(warehouse)
    return Shop.from_bronze(read_bronze(spark, data_dir), get_as_of_time(spark))
