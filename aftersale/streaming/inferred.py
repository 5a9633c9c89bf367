"""Load feeds with schema inference, to explore a new source's files before declaring a schema."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from aftersale.operators.shapes import empty_dataframe, select_columns, union_by_name
from aftersale.session import run_concurrently
from aftersale.sources.feeds import FEEDS
from aftersale.sources.inference import (
    OTHER_FIELDS_COLUMN,
    UntypedFeed,
    choose_columns,
    profile_fields,
    apply_inferred_schema,
)
from aftersale.sources.landing import discover_feeds
from aftersale.sources.releases import Release, ReleaseStore
from aftersale.sources.warehouse import Warehouse
from aftersale.streaming.ingest import (
    append_stream,
    create_file_stream_reader,
    next_ingestion_time,
)

LAYER = "bronze_inferred"


def load_inferred(warehouse: Warehouse, landing: str, width: int = 500) -> Release:
    """Infer the schema of each feed in the landing zone and incrementally load its new files.

    Stored rows cannot change type, so if new files change any feed's schema, all files are reloaded into new tables
    that replace the old ones. Up to ``width`` fields per feed get typed columns. Any overflow fields are stored as
    name/value strings in one additional column and are profiled like the rest.
    """
    spark = warehouse.spark
    releases = warehouse.releases(LAYER)
    feed_paths = discover_feeds(spark, landing)
    feeds = run_concurrently(
        spark,
        lambda name: UntypedFeed(spark, feed_paths[name], FEEDS[name]),
        feed_paths,
    )
    profile = profile_fields(spark, feeds)
    schemas = choose_columns(profile, feeds, width)

    metadata = {
        name: [asdict(column) for column in columns]
        for name, columns in schemas.items()
    }
    current = releases.current()
    schemas_unchanged = current is not None and current.facts == metadata
    release = current if schemas_unchanged else releases.draft()
    ingested_at = next_ingestion_time(list(release.values()))

    def load_feed(name: str) -> None:
        df = apply_inferred_schema(
            feeds[name].records(create_file_stream_reader(spark)), schemas[name]
        )
        append_stream(df.withColumn("ingested_at", lit(ingested_at)), release, name)

    run_concurrently(spark, load_feed, feed_paths)
    if any(len(columns) == width for columns in schemas.values()):
        is_typed = (
            when(col("feed") == name, col("name").isin([c.name for c in schemas[name]]))
            for name in schemas
        )
        overflow_fields = profile.filter(~coalesce(*is_typed))
        overflow_profile = select_columns(
            overflow_fields,
            "feed",
            "filled_rows",
            column_name="name",
            value_kind="kind",
        )
        _get_other_fields_store(release).draft().write(
            {"profile": overflow_profile}
        ).seal()
    if not schemas_unchanged:
        release.seal(**metadata)
    warehouse.publish(
        LAYER,
        release,
        {name: f"{FEEDS[name].comment}, with inferred columns" for name in feed_paths},
    )
    return release


def describe_columns(release: Release) -> DataFrame:
    """Profile the stored columns of a :func:`load_inferred` release.

    The result has ``feed``, ``column_name``, ``value_kind`` and ``filled_rows`` (the non-null count).
    """

    def describe_feed(feed: str, columns: Sequence[Mapping[str, str]]) -> DataFrame:
        stats = (
            struct(
                lit(column["name"]).alias("column_name"),
                lit(column["kind"]).alias("value_kind"),
                count(column["stored_name"]).alias("filled_rows"),
            )
            for column in columns
        )
        return (
            release[feed]
            .agg(array(*stats).alias("all"))
            .select(lit(feed).alias("feed"), inline("all"))
        )

    empty_df = empty_dataframe(
        release.spark,
        "feed string, column_name string, value_kind string, filled_rows bigint",
    )
    typed_profiles = (
        describe_feed(feed, columns)
        for feed, columns in release.facts.items()
        if columns
    )
    return union_by_name(
        [
            empty_df,
            *typed_profiles,
            *(_get_other_fields_store(release).current() or {}).values(),
        ]
    )


def _get_other_fields_store(release: Release) -> ReleaseStore:
    """Return the store holding the profile of overflow fields (those without a typed column) as of the last load."""
    return ReleaseStore(release.spark, release.location(OTHER_FIELDS_COLUMN))
