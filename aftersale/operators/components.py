"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and
each iteration roughly halves the longest chain. A node's neighbours are never collected in one task: their minimum is
aggregated and joined back. Converged components are excluded from later iterations, so one long chain does not force
them to be reprocessed. Before each iteration, tasks contract the edges in chunks of bounded size. The task count
scales with the remaining edges, so the final chunk converges in one step regardless of the session's partition count.
"""

from collections.abc import Iterator
from itertools import chain, count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    least,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from aftersale.operators.joins import join_lookup
from aftersale.operators.shapes import select_columns, union_by_name
from aftersale.session import new_staging_path


def connected_components(edges: DataFrame, chunk_edges: int = 200_000) -> DataFrame:
    """Label each ``node`` of an undirected graph with the minimum node of its ``component``.

    ``edges`` has two columns, one per endpoint. Self-loops and edges with a null endpoint are ignored, so only nodes
    with a neighbour appear. ``chunk_edges`` caps the edges a task holds in memory and does not affect the result.
    """
    spark = edges.sparkSession
    staging_dir = new_staging_path(spark, "components")
    step_counter = count()

    def materialize(df: DataFrame) -> DataFrame:
        # A checkpoint would retain the size estimate of its joins, which compounds across iterations.
        path = f"{staging_dir}/{next(step_counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # From here on, every edge is directed from the larger node to a smaller parent.
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("parent"),
    ]
    active_edges = materialize(edges.select(endpoints).where("node <> parent"))
    converged_stars = []
    while num_chunks := -(-active_edges.count() // chunk_edges):
        active_edges = materialize(
            _contract_chunks(active_edges.coalesce(num_chunks), chunk_edges)
        )
        if (
            num_chunks == 1
            or (
                unconverged := materialize(_find_unconverged_parents(active_edges))
            ).isEmpty()
        ):
            break
        converged_stars.append(active_edges.join(unconverged, "parent", "left_anti"))
        active_edges = materialize(
            _small_star(_large_star(active_edges.join(unconverged, "parent")))
        )
    members = union_by_name([*converged_stars, active_edges])
    roots = select_columns(members, node="parent", component="parent").distinct()
    return union_by_name([select_columns(members, "node", component="parent"), roots])


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the parents that are not yet the centre of a star. In a star, every child has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), bool_or(col("side") == 0).alias("is_child")
    )
    unconverged_edges = join_lookup(
        edges, degrees.where("is_child AND edges > 1"), "node"
    )
    return unconverged_edges.select(
        explode(array("node", "parent")).alias("parent")
    ).distinct()


def _contract_chunks(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Use union-find to replace each chunk of edges with stars that connect the same nodes."""
    schema = to_arrow_schema(edges.schema)

    # Nested so that it is pickled by value and the executors do not need this library installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        edge_iter = (
            edge
            for batch in batches
            for edge in zip(*batch.to_pydict().values(), strict=True)
        )
        for first_edge in edge_iter:
            parents.clear()
            for edge in chain([first_edge], islice(edge_iter, chunk_edges - 1)):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            yield pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

    return edges.mapInArrow(contract_partition, edges.schema)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: reconnect each node's children to that node's minimum parent."""
    joined = join_lookup(
        edges,
        select_columns(_get_min_parents(edges), "least", parent="node"),
        "parent",
        "left",
    )
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: reconnect each node and its other parents to that node's minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_lookup(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()
