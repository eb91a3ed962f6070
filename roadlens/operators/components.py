"""Connected components of an undirected graph held as DataFrames.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014). Each step links every node
to the smallest node of a neighbourhood, so every component contracts to a
star centred on its smallest node within O(log^2 n) rounds, independent of
the graph's diameter. Road graphs are long chains, where plain min-label
propagation would need a round per link of the longest chain.

Each step is one map-side-combined ``min`` per node and one join of the edges
with those minima. Both are written to tables in the shared folder first, so
neither the plan nor Spark's size estimates grow with the rounds, and both
sides of the join are plain shuffles: a component's centre has an edge to each
member, and adaptive execution splits a skewed partition only in such a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import run_dir


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _edges_written(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The written edges and a summary that equal edge sets share."""
    table = _materialize(edges, path)
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return table, tuple(table.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _both_ways(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` in both directions, self loops dropped."""
    e = edges.where(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges once each, as (larger, smaller), self loops dropped."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest of ``u`` and its
    neighbours."""
    nb = _both_ways(edges)
    low = _materialize(nb.groupBy("a").agg(F.min("b").alias("m")), path)
    linked = nb.join(low, "a").where(F.col("b") > F.col("a"))
    return _canonical(linked.select(F.col("b").alias("a"), F.least(F.col("a"), F.col("m")).alias("b")))


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them. ``edges``
    run from the larger node to the smaller."""
    low = _materialize(edges.groupBy("a").agg(F.min("b").alias("m")), path)
    members = edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("a"), F.col("m").alias("b"))
    return _canonical(members.unionByName(own))


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``node, component``, where
    component is the smallest node of the component (by the column's
    ordering; strings compare in UTF-8 byte order). A node without edges is
    its own component. Steps repeat until the edges stop changing. They are
    written under ``work_dir`` (default: a new folder in the session's shared
    folder)."""
    work_dir = work_dir or run_dir(nodes.sparkSession, "components")
    current, summary = _edges_written(
        _canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))), f"{work_dir}/edges=0"
    )
    step, before = 0, None
    while summary[0] and summary != before:
        step, before = step + 1, summary
        large = _materialize(_large_star(current, f"{work_dir}/large_minima={step}"), f"{work_dir}/large={step}")
        current, summary = _edges_written(
            _small_star(large, f"{work_dir}/small_minima={step}"), f"{work_dir}/edges={step}"
        )
    # At the fixed point every edge joins a member (a) to its component's
    # smallest node (b); the smallest node itself has no edge to a smaller one.
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (
        nodes.select("node").distinct().join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
