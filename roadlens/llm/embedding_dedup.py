"""Near-duplicate embeddings through a robust-pruned flat graph.

Vectors link when their cosine reaches a threshold. Equal vectors become one node.

1. The graph is built on overlapping shards and searched for every node
   (:mod:`roadlens.llm.vector_graph`). Links are verified in double precision.
2. An audit compares some nodes, chosen by a hash of their ids alone, with every
   vector, and measures which share of a node's links the search found.
3. If that is too little, the nodes are compared directly. A node can link into
   another shard only if some vector within the threshold is closer to that
   shard's centre than to the node's own; the angles tell when there is none, and
   such shards are left out. All others are compared, two at a time.

The graph takes time with the number of vectors times the size of a shard, the
direct comparison up to the square of the table.

A shard over the size limit is dealt into slices, and every two slices are a
task of their own, so a crowd of similar vectors never has to fit in one task.
Tasks return a count for each node and a spanning forest, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import table, written
from roadlens.llm.vector_graph import as_rows, forest, nearest_shards, search_graph, unit
from roadlens.operators.components import connected_components

#: Nodes in a shard of the graph, on average, and in any at most before it is dealt
#: into slices. Shards for direct comparison are three times as large on average.
SHARD, LARGEST_SHARD = 1_500, 6_000
#: Centres at least and at most, and the vectors from which they are found.
LEAST_CENTRES, MOST_CENTRES, CENTRE_SAMPLE = 12, 4_096, 20_000
#: Node pairs compared at once.
PAIRS = 1 << 20


def centres(sample: np.ndarray, count: int, rounds: int = 4) -> np.ndarray:
    """``count`` unit vectors spread over the sample by k-means."""
    chosen = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ chosen.T).argmax(axis=1)
        sums = np.zeros_like(chosen)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        chosen = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), chosen)
    return chosen


def reachable(vectors: np.ndarray, middle: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every unit vector, and for each centre whether a
    vector within the threshold can have that one as its nearest."""
    close = vectors @ middle.T
    home = close.argmax(axis=1)
    if threshold <= 0:
        return home, np.ones(close.shape, bool)
    # Vectors nearest to centre c lie on its side of the plane between c and
    # the home centre; the sine is how far a vector in range can be from here.
    squares = (middle**2).sum(axis=1)
    apart = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * middle @ middle.T))
    behind = close[np.arange(len(close)), home][:, None] - close
    return home, behind <= np.sqrt(max(0.0, 1 - threshold**2)) * apart[home] + 1e-6


def links_between(
    vectors: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """For every unit vector the copies that it links with, and the smallest
    position that it reaches, over links between positions ``left`` and
    ``right``. The two are equal or have nothing in common."""
    links, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    within = np.array_equal(left, right)
    others, step = vectors[right].T, max(1, PAIRS // max(1, len(right)))
    for start in range(0, len(left), step):
        part = left[start : start + step]
        a, b = np.nonzero(vectors[part] @ others >= threshold)
        a, b = part[a], right[b]
        a, b = a[a != b], b[a != b]
        np.add.at(links, a, copies[b])
        if not within:
            np.add.at(links, b, copies[a])
        a, b = root[a], root[b]
        if (new := a != b).any():
            root = forest(len(root), a[new], b[new])[root]
    return links, root


def _assigned(nodes: DataFrame, middle: np.ndarray, threshold: float) -> DataFrame:
    """Nodes with ``place``: the number of their shard, and of all shards in
    which they can have links."""
    shared = nodes.sparkSession.sparkContext.broadcast(middle)  # MOST_CENTRES rows at most

    @F.arrow_udf("shard int, others array<int>")
    def place(vectors: pa.Array) -> pa.Array:
        home, others = reachable(unit(as_rows(vectors)), shared.value, threshold)
        ends = np.concatenate(([0], np.cumsum(others.sum(axis=1)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.nonzero(others)[1].astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(home.astype(np.int32)), lists], ["shard", "others"])

    return nodes.withColumn("place", place("vector"))


def _tasks(assigned: DataFrame) -> DataFrame:
    """Each node once for every task that it belongs to: (a, b), two slices of
    shards. ``side`` tells which one the node is in, 0 if they are the same.
    Shards up to the limit have one slice."""
    members = assigned.select("node", "vector", "copies", "place.*")
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / LARGEST_SHARD).cast("int").alias("slices"))
    sizes = written(sizes, "embedding_shards")
    dealt = members.join(F.broadcast(sizes), "shard").withColumn("slice", F.pmod(F.hash("node"), F.col("slices")))
    met = dealt.drop("slices").withColumn("other", F.explode("others")).join(
        F.broadcast(sizes.withColumnRenamed("shard", "other")), "other"
    ).withColumn("other_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    own = F.struct("shard", "slice")
    met_slice = F.struct(F.col("other").alias("shard"), F.col("other_slice").alias("slice"))
    return met.select(
        "node", "vector", "copies", F.when(own == met_slice, 0).when(own < met_slice, 1).otherwise(2).alias("side"),
        F.least(own, met_slice).alias("a"), F.greatest(own, met_slice).alias("b"),
    )


def _linked(assigned: DataFrame, threshold: float) -> DataFrame:
    """``node, n_links, root`` for each task and node with links in it: links to
    other nodes, weighted by their copies, and the smallest node reached. Two
    nodes meet in one task only."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")  # so that the smallest position is the smallest node
        nodes, side = group["node"].to_numpy(), group["side"].to_numpy()
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        links, root = links_between(unit(as_rows(group["vector"])), group["copies"].to_numpy(), left, right, threshold)
        some = links > 0
        return pa.table({"node": nodes[some], "n_links": links[some], "root": nodes[root[some]]})

    return _tasks(assigned).groupBy("a", "b").applyInArrow(compare, "node bigint, n_links bigint, root bigint")


def _audit(nodes: DataFrame, found: DataFrame, threshold: float, audited: int) -> float:
    """The share of its links that the search found for a node, on average over
    those of ``audited`` nodes that have any; 1 if none has."""
    chosen = nodes.select("node", "vector").orderBy(F.xxhash64(F.lit("audit"), "node")).limit(audited)
    asked = chosen.join(found, "node", "left").select("node", "vector", F.coalesce("n_links", F.lit(0)).alias("n_links")).toArrow()
    ids, vectors = asked["node"].to_numpy(), unit(as_rows(asked["vector"]))
    shared = nodes.sparkSession.sparkContext.broadcast((ids, vectors))  # ``audited`` rows at most

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                close = vectors @ unit(as_rows(part.column("vector"))).T >= threshold
                close &= ids[:, None] != part.column("node").to_numpy()[None, :]
                total += close @ part.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["node", "links"])

    compared = nodes.select("node", "vector", "copies").mapInArrow(compare, "node bigint, links bigint")
    real = {node: links for node, links in compared.groupBy("node").agg(F.sum("links")).collect()}
    shares = [n / real[node] for node, n in zip(ids.tolist(), asked["n_links"].to_pylist()) if real[node]]
    return float(np.mean(shares)) if shares else 1.0


def _links(nodes: DataFrame, count: int, threshold: float, overlap: int, min_recall: float, audited: int) -> tuple[DataFrame, float]:
    """``node, n_links, root`` of all tasks over nodes of one length, and the
    share of links that they hold."""
    share = min(1.0, CENTRE_SAMPLE / count)
    drawn = nodes.where(F.pmod(F.xxhash64(F.lit("centres"), "node"), F.lit(1_000_000)) < round(share * 1e6))
    # Bounded by CENTRE_SAMPLE; one node at least, also if no hash is low enough.
    sample = unit(as_rows((drawn if drawn.head(1) else nodes.limit(1)).orderBy("node").select("vector").toArrow()["vector"]))
    most = min(MOST_CENTRES, max(1, len(sample) // 4))
    middle = centres(sample, min(most, -(-count * overlap // SHARD)))
    parts = written(search_graph(nearest_shards(nodes, middle, overlap), threshold, LARGEST_SHARD), "embedding_links")
    recall = _audit(nodes, parts.groupBy("node").agg(F.sum("n_links").alias("n_links")), threshold, audited)
    if recall >= min_recall:
        return parts, recall
    middle = centres(sample, min(most, max(LEAST_CENTRES, -(-count // (3 * SHARD)))))
    return written(_linked(written(_assigned(nodes, middle, threshold), "embedding_shares"), threshold), "embedding_links"), 1.0


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    overlap: int = 3,
    min_recall: float = 0.999,
    audited: int = 2_000,
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, how many other rows
    reach cosine ``threshold`` with it, ``component_id``, the smallest id
    reachable over links, ``kept``, whether that is its own, and ``recall``, the
    share of links found, as measured on ``audited`` vectors. Each vector is in
    ``overlap`` shards of the graph. Below ``min_recall``, vectors are compared
    directly instead, which finds every link.

    Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing, nor do rows without an id or vectors of different lengths;
    each length is a graph of its own. Repeated rows are copies of each other and
    link.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    nodes = written(
        keyed.where(F.col("vector").isNotNull()).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        "embedding_nodes",
    )
    length = F.size("vector")
    lengths = nodes.groupBy(length.alias("length")).agg(F.count("*").alias("nodes")).where("nodes > 1").collect()
    searched = [_links(nodes.where(length == n), count, threshold, overlap, min_recall, audited) for n, count in lengths]
    recall = min((share for _, share in searched), default=1.0)
    if searched:
        parts = reduce(DataFrame.unionByName, [found for found, _ in searched])
        found = parts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        edges = parts.where(F.col("node") != F.col("root")).select(F.col("node").alias("src"), F.col("root").alias("dst"))
        groups = connected_components(nodes, edges)
        labels = nodes.join(found, "node", "left").join(groups, "node").select(
            "vector", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component"
        )
    else:
        labels = nodes.select("vector", "copies", F.lit(0).alias("n_links"), F.col("node").alias("component"))
    labels = written(labels.withColumnRenamed("vector", "same"), "embedding_labels")
    joined = keyed.join(labels, F.col("vector") == F.col("same"), "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def embedding_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.9."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
