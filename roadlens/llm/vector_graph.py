"""A robust-pruned flat graph over unit vectors, built and searched in shards.

Each vector belongs to the nearest few of a set of centres, so that neighbours
share a shard although shards differ. Every shard links its vectors to close ones
and prunes them: a neighbour goes when a kept one is clearly closer to it. What
stays leads in all directions. Groups that are tighter than a neighbour list is
long would be islands; they are connected through their medoids.

A vector's lists from all its shards are united. Then every vector searches its
shards greedily over the united lists, from the shard's medoid and its own place,
and expands around what it finds in range until nothing more turns up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import written

#: Neighbours considered and kept when pruning, and the slack in doing so.
CONSIDERED, KEPT, ALPHA = 48, 16, 1.2
#: Width of the greedy search, and how far outside the range it expands.
BEAM, SLACK = 8, 0.05
#: Node pairs whose vectors are gathered at once.
PAIRS = 1 << 15


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines_of(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the unit vectors at positions ``a`` and ``b``, pair by pair."""
    found = np.empty(len(a))
    for start in range(0, len(a), PAIRS):
        part = slice(start, start + PAIRS)
        found[part] = np.einsum("nd,nd->n", vectors[a[part]], vectors[b[part]])
    return found


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over edges a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def as_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix of vectors of one length."""
    return np.array(column.to_pylist(), np.float64)


def pruned_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every unit vector, ``KEPT`` columns, -1 where there are
    fewer: the closest first, each dropping those clearly closer to it."""
    n = len(vectors)
    considered = min(CONSIDERED, n - 1)
    graph = np.full((n, KEPT), -1, np.int32)
    if considered < 1:
        return graph
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -2
        near_ids = np.argpartition(-near, considered - 1, axis=1)[:, :considered]
        similar = np.take_along_axis(near, near_ids, axis=1)
        order = np.argsort(-similar, axis=1, kind="stable")
        near_ids, similar = np.take_along_axis(near_ids, order, axis=1), np.take_along_axis(similar, order, axis=1)
        others, left = vectors[near_ids], np.ones(near_ids.shape, bool)
        for column in range(KEPT):
            first, some = left.argmax(axis=1), left.any(axis=1)
            graph[rows, column] = np.where(some, near_ids[np.arange(len(rows)), first], -1)
            between = np.einsum("nkd,nd->nk", others, others[np.arange(len(rows)), first])
            left &= ALPHA * (1 - between) > 1 - similar
            left[np.arange(len(rows)), first] = False
    return graph


def connected_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the edges of one connected graph over the unit vectors: the
    pruned lists, and where these leave islands, an edge from every vector to its
    island's medoid and a graph of the same kind over the medoids."""
    graph = pruned_graph(vectors)
    a, column = np.nonzero(graph >= 0)
    b = graph[a, column]
    _, island = np.unique(forest(len(vectors), a, b), return_inverse=True)
    islands = int(island.max(initial=0)) + 1
    if islands == 1:
        return a, b
    middle = np.zeros((islands, vectors.shape[1]))
    np.add.at(middle, island, vectors)
    order = np.lexsort((-np.einsum("nd,nd->n", vectors, middle[island]), island))
    medoids = order[np.searchsorted(island[order], np.arange(islands))]
    everyone = np.arange(len(vectors))
    inner = everyone != medoids[island]
    up, down = connected_graph(vectors[medoids])
    return (
        np.concatenate((a, everyone[inner], medoids[up])),
        np.concatenate((b, medoids[island][inner], medoids[down])),
    )


def search_range(vectors: np.ndarray, graph: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of nodes whose cosine reaches ``threshold``, found
    by searching the graph for every node."""
    n, everyone = len(vectors), np.arange(len(vectors))
    visited = np.zeros((n, n), bool)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    beam = np.stack((everyone, np.full(n, medoid)), axis=1)
    similar = np.stack((np.ones(n), vectors @ vectors[medoid]), axis=1)
    is_open = np.ones(beam.shape, bool)
    visited[everyone, everyone] = visited[everyone, medoid] = True
    queries, found = [everyone], [everyone]
    in_range = similar[:, 1] >= threshold - SLACK
    queries.append(everyone[in_range]), found.append(np.full(in_range.sum(), medoid))

    def visit(rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """New pairs of queries and the nodes' neighbours, and their cosines."""
        after = graph[nodes]
        who = np.repeat(rows, after.shape[1])
        after = after.ravel()
        new = (after >= 0) & ~visited[who, after]
        who, after = np.divmod(np.unique(who[new].astype(np.int64) * n + after[new]), n)
        visited[who, after] = True
        return who, after, cosines_of(vectors, who, after)

    while (searching := is_open.any(axis=1)).any():
        rows = np.flatnonzero(searching)
        best = np.where(is_open[rows], similar[rows], -2).argmax(axis=1)
        is_open[rows, best] = False
        who, nodes, cosines = visit(rows, beam[rows, best])
        close = cosines >= threshold - SLACK
        queries.append(who[close]), found.append(nodes[close])
        # Each query's new nodes side by side, to merge them with its beam.
        place = np.arange(len(who)) - np.searchsorted(who, who)
        width = int(place.max(initial=-1)) + 1
        new_nodes, new_similar = np.zeros((n, width), np.int64), np.full((n, width), -2.0)
        new_nodes[who, place], new_similar[who, place] = nodes, cosines
        beam = np.concatenate((beam, new_nodes), axis=1)
        similar = np.concatenate((similar, new_similar), axis=1)
        is_open = np.concatenate((is_open, new_similar > -2), axis=1)
        keep = np.argsort(-similar, axis=1, kind="stable")[:, :BEAM]
        beam, similar, is_open = (np.take_along_axis(x, keep, axis=1) for x in (beam, similar, is_open))

    step = max(1, 8 * PAIRS // graph.shape[1])
    waiting = list(zip(queries, found))
    while waiting:
        rows, nodes = waiting.pop()
        for start in range(0, len(rows), step):
            who, after, cosines = visit(rows[start : start + step], nodes[start : start + step])
            close = cosines >= threshold - SLACK
            if close.any():
                queries.append(who[close]), found.append(after[close])
                waiting.append((who[close], after[close]))
    return np.concatenate(queries), np.concatenate(found)


def nearest_shards(nodes: DataFrame, middle: np.ndarray, shards: int) -> DataFrame:
    """Nodes with ``shards``, the numbers of their nearest centres."""
    shared = nodes.sparkSession.sparkContext.broadcast(middle)  # MOST_CENTRES rows at most

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        close = unit(as_rows(vectors)) @ shared.value.T
        count = min(shards, close.shape[1])
        return pa.array(np.sort(np.argpartition(-close, count - 1, axis=1)[:, :count], axis=1).astype(np.int32).tolist(), pa.list_(pa.int32()))

    return nodes.withColumn("shards", nearest("vector"))


def _tasks(assigned: DataFrame, largest: int) -> DataFrame:
    """Each node once for every task that it belongs to: (shard, a, b), two
    slices of a shard. Shards of up to ``largest`` nodes have one slice."""
    members = assigned.select("*", F.explode("shards").alias("shard"))
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / largest).cast("int").alias("slices"))
    sizes = written(sizes, "embedding_shards")  # a row for each centre
    dealt = members.join(F.broadcast(sizes), "shard").withColumn("slice", F.pmod(F.hash("node"), F.col("slices")))
    others = F.sequence(F.lit(0), F.col("slices") - 1)
    return dealt.withColumn("other", F.explode(others)).withColumns(
        {"a": F.least("slice", "other"), "b": F.greatest("slice", "other")}
    ).drop("slices", "other")


def search_graph(assigned: DataFrame, threshold: float, largest: int) -> DataFrame:
    """``node, n_links, root`` for each task, given nodes with their ``shards``: links to other nodes, weighted by
    their copies and counted in one task only, and the node's smallest partner
    in the task's spanning forest."""
    tasks = written(_tasks(assigned, largest), "embedding_tasks")
    key = ["shard", "a", "b"]

    def build(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        a, b = (nodes[ends] for ends in connected_graph(unit(as_rows(group["vector"]))))
        # Both ways, so that every node can be reached.
        return pa.table({"node": np.concatenate((a, b)), "neighbour": np.concatenate((b, a))})

    lists = (
        tasks.groupBy(*key).applyInArrow(build, "node bigint, neighbour bigint")
        .groupBy("node").agg(F.collect_set("neighbour").alias("neighbours"))
    )

    def search(group: pa.Table) -> pa.Table:
        nodes, vectors = group["node"].to_numpy(), unit(as_rows(group["vector"]))
        order = np.argsort(nodes)
        position = lambda ids: order[np.minimum(np.searchsorted(nodes, ids, sorter=order), len(nodes) - 1)]
        near = group["neighbours"].combine_chunks().fill_null([])
        source = np.repeat(np.arange(len(nodes)), near.value_lengths().to_numpy())
        ids = near.flatten().to_numpy()
        here = nodes[position(ids)] == ids
        source, target = source[here], position(ids[here])
        place = np.arange(len(source)) - np.searchsorted(source, source)
        graph = np.full((len(nodes), int(place.max(initial=0)) + 1), -1, np.int64)
        graph[source, place] = target
        a, b = search_range(vectors, graph, threshold)
        a, b = np.minimum(a, b), np.maximum(a, b)
        a, b = np.divmod(np.unique(a[a < b] * len(nodes) + b[a < b]), len(nodes))
        real = cosines_of(vectors, a, b) >= threshold
        a, b = a[real], b[real]
        # Nodes that share several tasks count their link in the first one.
        shards, slices = np.array(group["shards"].to_pylist(), np.int64), group["slice"].to_numpy()
        this, low, high = (group[name][0].as_py() for name in key)
        earlier = np.zeros(len(a), bool)
        for mine in shards.T:
            for theirs in shards.T:
                earlier |= (mine[a] == theirs[b]) & (mine[a] < this)
        counts = ~earlier & ((slices[a] != slices[b]) | (low == high))
        copies, links = group["copies"].to_numpy(), np.zeros(len(nodes), np.int64)
        np.add.at(links, a[counts], copies[b[counts]])
        np.add.at(links, b[counts], copies[a[counts]])
        rank = np.argsort(order)  # so that the smallest position is the smallest node
        roots = forest(len(nodes), rank[a], rank[b])[rank]
        return pa.table({"node": nodes, "n_links": links, "root": nodes[order][roots]})

    return (
        tasks.join(lists, "node", "left").groupBy(*key)
        .applyInArrow(search, "node bigint, n_links bigint, root bigint")
    )
