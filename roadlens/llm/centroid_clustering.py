"""k-means clusters of vectors in exact integer arithmetic, by Orchard's search.

To find a vector's nearest centroid, not all are compared. Every centroid keeps
a list of the others, nearest first. The search walks the list of the best
centroid so far and moves to another one's list as soon as that is closer. A
centroid more than twice as far from the present one as the vector is cannot be
closer, so the walk ends there. Centroids seen before are not compared again.

Components are whole numbers, so sums do not depend on their order, and a run
gives the same clusters however Spark divides the rows. Tasks return sums for
each cluster only, written in digits that can be added without overflow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import table, written

#: Bits of a digit in the sums that tasks return.
DIGIT = 32
#: Components up to this size have squared distances and sums that fit 64 bits,
#: with up to 2^15 dimensions.
ORDINARY = 1 << 22
#: Rows searched at once.
TOGETHER = 8_192
#: Distances and their sums beyond 64 bits are given as this.
MOST = 2**63 - 1


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as Python's integers where 64
    bits might not do."""
    if np.abs(vectors).max(initial=0) * scale <= ORDINARY:
        return np.floor(vectors * scale).astype(np.int64)
    exact = [[int(x) * scale if abs(x) > 2**53 else int(np.floor(x * scale)) for x in row] for row in vectors.tolist()]
    return np.array(exact, object).reshape(vectors.shape)


class Centroids:
    """Centroids with their sorted lists of neighbours."""

    def __init__(self, values: list[list[int]]):
        self.values = np.array(values, object)
        if np.abs(self.values).max(initial=0) <= ORDINARY:
            self.values = self.values.astype(np.int64)
        apart = ((self.values[:, None] - self.values[None]) ** 2).sum(axis=2)
        self.neighbours = np.array([np.argsort(row, kind="stable") for row in apart])
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)
        self.start = int(apart.sum(axis=1).argmin())  # the most central one

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector, the smaller number of equals,
        and its squared distance. All vectors walk their lists side by side."""
        best = np.full(len(vectors), self.start)
        distance = ((vectors - self.values[self.start]) ** 2).sum(axis=1)
        seen = np.zeros((len(vectors), len(self.values)), bool)
        seen[:, self.start] = True
        at, rows = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        while len(rows):
            # Twice the distance is four times its square; equals may still tie.
            near = np.flatnonzero(self.apart[best[rows], at[rows]] <= 4 * distance[rows])
            rows = rows[near]
            other = self.neighbours[best[rows], at[rows]]
            at[rows] += 1
            new = ~seen[rows, other]
            compared, other = rows[new], other[new]
            seen[compared, other] = True
            found = ((vectors[compared] - self.values[other]) ** 2).sum(axis=1)
            closer = ((found < distance[compared]) | (found == distance[compared]) & (other < best[compared])).astype(bool)
            moved = compared[closer]
            best[moved], distance[moved], at[moved] = other[closer], found[closer], 0
            rows = rows[at[rows] < len(self.values)]
        return best, distance


def _searched(batches: Iterator[pa.RecordBatch], scale: int, centroids: Centroids):
    """Slices of the batches with their whole-number vectors, clusters and distances."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            vectors = whole(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1), scale)
            yield part, vectors, *centroids.nearest(vectors)


def _moved(rows: DataFrame, centroids: Centroids, scale: int) -> list[list[int]]:
    """The centroids after one round: the rounded-down mean of each cluster."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: 0)
        for _, vectors, clusters, _ in _searched(batches, scale, shared.value):
            for cluster in np.unique(clusters).tolist():
                own = vectors[clusters == cluster]
                sums[cluster] = sums[cluster] + np.array([len(own), *own.sum(axis=0).tolist()], object)
        digits = []
        for cluster, total in sums.items():
            for component, value in enumerate(total.tolist()):
                place = 0
                while value not in (0, -1):  # what is left of a negative number ends in -1
                    digits.append((cluster, component, place, value & ((1 << DIGIT) - 1)))
                    value, place = value >> DIGIT, place + 1
                if value:
                    digits.append((cluster, component, place, value))
        columns = [pa.array(column, pa.int64()) for column in (zip(*digits) if digits else [[]] * 4)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "component", "place", "digit"])

    parts = rows.select("vector").mapInArrow(add, "cluster bigint, component bigint, place bigint, digit bigint")
    totals: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    # As many rows as the centroids have digits.
    for cluster, component, place, digit in parts.groupBy("cluster", "component", "place").agg(F.sum("digit")).collect():
        totals[cluster][component] += digit << DIGIT * place
    moved = [[int(x) for x in row] for row in centroids.values.tolist()]
    for cluster, total in totals.items():
        moved[cluster] = [total[1 + i] // total[0] for i in range(len(moved[cluster]))]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """One row per vector that takes part: its id, ``cluster``, ``distance``, its
    squared distance to the centroid, ``cluster_inertia`` and ``inertia``, the
    distances summed over its cluster and over all, and ``centroid``, the
    cluster's final centre as whole numbers in text, joined by commas.

    Vectors take part if they have exactly ``dimensions`` components, none null
    or non-finite. Each component x becomes ``floor(scale * x)``. The vectors
    whose ids have the lowest hashes with ``seed`` are the first centroids, the
    smaller vector first where ids are repeated and null ids last; there are
    fewer than ``clusters`` if the table is shorter. Repeated rows count as
    often as they occur. An empty cluster keeps its centroid. Distances and
    sums that exceed a bigint are given as the largest one; which centroid is
    nearest is exact at any size.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = written(rows.where(usable), "vectors_to_cluster")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [row.vector for row in kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()]
    centres = whole(np.array(first, float).reshape(-1, dimensions), scale).tolist()
    if not centres:
        centres = [[0] * dimensions]  # for a table without rows
    for _ in range(rounds):
        centres = _moved(kept, Centroids(centres), scale)
    shared = kept.sparkSession.sparkContext.broadcast(Centroids(centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found, distance in _searched(batches, scale, shared.value):
            columns = [part.column("id"), pa.array(found, pa.int32()), pa.array(np.minimum(distance, MOST).tolist(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    id_type = kept.schema["id"].dataType.simpleString()
    assigned = written(kept.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"), "vector_clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    inertia = {row["cluster"]: int(row["sum"]) for row in sums}
    total = min(MOST, sum(inertia.values()))
    known = [(i, min(MOST, inertia.get(i, 0)), total, ",".join(map(str, centre))) for i, centre in enumerate(centres)]
    of_cluster = kept.sparkSession.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(  # a row for each cluster
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def clustering_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings, each centroid as a digest."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
