"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to integers. The index keeps, for every component, one
bitmap for each binary digit: bit r of a bitmap is that digit in row r. A
query's scores for all rows of a block are then a sum of bitmaps, added with
AND, OR and XOR for 64 rows at a time, and come out bit-sliced as well. The best
rows are found from the most significant slice downward, and rows that tie at
the boundary are resolved by id, so the result is exact.

The index is built in blocks of bounded size, and so are the queries. Every
block of queries meets every block of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import table, written

#: Rows in a block of the index and of the queries, on average.
INDEX_ROWS, QUERY_ROWS = 16_384, 2_048
#: Queries scored at once.
TOGETHER = 16
#: Components up to this size are handled as machine integers, larger ones as
#: Python's, which have any length.
NARROW = 2**26
#: Range of the scores that are returned.
LONG = -(2**63), 2**63 - 1


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, a whole number held as a double;
    null if the vector or a component is null or not finite once scaled."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Doubles from 2**52 on are whole numbers, and too large for floor's result.
    return F.when(usable, F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)))


def sortable(number: int) -> bytes:
    """Bytes that sort as the whole numbers do, of any length."""
    if number < 0:
        return bytes(255 - byte for byte in sortable(~number))
    size = -(-number.bit_length() // 8)
    return (0x8000 + size).to_bytes(2, "big") + number.to_bytes(size, "big")


class SlicedBlock:
    """Bitmaps of a block of rows in ascending order of ``ids``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = int(values.min(initial=0))
        self.digits = max(1, (int(values.max(initial=0)) - self.low).bit_length())
        rows, self.size = values.shape
        self.words = -(-rows // 64)
        above = (values - self.low).T
        packed = np.zeros((self.size, self.digits, self.words * 8), np.uint8)
        for digit in range(self.digits):
            packed[:, digit, : -(-rows // 8)] = np.packbits((above >> digit & 1).astype(np.uint8), axis=1, bitorder="little")
        slices = packed.view(np.uint64).reshape(-1, self.words)
        # All slices, their complements, and an empty bitmap to fill up with.
        self.bitmaps = np.concatenate((slices, ~slices, np.zeros((1, self.words), np.uint64)))
        self.present = np.packbits(np.arange(self.words * 64) < rows, bitorder="little").view(np.uint64)

    def scores(self, queries: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
        """Bit-sliced scores, the least significant slice first, each of shape
        (queries, words), and a constant for each query to add to them.

        Weights are written with the digits 1, 0 and -1, of which few are not
        0. A value times -1 is the value's complement less a constant, so only
        positive numbers are added."""
        by_place: dict[int, list[list[int]]] = {}
        constants = [sum(query) * self.low for query in queries.tolist()]
        top, complements = (1 << self.digits) - 1, self.size * self.digits
        for row, query in enumerate(queries.tolist()):
            for component, weight in enumerate(query):
                shift = 0
                while weight:
                    if weight & 1:
                        sign = 2 - weight % 4  # leaves a 0 as the next digit
                        weight -= sign
                        base = component * self.digits + (complements if sign < 0 else 0)
                        constants[row] -= top << shift if sign < 0 else 0
                        for digit in range(self.digits):
                            by_place.setdefault(shift + digit, [[] for _ in queries])[row].append(base + digit)
                    weight, shift = weight >> 1, shift + 1
        slices, carried, place = [], [], 0
        while carried or place <= max(by_place, default=-1):
            chosen = by_place.get(place, [[] for _ in queries])
            most = max(map(len, chosen), default=0)
            filled = np.array([c + [len(self.bitmaps) - 1] * (most - len(c)) for c in chosen], np.int64)
            pile = np.concatenate([*carried, self.bitmaps[filled.reshape(len(queries), most)]], axis=1)
            carried = []
            while pile.shape[1] > 1:
                third = max(1, pile.shape[1] // 3)
                a, b = pile[:, :third], pile[:, third : 2 * third]
                odd, both = a ^ b, a & b
                if pile.shape[1] > 2:
                    c = pile[:, 2 * third : 3 * third]
                    odd, both = odd ^ c, both | (odd & c)
                carried.append(both)
                pile = np.concatenate((odd, pile[:, 3 * third :]), axis=1) if pile.shape[1] > 2 else odd
            slices.append(pile[:, 0] if pile.shape[1] else np.zeros((len(queries), self.words), np.uint64))
            place += 1
        return slices, constants

    def best(self, slices: list[np.ndarray], row: int, own_id: int, k: int) -> np.ndarray:
        """Positions of a query's ``k`` best rows, its own id left out."""
        own = slice(*np.searchsorted(self.ids, [own_id, own_id + 1]))
        candidates, sure = self.present.copy(), []
        for position in range(own.start, own.stop):
            candidates[position // 64] &= ~np.uint64(1 << position % 64)
        for digit in reversed(slices):
            ones = candidates & digit[row]
            n = int(np.bitwise_count(ones).sum())
            if n >= k:
                candidates = ones
            else:
                sure.append(ones)
                candidates, k = candidates & ~digit[row], k - n
        chosen = [self._positions(found) for found in sure] + [self._positions(candidates)[:k]]
        return np.concatenate(chosen)

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(bits)
        return words[at] * 64 + bit

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, list[int]]]:
        """For each query its id and the ids and scores of its best rows."""
        for start in range(0, len(ids), TOGETHER):
            slices, constants = self.scores(queries[start : start + TOGETHER])
            for row, own_id in enumerate(ids[start : start + TOGETHER].tolist()):
                at = self.best(slices, row, own_id, k)
                bits = np.array([digit[row, at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1) for digit in slices], np.uint8)
                numbers = np.packbits(bits.reshape(len(slices), len(at)).T, axis=1, bitorder="little")
                yield own_id, self.ids[at], [int.from_bytes(n.tobytes(), "little") + constants[row] for n in numbers]


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Rows of whole numbers, short ones filled up with zeros."""
    rows = [row + [0] * (size - len(row)) for row in lists.to_pylist()]
    values = np.array(rows, np.float64).reshape(-1, size)
    if np.abs(values).max(initial=0) <= NARROW:
        return values.astype(np.int64)
    return np.array([[int(x) for x in row] for row in rows], object).reshape(-1, size)


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every
    row of ``queries``: ``query_id``, ``rank`` from 1, the row's id and
    ``score``. Fewer rows, if there are no more; ties go to the smaller id.

    Both tables hold vectors of whole numbers, of any size. Ranks are exact; a score
    too large for a long is returned as the largest or smallest long. Rows with a null vector or id take no
    part, rows with the query's own id are left out, and a shorter vector
    counts as filled up with zeros. A repeated query is answered once; a
    repeated row of ``vectors`` can be found as often as it occurs.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())

    vectors, queries = written(usable(vectors), "search_rows"), written(usable(queries).distinct(), "search_queries")
    rows, size = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    size = max(1, size, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    index_blocks, query_blocks = -(-rows // INDEX_ROWS), -(-queries.count() // QUERY_ROWS)

    def blocks(df: DataFrame, count: int, name: str, others: int, other: str) -> DataFrame:
        """Blocks of rows, once for each block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(max(1, count)).cast("bigint")).alias(name)
        grouped = df.groupBy(block).agg(F.collect_list("id").alias(f"{name}_ids"), F.collect_list("vector").alias(f"{name}_rows"))
        return grouped.withColumn(other, F.explode(F.sequence(*(F.lit(n).cast("bigint") for n in (0, max(1, others) - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                index_ids, index_rows, query_ids, query_rows = (batch.column(c)[pair].values for c in range(4))
                block = SlicedBlock(index_ids.to_numpy(), _matrix(index_rows, size))
                asked = _matrix(query_rows, size)
                numbers = np.arange(len(asked))
                for number, (query, ids, scores) in zip(numbers, block.search(query_ids.to_numpy(), asked, k)):
                    same = np.full(len(ids), query), np.full(len(ids), hash(tuple(asked[number].tolist())))
                    place = pa.array([sortable(score) for score in scores], pa.binary())
                    near = pa.array([min(max(score, LONG[0]), LONG[1]) for score in scores], pa.int64())
                    columns = [*map(pa.array, (*same, ids)), near, place]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "version", "id", "score", "place"])

    pairs = (
        blocks(vectors, index_blocks, "index", query_blocks, "query")
        .join(blocks(queries, query_blocks, "query", index_blocks, "index"), ["index", "query"])
        .repartition(max(1, index_blocks * query_blocks), "index", "query")
        .select("index_ids", "index_rows", "query_ids", "query_rows")
    )
    found = pairs.mapInArrow(search, "query_id bigint, version bigint, id bigint, score bigint, place binary")
    place = F.row_number().over(Window.partitionBy("query_id", "version").orderBy(F.desc("place"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("embedding"))
    return top_k(rows, rows.where(F.col("vec_id") % 50 == 0))
