"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint over its word shingles. Two fingerprints
link when they differ in at most a few bits, and linked documents form groups.

Finding the links uses a segment-popcount embedding. A fingerprint is cut into
2-bit segments and mapped to the vector of their bit counts. One differing bit
changes one count by at most one, so the Manhattan distance of two such
vectors never exceeds the number of differing bits: a lower bound that can be
searched on a grid. Cells are the count vectors of one part of the
fingerprint, with enough parts that two fingerprints within the limit lie at
distance 0 or 1 in at least one of them. A range join on the cells (each
fingerprint also visits the cells one step up) finds every such pair, and the
bits are then compared exactly.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import documents, written
from roadlens.operators.components import connected_components

#: Shingles hashed at once; bounds the memory of a very long text.
BLOCK = 1 << 16
#: Two-bit segments in a fingerprint.
SEGMENTS = 32


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of a UTF-8 text over its shingles of ``words`` words, repeats
    included, as a signed 64-bit integer. ASCII letters are lower-cased and
    words end at ASCII white space. A text of fewer words is one shingle; a
    null text or one without words has fingerprint 0. A bit is set when over
    half the shingle hashes (XXH64, seed 42) have it."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(words)))) if n > 1 else iter([b" ".join(found)])
    counts = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        size = min(BLOCK, n - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, size), repeat(42)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts.cast(pa.binary())), pa.int64())

    return of_batch(text)


def _parts(max_bits: int) -> int:
    """With this many parts, fingerprints within ``max_bits`` are at distance
    0 or 1 in one of them."""
    return max_bits // 2 + 1


def _bits(value: int) -> Column:
    """A 64-bit pattern as Spark's signed long."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def similar_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``prints(fingerprint, node)``, one row per fingerprint -> ``src, dst``
    for every two fingerprints that differ in 1 to ``max_bits`` bits."""
    fp, counts, low_bits = F.col("fingerprint"), F.col("counts"), F.lit(0x5555555555555555)
    half = F.shiftrightunsigned(fp, 1)
    # Two bits per segment hold its count: 0, 1 or 2.
    count_vector = (
        fp.bitwiseXOR(half).bitwiseAND(low_bits).bitwiseOR(F.shiftleft(fp.bitwiseAND(half).bitwiseAND(low_bits), 1))
    )
    cells, steps = [], []
    edges = [SEGMENTS * i // _parts(max_bits) for i in range(_parts(max_bits) + 1)]
    for part, (first, end) in enumerate(zip(edges, edges[1:])):
        cell = counts.bitwiseAND(_bits((1 << 2 * end) - (1 << 2 * first)))
        cells.append(F.struct(F.lit(part).alias("part"), cell.alias("cell")))
        steps.append(F.struct(F.lit(part).alias("part"), cell.alias("cell"), F.lit(0).alias("up")))
        for segment in range(first, end):
            count = F.shiftrightunsigned(counts, 2 * segment).bitwiseAND(F.lit(3))
            above = F.when(count == 0, cell.bitwiseXOR(_bits(1 << 2 * segment))).when(
                count == 1, cell.bitwiseXOR(_bits(3 << 2 * segment))
            )
            steps.append(F.when(count < 2, F.struct(F.lit(part).alias("part"), above.alias("cell"), F.lit(1).alias("up"))))
    table = prints.select("fingerprint", "node", count_vector.alias("counts"))
    home = table.select(fp.alias("f"), F.col("node").alias("dst"), F.inline(F.array(*cells)))
    visits = table.select("fingerprint", F.col("node").alias("src"), F.inline(F.filter(F.array(*steps), lambda s: s.isNotNull())))
    near = F.bit_count(fp.bitwiseXOR(F.col("f"))) <= max_bits
    once = (F.col("up") == 1) | (fp < F.col("f"))
    return visits.join(home, ["part", "cell"]).where(near & once).select("src", "dst")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (64 bits as a
    signed integer) and ``component_id``, the smallest id reachable over links
    of at most ``max_bits`` differing bits, its own included.

    Equal fingerprints are one node, so large groups of copies never meet
    pairwise. Null, empty and blank texts share fingerprint 0 and form one
    group. Repeated rows get equal results. A row without an id joins the
    group of its fingerprint; ``component_id`` is null if no member has an id.
    """
    spark = docs.sparkSession
    prints = written(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), words).alias("fingerprint")),
        "simhash_fingerprints",
    )
    nodes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "simhash_nodes")
    groups = connected_components(nodes, similar_pairs(nodes, max_bits))
    labels = written(
        nodes.join(groups, "node", "left").select("fingerprint", "component"), "simhash_labels"
    )
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("component").alias("component_id")
    )


def simhash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    found = near_duplicates(documents(spark, folder), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
