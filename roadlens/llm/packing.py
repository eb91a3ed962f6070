"""Batches of similar length for training, with as little padding as possible.

Sequences in a batch are padded to the length of their bucket. Where the
buckets' bounds lie decides how much padding there is, so they are chosen by
dynamic programming over the histogram of all lengths: no other bounds pad
less. Batches that fill a token budget then form inside each bucket.

Sequences are never longer than the context, which also bounds the histogram.
Numbering a bucket's sequences uses many small groups with known offsets, so a
bucket may hold most of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.sentencepiece_codec import token_counts
from roadlens.llm.tables import documents, written

#: Sequences numbered together, on average.
NUMBERED_TOGETHER = 50_000


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the padded
    total. ``lengths`` ascend; ``counts`` tells how many sequences have each."""
    n = len(lengths)
    before = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    best = np.concatenate(([0], lengths * before[1:])).astype(np.int64)  # one bucket
    choices = []
    for _ in range(1, min(buckets, n)):
        cost, choice = best.copy(), np.zeros(n + 1, np.int64)
        for end in range(1, n + 1):  # the last bucket holds lengths start..end
            totals = best[:end] + lengths[end - 1] * (before[end] - before[:end])
            choice[end] = totals.argmin()
            cost[end] = totals[choice[end]]
        best = cost
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(choice[end])
    return sorted({*bounds, *([int(lengths[end - 1])] if end else [])})


def pack(
    sequences: DataFrame,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    context: int = 8192,
    token_budget: int = 65_536,
    buckets: int = 16,
) -> DataFrame:
    """One row per training sequence: the id, ``part``, ``first_token`` and
    ``n_tokens``, which part of the document it is, ``padded_to``, its bucket's
    length, ``batch_id`` and ``slot``, its place in the batch.

    Documents over ``context`` tokens become several sequences, all full but
    the last. A batch holds as many sequences as fit ``token_budget`` after
    padding, one at least; only a bucket's last batch may hold fewer. A null or
    negative length counts as 0. Repeated rows are packed one by one.
    """
    length = F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)).cast("bigint")
    whole = sequences.select(F.col(id_col).alias("id"), length.alias("length"))
    last = F.greatest(F.ceil(F.col("length") / context), F.lit(1)) - 1
    parts = written(
        whole.withColumn("part", F.explode(F.sequence(F.lit(0), last))).select(
            "id", "part",
            (F.col("part") * context).alias("first_token"),
            F.least(F.col("length") - F.col("part") * context, F.lit(context)).alias("n_tokens"),
        ),
        "packing_sequences",
    )
    histogram = np.array(sorted(map(tuple, parts.groupBy("n_tokens").count().collect())), np.int64).reshape(-1, 2)
    bounds = bucket_bounds(histogram[:, 0], histogram[:, 1], buckets) if len(histogram) else []

    # Each bucket's length, sequences per batch and first batch.
    padded_to, capacity, first_batch, next_batch = F.lit(None), F.lit(None), F.lit(None), 0
    cases = []
    for low, high in zip([-1, *bounds], bounds):
        size = int(histogram[(histogram[:, 0] > low) & (histogram[:, 0] <= high), 1].sum())
        fits = max(1, token_budget // max(1, high))
        cases.append((high, fits, next_batch))
        next_batch += -(-size // fits)
    for high, fits, start in reversed(cases):
        inside = F.col("n_tokens") <= high
        padded_to = F.when(inside, high).otherwise(padded_to)
        capacity = F.when(inside, fits).otherwise(capacity)
        first_batch = F.when(inside, F.lit(start).cast("bigint")).otherwise(first_batch)

    groups = max(1, int(histogram[:, 1].sum()) // NUMBERED_TOGETHER)
    dealt = parts.withColumns({
        "padded_to": padded_to.cast("int"), "capacity": capacity.cast("int"), "first_batch": first_batch.cast("bigint"),
        "dealt_to": F.pmod(F.xxhash64("id", "part"), F.lit(groups)),
    })
    earlier = Window.partitionBy("padded_to").orderBy("dealt_to").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("padded_to", "dealt_to").count().select(
        "padded_to", "dealt_to", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("padded_to", "dealt_to").orderBy("id", "part")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["padded_to", "dealt_to"])
    place = F.col("place") + F.col("offset")
    return numbered.select(
        F.col("id").alias(id_col), "part", "first_token", "n_tokens", "padded_to",
        (F.col("first_batch") + F.floor(place / F.col("capacity"))).alias("batch_id"),
        (place % F.col("capacity")).cast("int").alias("slot"),
    )


def cut_lists(rows: DataFrame, id_col: str, list_col: str, size: int) -> DataFrame:
    """The lists of integers in parts of ``size``, all full but the last: the id,
    ``part`` from 0 and the part under the list's name. An empty or null list has
    one empty part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).fill_null([])
            bounds = lists.offsets.to_numpy().astype(np.int64)
            parts = np.maximum(1, -(-np.diff(bounds) // size))
            row = np.repeat(np.arange(len(parts)), parts)
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.append(bounds[row] + part * size, bounds[-1]).astype(np.int32)
            cut_up = pa.ListArray.from_arrays(pa.array(starts), lists.values)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(part), cut_up], names=["id", "part", "list"])

    slim = rows.select(F.col(id_col).alias("id"), F.col(list_col).alias("list"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(cut, f"id {id_type}, part bigint, list array<int>").toDF(id_col, "part", list_col)


def packing_query(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The batches of all documents, their lengths counted in the pieces of
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR`` unless told otherwise."""
    counted = token_counts(spark, F.col("text"), model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return pack(documents(spark, folder).select("doc_id", counted.alias("n_tokens")))
