"""Documents packed whole into as few training sequences as possible.

Tokens are counted first, and only documents longer than a sequence are cut. The
pieces are dealt to groups of bounded size, and each group packs its own by
best-fit decreasing: the longest piece first, each into the fullest sequence
that still has room.

Dual-feasible functions tell how good that is. Such a function changes lengths
in a way that whatever fits into one sequence still does, so the changed lengths
bound the number of sequences from below. A group that meets its bound can gain
nothing alone and gives up only sequences with much room left. One that does not
gives up all that have more room than its average. The groups exchange what was
given up and pack it again, and keep the old sequences where that saves none. This
ends when the bound of the whole table is met or an exchange saves nothing.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.remembered import Remembered
from roadlens.llm.tables import documents, read_file, text_slices, written

#: Pieces packed together, on average.
TOGETHER = 4_096
#: Texts, in bytes, that are split into words together, and words encoded at once.
SLICE, WORDS = 8 << 20, 4_096
#: Letters that lower-casing and composition leave one code point, then signs.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Step counts tried for lengths rounded to steps.
STEPS = range(1, 33)


class WordTokens:
    """Token ids of texts by a byte-level tokenizer that never looks across white
    space, so that every word is encoded once and remembered."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.remembered = Remembered(self.encode_words)
        # Bytes that print stand for themselves, the others for characters from 256 on.
        printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [value for value in range(0x100) if value not in printed]
        self.symbols = {value: 0x100 + i for i, value in enumerate(others)}
        self.signs: dict[str, bytes] = {"": b""}

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers. Most words
        are letters, then signs, and skip the library's analysis of the text."""
        found, rest = [], []
        for i, word in enumerate(text.decode("utf-8", "replace") for text in words):
            if parts := SIMPLE.fullmatch(word):
                letters, signs = parts[1].lower(), parts[2]
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(self.symbols)
                if signs not in self.signs:
                    self.signs[signs] = _packed(self.library.encode(signs, add_special_tokens=False).ids)
                found.append(_packed([token.id for token in self.library.model.tokenize(letters)]) + self.signs[signs])
            else:
                found.append(b"")
                rest.append((i, word))
        for start in range(0, len(rest), WORDS):
            part = rest[start : start + WORDS]
            encoded = self.library.encode_batch_fast([word for _, word in part], add_special_tokens=False)
            for (i, _), tokens in zip(part, encoded, strict=True):
                found[i] = _packed(tokens.ids)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, closed by
        their number."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        distinct = words.flatten().dictionary_encode()
        ids = self.remembered.values(distinct.dictionary.cast(pa.binary()).to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        in_order = lists.take(distinct.indices)
        return in_order.flatten().to_numpy(), in_order.offsets.to_numpy()[words.offsets.to_numpy()]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents' tokens in pieces of at most ``capacity``: the id,
    ``piece`` from 0, ``start``, the document's tokens before it, ``length``,
    and ``token_ids`` as little-endian unsigned 32-bit integers.

    Each document ends with ``end_id``. All its pieces but the last are full. A
    null or empty text gives ``end_id`` alone, and bytes that form no character
    count as U+FFFD. Repeated rows give repeated pieces.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(WordTokens(read_file(spark, tokenizer_file).decode()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 4 * capacity
        for part in text_slices(batches, "text", SLICE):
            ids_of_all, bounds = shared.value.encode(part.column("text"))
            row, piece, pieces = [], [], []
            for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                ids = ids_of_all[first:last].tobytes() + _packed([end_id])
                for n, start in enumerate(range(0, len(ids), size)):
                    row.append(i)
                    piece.append(n)
                    pieces.append(ids[start : start + size])
            number = np.array(piece, np.int64)
            lengths = np.fromiter(map(len, pieces), np.int64) // 4
            columns = [part.column("id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(number * capacity), pa.array(lengths)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], names=["id", "piece", "start", "length", "token_ids"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    found = slim.mapInArrow(cut, f"id {id_type}, piece int, start bigint, length bigint, token_ids binary")
    return found.withColumnRenamed("id", id_col)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = count = 0  # bit s of spaces is set if a bin has room for s more
    values = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = values[i]
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            chosen, space, count = count, capacity, count + 1
        bins[i], offsets[i], left = chosen, capacity - space, space - length
        if left:
            with_space[left].append(chosen)
            spaces |= 1 << left
    return bins, offsets


def fewest_bins(counts: np.ndarray) -> int:
    """A lower bound on the bins for ``counts[n]`` pieces of each length n, where
    the last length fills a bin."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    best = -(-int(total[-1]) // capacity)
    # Pieces that leave less than e count as full ones, and those under e as none.
    e = np.arange(1, capacity // 2 + 1)
    changed = (number[-1] - number[capacity - e]) * capacity + total[capacity - e] - total[e - 1]
    best = max(best, -(-int(changed.max(initial=0)) // capacity))
    # Lengths rounded down to one of k steps, unless they are exact in k + 1.
    for k in STEPS:
        steps, rest = np.divmod((k + 1) * sizes, capacity)
        best = max(best, -(-int(counts @ np.where(rest == 0, k * sizes, steps * capacity)) // (k * capacity)))
    return best


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = 4096, exchanges: int = 6) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset``, the tokens before a piece in
    its sequence, and ``fewest``, a lower bound on the number of sequences.

    Lengths over ``capacity`` count as full and null or negative ones as 0. All
    input columns stay, but for those with the names of results. There are at
    most ``exchanges`` exchanges, which bounds the time and loses no piece.
    """
    length = F.least(F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)), F.lit(capacity)).cast("bigint")
    rows = written(
        pieces.select(F.monotonically_increasing_id().alias("number"), length.alias("size"), F.struct("*").alias("row")), "pieces_to_pack"
    )
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in rows.groupBy("size").count().collect():  # a row for each length
        counts[size] = count
    fewest = fewest_bins(counts)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        sizes, old = group["size"].to_numpy(), group["sequence_id"]
        bins, offsets = best_fit_decreasing(sizes, capacity)
        ids = (key[1].as_py() << 57) + (key[0].as_py() << 24) + bins
        before = 0
        if not old.null_count:  # sequences given up by others
            kept, places = np.unique(old.to_numpy(), return_inverse=True)
            before = len(kept)
            if before <= bins.max() + 1:
                bins, offsets, ids = places, group["offset"].to_numpy(), kept[places]
        space = capacity - np.bincount(bins, sizes).astype(np.int64)
        certified = len(space) <= fewest_bins(np.bincount(sizes, minlength=capacity + 1))
        given_up = (space > 0) & (space >= max(space.mean(), capacity / 8 if certified else 0))
        saved = np.zeros(len(sizes), np.int64)
        saved[0] = before - len(space)  # once for the group
        return pa.table({
            "number": group["number"], "size": sizes, "sequence_id": ids, "offset": offsets, "given_up": given_up[bins], "saved": saved,
        })

    result = "number bigint, size bigint, sequence_id bigint, offset bigint, given_up boolean, saved bigint"
    unknown = F.lit(None).cast("bigint")
    left, done = rows.select("number", "size", unknown.alias("sequence_id"), unknown.alias("offset")), []
    waiting, sequences = int(counts.sum()), 0
    for turn in range(exchanges + 1):
        groups = max(1, round(waiting / TOGETHER))
        group = F.pmod(F.xxhash64(F.lit(turn), F.coalesce("sequence_id", "number")), F.lit(groups).cast("bigint"))
        dealt = left.groupBy(group.alias("group"), F.lit(turn).cast("bigint").alias("turn"))
        packed = written(dealt.applyInArrow(pack_group, result), "packed_pieces")
        saved, waiting = packed.agg(F.coalesce(F.sum("saved"), F.lit(0)), F.count_if("given_up")).first()
        sequences -= saved
        if sequences <= fewest or (turn and not saved) or turn == exchanges:
            done.append(packed)
            break
        done.append(packed.where(~F.col("given_up")))
        left = packed.where("given_up").select("number", "size", "sequence_id", "offset")
    places = done[0]
    for more in done[1:]:
        places = places.union(more)
    results = {"sequence_id", "offset", "fewest"}
    columns = [F.col("row")[name].alias(name) for name in pieces.columns if name.lower() not in results]
    placed = rows.join(places.select("number", "sequence_id", "offset"), "number")
    return placed.select(*columns, "sequence_id", "offset", F.lit(fewest).cast("bigint").alias("fewest"))


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``token_ids`` of every sequence, from the pieces of
    :func:`token_pieces` after :func:`pack_pieces`."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    ids = F.aggregate(in_order, F.lit(b""), lambda whole, piece: F.concat(whole, piece["token_ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("token_ids"))


def bin_packing_query(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 4096 tokens, by
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` unless told otherwise."""
    pieces = token_pieces(documents(spark, folder), tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
