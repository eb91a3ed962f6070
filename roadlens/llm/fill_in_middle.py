"""Fill-in-the-middle training texts.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the
end, so that a model learns to fill gaps. Cuts fall between characters (code
points), but texts are stored as UTF-8, where characters take one to four bytes.
Finding the byte at which the k-th character ends is done for a whole batch of
texts at once, eight bytes at a time:

1. The batch's bytes are read as 64-bit words, and arithmetic on each word marks
   the bytes that end a character.
2. The marks of every word are counted, and summed over the words before it.
3. The sums tell in which word the k-th mark lies, and a multiplication that
   sums the marks inside that word tells in which byte.

Only the cut positions leave Python. The texts are put together by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.tables import documents, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: What is known of a text's cuts: its characters, and those and the bytes
#: before the end of the prefix and of the middle.
CUT = ["n", "low", "high", "low_byte", "high_byte"]

EACH = np.uint64(0x0101010101010101)  # one in every byte
TOP = np.uint64(0x8080808080808080)  # the highest bit of every byte
ONE, SIX, SEVEN, EIGHT, LAST = (np.uint64(n) for n in (1, 6, 7, 8, 56))


class CharacterEnds:
    """Where characters end in the texts of a batch, which lie end to end in
    ``data``; text i takes the bytes from ``bounds[i]`` to ``bounds[i + 1]``.

    Bytes that continue no character belong to the one before them, and a text's
    first byte always starts one."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.bounds = bounds
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # A character starts at every byte that isn't 10xxxxxx.
        starts = (~words >> SEVEN | words >> SIX) & EACH
        starts.view(np.uint8)[bounds] = 1
        # It ends one byte before the next one starts.
        self.marks = starts >> EIGHT
        self.marks[:-1] |= starts[1:] << LAST
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)))
        self.first = self.rank(bounds)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before byte ``at``."""
        word, byte = at // 8, (at % 8).astype(np.uint64)
        earlier = self.marks[word] & ((ONE << EIGHT * byte) - ONE)
        return self.before[word] + np.bitwise_count(earlier)

    def lengths(self) -> np.ndarray:
        """Characters of each text."""
        return np.diff(self.first)

    def bytes_of(self, characters: np.ndarray) -> np.ndarray:
        """How many bytes the first ``characters`` of each text take."""
        wanted = self.first[:-1] + characters
        word = np.searchsorted(self.before[1:], wanted)
        word = np.minimum(word, len(self.marks) - 1)
        inside = (wanted - self.before[word]).astype(np.uint64)
        sums = self.marks[word] * EACH  # byte i sums the marks of bytes 0 to i
        reached = ((sums | TOP) - inside * EACH) & TOP
        ends = word * 8 + 9 - np.bitwise_count(reached)
        return np.where(characters == 0, 0, ends - self.bounds[:-1])


def _cuts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> pa.StructArray:
    """``CUT`` of each text, from two random numbers for each."""
    column = pa.concat_arrays([texts.cast(pa.binary())]).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    ends = CharacterEnds(data, bounds - bounds[0])
    n = ends.lengths()
    first, second = (draw % (n + 1) for draw in draws)
    low, high = np.minimum(first, second), np.maximum(first, second)
    found = n, low, high, ends.bytes_of(low), ends.bytes_of(high)
    return pa.StructArray.from_arrays([pa.array(values.astype(np.int64)) for values in found], CUT)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in CUT]))
def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """:func:`_cuts` in slices of bounded size."""
    batch = pa.RecordBatch.from_arrays([text, first, second], names=["text", "first", "second"])
    parts = [
        _cuts(part.column("text"), (part.column("first").to_numpy(), part.column("second").to_numpy()))
        for part in text_slices(iter([batch]), "text")
    ]
    return pa.concat_arrays(parts) if parts else _cuts(text, (first.to_numpy(), second.to_numpy()))


def restored(output: Column, form: Column) -> Column:
    """The source text of an output of :func:`fill_in_middle`."""
    after = lambda marker: F.substring_index(output, marker, -1)
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    prefix_first = F.concat(between(PREFIX, SUFFIX), after(MIDDLE), between(SUFFIX, MIDDLE))
    suffix_first = F.concat(between(PREFIX, MIDDLE), after(MIDDLE), between(SUFFIX, PREFIX))
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, moved: int = 90, suffix_first: int = 20
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n``, its characters, ``form``,
    ``prefix_chars`` and ``middle_chars``, and the training text ``output``.

    ``moved`` of a hundred texts are cut at two random places. Of those,
    ``suffix_first`` of a hundred give the suffix before the prefix (``spm``),
    and the others the prefix first (``psm``); the middle comes last. The rest
    stay as they are (``plain``, with null lengths), and so do empty texts and
    texts that already hold a marker, so :func:`restored` is always exact. All
    choices follow from ``seed`` and the id: repeated ids with equal texts give
    equal rows. A null id counts as an empty one, and a null text as empty.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.sha2(key, 256).alias("digest"))
    draw = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    cut = slim.select("id", "text", *[d.alias(f"draw{i}") for i, d in enumerate(draw)]).withColumn("cut", cuts("text", "draw0", "draw1"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= moved), PLAIN)
        .when(F.col("draw3") % 100 < suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    def piece(start: Column, end: Column | None = None) -> Column:
        length = (F.octet_length("text") if end is None else end) - start
        return F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), length.cast("int")).cast("string")

    low, high = F.col("cut.low_byte"), F.col("cut.high_byte")
    prefix, middle, suffix = piece(F.lit(0), low), piece(low, high), piece(high)
    output = (
        F.when(F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    moved_only = lambda value: F.when(F.col("form") != PLAIN, value)
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form",
        moved_only(F.col("cut.low")).alias("prefix_chars"),
        moved_only(F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        output.alias("output"),
    )


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's training text and of the text restored from it."""
    found = fill_in_middle(documents(spark, folder))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
