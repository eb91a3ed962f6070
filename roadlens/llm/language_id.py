"""Language identification by prediction by partial matching.

Each language has a variable-order context tree over bytes: how often every
byte followed each context of up to ``order`` bytes in its training texts. To
code a byte, the longest context seen in training predicts it; a byte that the
context never saw costs an escape to the next shorter one, and in the end eight
bits. The statistics are frozen after training, so a passage's code length
under a language is an exact sum, and the shortest code names its language. A
text's language is that of most of its passages, so a quotation in another
language does not decide.

Contexts start at the space before a word. A word's code length is then the
same wherever it stands, and is worked out once for each worker.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import bounded_sample, documents, held_out

UNDETERMINED = "und"
#: Words whose code lengths are remembered; the table is emptied when full.
REMEMBERED = 200_000
#: Words of a passage.
PASSAGE = 32
LETTER = regex.compile(r"\p{L}")


def words_of(text: str) -> list[bytes]:
    """Lower-cased words in UTF-8."""
    return text.lower().encode().split()


def grams(word: bytes, order: int) -> Iterator[bytes]:
    """Each byte of the word and of the space before it, after its context."""
    spaced = b" " + word
    return (spaced[max(0, end - order - 1) : end] for end in range(1, len(spaced) + 1))


class LanguageModel:
    """Frozen context trees of several languages."""

    def __init__(self, counts: dict[str, dict[bytes, int]], order: int):
        self.languages, self.order = sorted(counts), order
        self.counts = [counts[language] for language in self.languages]
        self.contexts: list[dict[bytes, tuple[int, int]]] = []
        for seen in self.counts:
            followers: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
            for gram, n in seen.items():
                followers[gram[:-1]][0] += n
                followers[gram[:-1]][1] += 1
            self.contexts.append({context: (n, kinds) for context, (n, kinds) in followers.items()})
        self.steps: dict[bytes, list[float]] = {}
        self.remembered: dict[bytes, bytes] = {}

    def code_length(self, language: int, gram: bytes) -> float:
        """Bits for the last byte of ``gram`` after the others. In a context
        followed ``n`` times by ``kinds`` different bytes, a byte seen ``c``
        times has probability c / (n + kinds) and the escape the rest."""
        counts, contexts, bits = self.counts[language], self.contexts[language], 0.0
        for start in range(len(gram)):
            if (known := contexts.get(gram[start:-1])) is None:
                continue
            n, kinds = known
            if seen := counts.get(gram[start:]):
                return bits + math.log2((n + kinds) / seen)
            bits += math.log2((n + kinds) / kinds)
        return bits + 8

    def _step(self, gram: bytes) -> list[float]:
        if (known := self.steps.get(gram)) is None:
            if len(self.steps) >= REMEMBERED:
                self.steps.clear()
            known = self.steps[gram] = [self.code_length(i, gram) for i in range(len(self.languages))]
        return known

    def _word(self, word: bytes) -> bytes:
        bits = np.array(list(map(sum, zip(*map(self._step, grams(word, self.order)))))).tobytes()
        if len(word) <= 64:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[word] = bits
        return bits

    def code_lengths(self, words: list[bytes]) -> np.ndarray:
        """Bits for each passage of ``PASSAGE`` words under each language."""
        known, word = self.remembered.get, self._word
        bits = np.frombuffer(b"".join([known(w) or word(w) for w in words])).reshape(-1, len(self.languages))
        return np.add.reduceat(bits, np.arange(0, len(bits), PASSAGE), axis=0)

    def predict(self, text: str | None) -> tuple[str, float, float | None]:
        """The text's main language, its share and the text's code length.

        The share is the mean over passages of the language's probability, all
        being equally likely beforehand. The code length is in bits for each byte
        of the words, every passage under its best language: bytes at random take
        8 or more, and text in a learned language far less. ``und``, 0 and null
        without any letter."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, None
        words = words_of(text)
        bits = self.code_lengths(words)
        length = float(bits.min(axis=1).sum()) / (len(b" ".join(words)) + 1)
        likely = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
        shares = (likely / likely.sum(axis=1, keepdims=True)).mean(axis=0)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), length


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 1000,
    order: int = 4,
) -> LanguageModel:
    """Context trees from about ``docs_per_language`` whole texts of every
    language. Rows with a null text or language teach nothing."""
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words[lang].update(words_of(text.as_py()))
            for lang, seen in words.items():
                found: Counter = Counter()
                for word, n in seen.items():
                    for gram in grams(word, order):
                        for start in range(len(gram)):
                            found[gram[start:]] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                    names=["lang", "gram", "n"],
                )

    sample = bounded_sample(labelled, "id", "lang", docs_per_language).select("lang", "text")
    counted = sample.mapInArrow(count, "lang string, gram binary, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    trees: dict[str, dict[bytes, int]] = defaultdict(dict)
    for batch in counted.toArrow().to_batches():  # bounded by the sample
        for lang, gram, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
            trees[lang][gram] = n
    return LanguageModel(trees, order)


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score, bits)`` for a text column, by :meth:`LanguageModel.predict`."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits double")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        kinds = {"lang": pa.string(), "score": pa.float64(), "bits": pa.float64()}
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, list(kinds))

    return of_batch(text)


def language_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from a model that has not
    seen the held-out quarter."""
    docs = documents(spark, folder)
    model = train_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predict_language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
