"""Toxicity scores from a weighted lexicon.

Texts are folded first: letter case, accents, look-alike letters of other
scripts and digits that stand for letters all become one plain form, so
``IDI0T`` and ``idiot`` read the same. An Aho-Corasick automaton then finds all
terms of the lexicon in one pass. Terms start at a word's start. A term inside
an exception phrase does not count. The weights found, and the text's length,
go into a logistic score.

Terms, weights and the score's coefficients are learned from labelled texts.
A term is a word or the common start of several words. It must be much more
frequent in toxic texts, and the lexicon grows by the term found in most toxic
texts that do not have several terms yet. Words that only came along in copies
of a toxic text are then rarely needed, and stay out.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import bounded_sample, documents, held_out, table

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏтмквнαοεικνρτυχβηωμ", "aeopcyxijsdhitmkbhaoeikvptuxbnwm"))
#: Signs written for letters. ``l`` joins ``i``, since 1 and | stand for both.
SUBSTITUTES = {"0": "o", "1": "i", "|": "i", "!": "i", "l": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}
#: Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "clownfish", "sore loser", "garbage collector")
#: Lengths of a term, in letters.
SHORTEST, LONGEST = 4, 12


class _Folding(dict):
    """Character code to plain form, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code)).lower()
        char = "".join(LOOK_ALIKES.get(c, c) for c in char if not unicodedata.combining(c))
        char = "".join(SUBSTITUTES.get(c, c) for c in char)
        invisible = unicodedata.category(chr(code)) in ("Cf", "Mn")
        self[code] = found = "" if invisible else char if char.isalnum() else " "
        return found


FOLDING = _Folding()


def fold(text: str) -> str:
    """The text in plain form, words separated by spaces, one space first."""
    return " " + text.translate(FOLDING)


class Lexicon:
    """Weighted terms, exception phrases, and the coefficients of the score."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.weights, self.coefficients = weights, (-4.0, 2.0, 0.0)
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            folded = fold(phrase)
            self.automaton.add_word(folded, (len(folded), None))
        for term, weight in weights.items():
            self.automaton.add_word(" " + term, (len(term) + 1, weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the weight found and of the number of characters."""
        text = text or ""
        found, excepted = [], []
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(fold(text)):
                (excepted if weight is None else found).append((end - length, end, weight))
        total = sum(w for start, end, w in found if not any(a <= start and end <= b for a, b, _ in excepted))
        return math.log1p(total), math.log1p(len(text))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        base, slope, by_length = self.coefficients
        weight, length = self.features(text)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, base + slope * weight + by_length * length))))

    def fit_score(self, texts: list[str | None], toxic: np.ndarray, rounds: int = 30) -> None:
        """Logistic regression on :meth:`features`, slightly regularised."""
        x = np.array([(1.0, *self.features(text)) for text in texts])
        beta, ridge = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
            beta += np.clip(np.linalg.solve(curve, x.T @ (toxic - p) - ridge @ beta), -5, 5)
        self.coefficients = tuple(beta.tolist())


def _starts(text: str) -> set[str]:
    """All possible terms of a text: its words and their starts."""
    words = set(fold(text).split())
    return {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def choose_terms(
    toxic: list[set[str]],
    clean: Counter,
    n_clean: int,
    min_texts: int = 4,
    min_odds: float = 20.0,
    terms_per_text: int = 3,
) -> dict[str, float]:
    """Terms and weights from the possible terms of each toxic text and, for
    the clean ones, how many texts have each. A term needs ``min_texts`` toxic
    texts that have fewer than ``terms_per_text`` terms so far."""
    found_in: dict[str, list[int]] = defaultdict(list)
    for i, starts in enumerate(toxic):
        for start in starts:
            found_in[start].append(i)
    odds = {
        term: (len(texts) + 0.5) / (len(toxic) + 1) * (n_clean + 1) / (clean[term] + 0.5)
        for term, texts in found_in.items() if len(texts) >= min_texts
    }
    usable = {term: found_in[term] for term, ratio in odds.items() if ratio >= min_odds}
    # A start that nearly always goes on the same way gives way to the longer one.
    for term in sorted(usable, key=len, reverse=True):
        shorter = term[:-1]
        if term in usable and shorter in usable and len(usable[term]) >= 0.9 * len(usable[shorter]):
            del usable[shorter]
    terms, explained = {}, [0] * len(toxic)
    counts = {term: len(texts) for term, texts in usable.items()}
    while counts:
        best = max(counts, key=lambda term: (counts[term], term))
        new = sum(explained[i] < terms_per_text for i in usable[best])
        if new < counts[best]:  # out of date: other terms came since
            counts[best] = new
            if new < min_texts:
                del counts[best]
            continue
        terms[best] = math.log(odds[best])
        for i in usable[best]:
            explained[i] += 1
        for term in [term for term in counts if term.startswith(best) or best.startswith(term)]:
            del counts[term]
    return terms


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_label: int = 3000,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """A lexicon learned from about ``texts_per_label`` whole toxic texts and as
    many others. Null labels and texts teach nothing. Without toxic texts the
    lexicon is empty and every score low."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    chosen = bounded_sample(known, "id", "toxic", texts_per_label).distinct()
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic").toArrow()  # bounded by the sample
    is_toxic = np.array(sample["toxic"].to_pylist(), dtype=float) == 1
    toxic, clean = [], Counter()
    for text, label in zip(sample["text"], is_toxic):
        starts = _starts(text.as_py())
        if label:
            toxic.append(starts)
        else:
            clean.update(starts)
    lexicon = Lexicon(choose_terms(toxic, clean, int((~is_toxic).sum())), exceptions)
    if toxic and len(toxic) < len(is_toxic):
        lexicon.fit_score(sample["text"].to_pylist(), is_toxic.astype(float))
    return lexicon


def toxicity(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """:meth:`Lexicon.score` of a text column; null and empty texts have the
    score of a text without any term."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(text.as_py()) for text in texts), pa.float64())

    return of_batch(text)


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a lexicon that has not seen the labels
    of the held-out quarter."""
    docs = documents(spark, folder)
    lexicon = train_lexicon(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(spark, F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
