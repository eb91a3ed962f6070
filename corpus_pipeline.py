"""From raw documents to training batches, in five stages.

Documents in no known language go first, then toxic ones. Repeated
lines are dropped, one document of each near-duplicate group stays, and the
rest is cut into sequences and packed. Each stage works on what the one before
has kept and written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.language_id import predict_language, train_language_model
from roadlens.llm.line_dedup import drop_repeated_lines
from roadlens.llm.packing import cut_lists, pack
from roadlens.llm.sentencepiece_codec import encode_texts, load_codec
from roadlens.llm.simhash import near_duplicates
from roadlens.llm.tables import documents, table, written
from roadlens.llm.toxicity import toxicity, train_lexicon

#: Documents whose bytes take this many bits or more in every language go. That
#: is what bytes cost without a model; text in a learned language takes 2 to 6.
UNKNOWN_LANGUAGE = 8
#: Documents at or above this toxicity go.
TOXIC = 0.3
#: Tokens of a training sequence.
CONTEXT = 8192


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that other documents are labelled with. Null texts,
    texts without any letter and texts in no known language go. If no document has
    a label, there is nothing to go by, and all stay."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return docs.where(predict_language(spark, F.col("text"), model)["bits"] < UNKNOWN_LANGUAGE)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents under the toxicity limit, by a lexicon learned from the
    folder's labels."""
    lexicon = train_lexicon(docs, table(spark, folder, "labels"))
    return docs.where(toxicity(spark, F.col("text"), lexicon) < TOXIC)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that others share. A document that
    loses every line stays, with an empty text."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a key of its own for every row, in the order of
    ids and rows without an id last."""
    number = F.monotonically_increasing_id().alias("number")
    return docs.withColumn("row", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), number))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, one row
    of it if the id is repeated."""
    docs_by_row = written(_numbered(docs), "numbered_documents")
    found = near_duplicates(docs_by_row, id_col="row", words=3, max_bits=3)
    dropped = written(found.where(F.col("row") != F.col("component_id")).select("row.number"), "near_duplicates")
    return docs_by_row.join(dropped, F.col("row.number") == dropped["number"], "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences in batches of similar length, with their token ids."""
    codec = load_codec(spark, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    encoded = encode_texts(_numbered(docs), codec, ("n_tokens", "token_ids"), id_col="row")
    tokens = written(encoded, "pipeline_tokens")
    batches = pack(tokens.select("row", "n_tokens"), id_col="row", context=CONTEXT).withColumn("number", F.col("row.number"))
    parts = cut_lists(tokens.select("row.number", "token_ids"), "number", "token_ids", CONTEXT)
    doc_id = F.when(~F.col("row.unnamed"), F.col("row.id")).alias("doc_id")
    return batches.join(parts, ["number", "part"]).select(
        doc_id, "part", "first_token", "n_tokens", "padded_to", "batch_id", "slot", "token_ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. What a stage keeps is written to
    the shared folder, and the next one reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, folder)
