"""Line de-duplication across documents.

Boilerplate lines (menus, licences, footers) repeat over many documents. Every
document's lines are exploded and normalised, each key's hash is counted over
documents, and keys found in too many documents lose their lines everywhere
but in one. Only hashes and positions are shuffled for this; the texts move
once, to meet the positions of their dropped lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import documents, replaced_columns, written

WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at both ends, A-Z lower-cased."""
    inner = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(inner) == F.length(inner)
    return F.when(ascii_only, F.lower(inner)).otherwise(
        F.translate(inner, string.ascii_uppercase, string.ascii_lowercase)
    )


def _key_hash(line: Column, min_chars: int) -> Column:
    """128 bits naming a line's key; null for keys under ``min_chars``."""
    key = line_key(line)
    named = F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2"))
    return F.when(F.length(F.btrim(line, F.lit(WHITE_SPACE))) >= min_chars, named)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
) -> DataFrame:
    """``docs`` with each text's repeated lines removed, plus ``n_lines``
    (before) and ``n_dropped``; columns of those names are replaced.

    Lines whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stay only in the document with the largest
    id (all of them, if it repeats the line). The others keep their order and
    are joined by a newline. A null or empty text is one empty line. Repeated
    rows of one id count as one document and get equal results; rows without
    an id count as one document each and rank below all others.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    keyed = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("version"),
            F.transform(lines, lambda line: _key_hash(line, min_chars)).alias("keys"),
        ),
        "line_keys",
    )
    repeated = written(
        keyed.select("id", F.explode(F.array_distinct("keys")).alias("key")).where(F.col("key").isNotNull())
        .groupBy("key.h1", "key.h2", "id").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("h1", "h2")
        .agg(F.sum(F.when(F.col("id").isNull(), F.col("rows")).otherwise(1)).alias("found_in"), F.max("id").alias("keeper"))
        .where(F.col("found_in") >= min_docs).drop("found_in"),
        "repeated_lines",
    )
    dropped = (
        keyed.select("id", "version", F.posexplode("keys").alias("pos", "key"))
        .select("id", "version", "pos", "key.*")
        .join(repeated, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("dropped_id"), F.col("version").alias("dropped_version"))
        .agg(F.collect_set("pos").alias("dropped_positions"))
    )
    same_row = F.col("row")[id_col].eqNullSafe(F.col("dropped_id")) & (
        F.xxhash64(F.col("row")[text_col]) == F.col("dropped_version")
    )
    joined = docs.select(F.struct("*").alias("row")).join(dropped, same_row, "left")
    positions = F.coalesce("dropped_positions", F.array().cast("array<int>"))
    lines = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n", -1)
    kept = F.filter(lines, lambda line, pos: ~F.array_contains(F.col("positions"), pos))
    return (
        joined.select("row", positions.alias("positions"))
        .select("row", F.array_join(kept, "\n").alias("kept"), F.size(lines).cast("bigint").alias("lines"),
                F.size("positions").cast("bigint").alias("gone"))
        .select(*replaced_columns(docs, "row", {text_col: "kept", "n_lines": "lines", "n_dropped": "gone"}))
    )


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the kept text for every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=3, min_chars=20).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


#: The same result in DuckDB's SQL, over ``documents``.
LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT keyed.*, keeper IS NOT NULL AND doc_id <> keeper AS gone FROM keyed LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
