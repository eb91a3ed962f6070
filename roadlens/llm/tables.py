"""Stored tables of a folder, and results written for later steps to read."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def read_file(spark: SparkSession, path: str) -> bytes:
    """A file's content, read here if ``path`` is a plain one, so that tasks need
    no copy of it, and by Spark if it names a store."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as file:
        return file.read()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the cluster's shared folder and read
    back: computed once, safe from lost executors, and a plain shuffle input
    that adaptive execution can split when a key is skewed."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replaced_columns(df: DataFrame, row: str, new: dict[str, str]) -> list[Column]:
    """The columns of ``df`` out of the struct ``row`` that carries them, with
    those named in ``new`` taken from the columns it gives, or added. Keeping
    input columns in one struct lets them have any name."""
    columns = {name.lower(): F.col(row)[name].alias(name) for name in df.columns}
    return list((columns | {name.lower(): F.col(source).alias(name) for name, source in new.items()}).values())


def text_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of about ``limit`` bytes of text,
    one row at least, which bounds what is made from a slice."""
    for batch in batches:
        start, size = 0, 0
        for end, length in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
            if size and size + length > limit:
                yield batch.slice(start, end - start)
                start, size = end, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a fixed quarter, by its id."""
    rest = F.crc32(F.col(id_col).cast("string").cast("binary")) % 4
    return F.coalesce(rest == 2, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, class_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each class, or all of a smaller one: those with
    the lowest hashes of their ids, so the choice is the same on every run."""
    sizes = {row[0]: row[1] for row in rows.groupBy(class_col).count().collect()}
    position = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000))
    share = F.lit(0)
    for name, size in sizes.items():
        share = F.when(F.col(class_col) == name, min(1_000_000, round(1e6 * limit / size))).otherwise(share)
    return rows.where(position < share)
