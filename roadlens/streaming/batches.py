"""Exactly-once table writes from ``foreachBatch``.

A micro-batch that is retried after a failure gets the same batch id. Each
batch's rows go to their own ``run=<query id>/batch=<id>`` folder, written in
overwrite mode, so a retried batch replaces its earlier partial or complete
output instead of adding rows again. The query id lives in the checkpoint: a
restarted query keeps its folders, and a new checkpoint, which counts batches
from 0 again, adds to the table. A table is read back as all batch folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Columns that the folders of a batch stand for.
PLACE = [T.StructField("run", T.StringType(), True), T.StructField("batch", T.LongType(), True)]

#: Whole samples and fixes take a fifth less disk than with Spark's default codec.
CODEC = "zstd"


def run_of(df: DataFrame) -> str:
    """The id of the streaming query that is running, ``none`` outside one."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so that joins with it cost nothing."""
    return spark.createDataFrame([], schema).limit(0)


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", CODEC).parquet(f"{table_path}/run={run_of(df)}/batch={batch_id}")


def read_batch(batch: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """What :func:`write_batch` has stored of a batch with the columns of ``batch``."""
    return batch.sparkSession.read.schema(batch.schema).parquet(f"{table_path}/run={run_of(batch)}/batch={batch_id}")


def insert_batch(df: DataFrame, table, batch_id: int, key: Sequence[str] = ()) -> None:
    """Insert a micro-batch into a :class:`roadlens.sinks.tables.JdbcTable` once,
    also if it is retried. With ``key`` columns, its rows replace earlier ones."""
    table.load(df, run_of(df), batch_id, key)


def write_carried(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store what a batch leaves to the next one and read it back. Two folders take
    turns, so a retried batch finds what it started from."""
    own = f"{path}/run={run_of(df)}/turn={batch_id % 2}"
    df.write.mode("overwrite").option("compression", CODEC).parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def read_carried(batch: DataFrame, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the batch before ``batch_id`` has left; nothing for the first one."""
    if batch_id == 0:
        return no_rows(batch.sparkSession, schema)
    return batch.sparkSession.read.schema(schema).parquet(f"{path}/run={run_of(batch)}/turn={(batch_id - 1) % 2}")


def read_batches(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All rows written by :func:`write_batch` (the batch column dropped).

    Before the first batch is written the table has no files; with a
    ``schema`` that reads as an empty table."""
    reader = spark.read.option("basePath", table_path)
    if schema is not None:
        full = T.StructType([*schema.fields, *PLACE])
        reader = reader.schema(full)
    try:
        return reader.parquet(f"{table_path}/run=*/batch=*").drop("run", "batch")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
