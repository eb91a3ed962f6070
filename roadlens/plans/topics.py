"""Batch jobs over raw topic records: decode with quarantine, and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.timeline import build_timeline, scan
from roadlens.schemas import TRIP, TS
from roadlens.session import run_dir
from roadlens.sinks.tables import ParquetTable
from roadlens.sources.history import read_table
from roadlens.sources.wire import decode_wire, decoded_schema, quarantined, well_formed


def decode_to_tables(wire: DataFrame, record: str, target: ParquetTable, quarantine: ParquetTable) -> None:
    """Decode once and write well-formed records (every field plus partition
    and offset) to ``target`` and malformed ones (partition, offset, reason)
    to ``quarantine``. The decoded frame is kept for the second write, so
    records are decoded only once."""
    decoded = decode_wire(wire, record).persist()
    try:
        target.append(well_formed(decoded))
        quarantine.append(quarantined(decoded))
    finally:
        decoded.unpersist()


def late_messages(wire: DataFrame) -> DataFrame:
    """Per decoded trip: well-formed records, how many arrived after a record
    of the same trip with a later sample time, and the largest shortfall.

    Arrival order is append time, then partition, then offset. The running
    maximum of earlier arrivals is a bucketed scan over the trip's arrivals,
    so the default trip id is spread over many tasks.
    """
    arrivals = wire.select("value", "partition", "offset", F.col("timestamp").alias("_arrival"))
    decoded = decode_wire(arrivals, "can", passthrough=["_arrival"], columns=[TRIP, TS])
    good = decoded.where(F.col("error").isNull()).select(TRIP, TS, "kafka_partition", "kafka_offset", "_arrival")
    tl = build_timeline(good, keys=(TRIP,), order=("_arrival", "kafka_partition", "kafka_offset"))
    tl = scan(tl, F.unix_micros(TS), "_seen", how="max", include_current=False)
    short_ms = F.when(
        F.col("_seen") > F.unix_micros(TS), F.floor((F.col("_seen") - F.unix_micros(TS)) / 1000).cast("long")
    )
    return tl.df.withColumn("_short", short_ms).groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_short").alias("late_messages"),
        F.coalesce(F.max("_short"), F.lit(0).cast("long")).alias("max_lateness_ms"),
    )


# ---------------------------------------------------------------- jobs


def _decode_job(spark: SparkSession, folder: str, record: str) -> DataFrame:
    base = run_dir(spark, f"{record}_decode")
    target, quarantine = ParquetTable(f"{base}/decoded"), ParquetTable(f"{base}/quarantine")
    decode_to_tables(read_table(spark, folder, f"{record}_wire"), record, target, quarantine)
    schema = decoded_schema(record)
    return target.read(spark).select(*[f.name for f in schema.fields if f.name != "error"])


def can_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    return _decode_job(spark, folder, "can")


def fcds_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    return _decode_job(spark, folder, "fcds")


def late_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_messages(read_table(spark, folder, "can_wire"))
