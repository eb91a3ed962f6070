"""Live board: the current state of every trip on the topics.

A trip's row needs only its earliest instant, its greatest speed, its latest
sample and its latest fix. Each can be merged from parts in any order, and a
repeated part changes nothing. So the stored history and every micro-batch add
one small row per trip they touch, and reading the board merges them. Late
records count, and one trip with most of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.units import MISSING_SPEED
from roadlens.schemas import CAN_COLUMNS, CAN_SCHEMA, FCDS_COLUMNS, FCDS_SCHEMA, TRIP, TS
from roadlens.sources.wire import decode_wire, quarantined, well_formed
from roadlens.streaming.batches import read_batches, write_batch


def _state_type(schema: T.StructType) -> T.StructType:
    """The instant first and then the other columns, so that the greatest
    value is the latest one, with ties settled in record order."""
    return T.StructType([c for c in schema.fields if c.name != TRIP])


PART_SCHEMA = T.StructType([
    T.StructField(TRIP, T.StringType()),
    T.StructField("live", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("top_speed", T.LongType()),
    T.StructField("sample", _state_type(CAN_SCHEMA)),
    T.StructField("fix", _state_type(FCDS_SCHEMA)),
])


def _sample_parts(can: DataFrame, live: bool) -> DataFrame:
    return can.groupBy(TRIP).agg(
        F.lit(live).alias("live"),
        F.min(TS).alias("start_time"),
        F.max(F.when(F.col("dashboard_speed") != MISSING_SPEED, F.col("dashboard_speed"))).alias("top_speed"),
        F.max(F.struct(*[c for c in CAN_COLUMNS if c != TRIP])).alias("sample"),
        F.lit(None).cast(PART_SCHEMA["fix"].dataType).alias("fix"),
    )


def _fix_parts(fcds: DataFrame) -> DataFrame:
    return fcds.groupBy(TRIP).agg(
        F.lit(False).alias("live"),
        F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(None).cast("long").alias("top_speed"),
        F.lit(None).cast(PART_SCHEMA["sample"].dataType).alias("sample"),
        F.max(F.struct(*[c for c in FCDS_COLUMNS if c != TRIP])).alias("fix"),
    )


def add_history(history: DataFrame, board_path: str) -> None:
    """Let trips continue from their stored samples. Running it again replaces
    what it added before."""
    write_batch(_sample_parts(history, live=False), board_path, 0)


def start_board_job(
    records: DataFrame, record: str, board_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the board up to date with one topic ("can" or "fcds"); both jobs
    write to the same board."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = CAN_COLUMNS if record == "can" else FCDS_COLUMNS
        decoded = decode_wire(batch, record, columns=columns).persist()
        try:
            good = well_formed(decoded)
            write_batch(_sample_parts(good, live=True) if record == "can" else _fix_parts(good), board_path, batch_id)
            write_batch(quarantined(decoded), quarantine_path, batch_id)
        finally:
            decoded.unpersist()

    query = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return query.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """One row per trip with a sample on the topic. Speeds are km/h, null where
    the signal was missing; the position is null before the first fix."""
    merged = read_batches(spark, board_path, PART_SCHEMA).groupBy(TRIP).agg(
        F.bool_or("live").alias("live"),
        F.min("start_time").alias("start_time"),
        F.max("top_speed").alias("top_speed"),
        F.max("sample").alias("sample"),
        F.max("fix").alias("fix"),
    )
    speed = F.col("sample.dashboard_speed")
    return merged.where("live").select(
        TRIP,
        "start_time",
        F.col("sample.timestamp").alias("last_time"),
        F.when(speed != MISSING_SPEED, speed / F.lit(100.0)).alias("last_speed"),
        (F.col("top_speed") / F.lit(100.0)).alias("max_speed"),
        "sample.soc_bar",
        F.col("fix.timestamp").alias("fix_time"),
        F.col("fix.location_latitude").alias("latitude"),
        F.col("fix.location_longitude").alias("longitude"),
        "fix.linkid",
        F.col("fix.speedLimit").alias("speed_limit"),
    )
