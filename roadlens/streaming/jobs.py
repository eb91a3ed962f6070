"""Continuous result-table jobs over the sample streams.

``start_finalizer`` holds rows until they are final, and ``start_trip_tables``
follows each trip through them and writes the selected tables.
``start_moving_average`` keeps the sliding-window mean speed. Every table is written with exactly-once batch
folders; the stream positions and operator state live in the checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.units import kmh
from roadlens.operators.timeline import build_timeline
from roadlens.plans.kinematics import window_means, window_sums
from roadlens.plans.safety import few_exceed
from roadlens.schemas import CAN_COLUMNS, TRIP, TS
from roadlens.streaming import finalize as F_
from roadlens.streaming import trip_state as S
from roadlens.streaming.batches import insert_batch, read_batch, read_batches, read_carried, write_batch, write_carried

#: The result tables that follow each trip in order. ``align_road``,
#: ``kinematics`` (all five changes in one table) and ``is_safe`` (a verdict on each
#: trip, kept up to date while it is under way) can be chosen as well.
TRIP_TABLES = (
    "lateral_jerk",
    "longitudinal_jerk",
    "acceleration",
    "eco_zone_variation",
    "steering_angle_variation",
    "average_braking_time",
    "road_curvature",
    "delta_speed_limit",
    "overspeeding",
    "differences",
)


def _micros(spark: SparkSession, interval: str) -> int:
    epoch = F.timestamp_micros(F.lit(0))
    return spark.range(1).select(F.unix_micros(epoch + F.expr(f"INTERVAL {interval}"))).first()[0]


def start_finalizer(
    can: DataFrame,
    fcds: DataFrame | None,
    final_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness: str = S.LATENESS,
) -> StreamingQuery:
    """First stage: store rows under ``final_path`` once they are final, and how far
    the streams are final. Rows that wait are kept beside the query's checkpoint.
    With both streams, the slower one decides."""
    rows = F_.final_rows(can, fcds)
    kinds = 1 if fcds is None else 2
    lateness_us = _micros(rows.sparkSession, lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        F_.pass_on(batch, final_path, checkpoint, batch_id, kinds, lateness_us)

    return (
        rows.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def start_trip_tables(
    final: DataFrame,
    base_path: str,
    checkpoint: str,
    tables: tuple[str, ...] = TRIP_TABLES,
    limits: DataFrame | None = None,
    trigger: dict | None = None,
    jdbc_tables: dict | None = None,
) -> StreamingQuery:
    """Second stage: write the chosen tables under ``base_path/<table>``.

    ``final`` is the first stage's table, read by
    :func:`roadlens.streaming.finalize.read_final`. What trips carry from batch to
    batch, a row for each, is kept beside the query's checkpoint.
    ``jdbc_tables`` (table name -> :class:`roadlens.sinks.tables.JdbcTable`)
    also inserts each batch's rows into the result database, once each.
    ``limits`` (road_class, threshold) is a static table computed once from
    history; it is needed for ``differences`` and ``is_safe``. In the database a
    trip has one row of ``is_safe``, which newer verdicts replace.
    """
    if {"differences", "is_safe"} & set(tables):
        if limits is None:
            raise ValueError("differences and is_safe need the thresholds table")
        # One row per road class, computed here and not again for every batch.
        limits = limits.sparkSession.createDataFrame(limits.collect(), limits.schema)
    measures = [name for name in tables if name != "align_road"]
    views = {
        "kinematics": S.kinematic_rows,
        "lateral_jerk": _change("lateral_jerk"),
        "longitudinal_jerk": _change("longitudinal_jerk"),
        "acceleration": _change("acceleration"),
        "eco_zone_variation": _change("eco_variation", "variation"),
        "steering_angle_variation": _change("steering_variation", "variation"),
        "overspeeding": S.overspeed_rows,
        "average_braking_time": S.braking_updates,
        "road_curvature": S.curvature_rows,
        "delta_speed_limit": S.delta_rows,
        "differences": lambda b: S.difference_rows(b, limits),
    }

    def verdicts(events: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        path = f"{checkpoint}/verdicts"
        before = read_carried(batch, path, batch_id, S.COUNTED)
        counts = write_carried(S.counted(before, S.difference_rows(events, limits)), path, batch_id)
        return counts.where("changed").drop("changed").withColumn("is_safe", few_exceed())

    def store(name: str, found: DataFrame, batch_id: int) -> None:
        write_batch(found, f"{base_path}/{name}", batch_id)
        if jdbc_tables and name in jdbc_tables:
            insert_batch(found, jdbc_tables[name], batch_id, (TRIP,) if name == "is_safe" else ())

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_carried(batch, f"{checkpoint}/carried", batch_id, S.CARRIED_SCHEMA)
        if "align_road" in tables:
            store("align_road", S.aligned_rows(batch, before), batch_id)
        if not measures:
            write_carried(S.last_rows(batch, before), f"{checkpoint}/carried", batch_id)
            return
        step = count()
        kept = lambda rows: write_carried(rows, f"{checkpoint}/aligned/step={next(step)}", batch_id)
        events, after = S.advance(batch, before, kept, columns=S.MEASURED)
        after = write_carried(after, f"{checkpoint}/carried", batch_id)
        newly_idle = after.where("idle").join(before.where("idle").select(TRIP), TRIP, "left_anti")
        events = events.unionByName(S.closed_runs(newly_idle), allowMissingColumns=True)

        def write(name: str) -> None:
            store(name, verdicts(events, batch, batch_id) if name == "is_safe" else views[name](events), batch_id)

        # Some tables at a time, as in the batch job; the threads know the running query.
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(inheritable_thread_target(batch.sparkSession)(write), measures))

    return (
        final.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def _change(measure: str, column: str | None = None):
    """One change since the previous sample, as a table of its own."""
    return lambda events: S.kinematic_rows(events).select(TS, TRIP, F.col(measure).alias(column or measure))


def read_result(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """The rows of a streamed result table. ``average_braking_time`` and ``is_safe``
    are stored as updates; their rows are the latest of each trip."""
    rows = read_batches(spark, f"{base_path}/{name}")
    latest = {"average_braking_time": S.latest_braking, "is_safe": S.latest_verdicts}
    return latest[name](rows) if name in latest else rows


def start_speed_table(samples: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The speed table from a stream of decoded samples, one row for each."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    # Chosen before the batches are cut, so that other columns are never read.
    return (
        samples.select(TS, TRIP, kmh().alias("speed")).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def start_moving_average(
    can: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    size_seconds: int = 10,
    slide_seconds: int = 5,
    lateness: str = S.LATENESS,
) -> StreamingQuery:
    """Sliding-window mean km/h per trip; each window is stored once, when all its
    samples are final. Samples wait for that in files, as in the first stage, so
    their number takes no memory. Only the sums of windows that are still open are
    carried from batch to batch. Repeats and retransmissions count once. Samples of
    earlier batches under ``checkpoint/final`` are not read again and may be removed."""
    # The greatest row of an instant is found by the columns up to the speed.
    deciding = CAN_COLUMNS[2 : CAN_COLUMNS.index("dashboard_speed") + 1]
    rows = can.select(TRIP, TS, F.lit(1).alias(S.KIND), *deciding, F.unix_micros(TS).alias(S.US)).where(F.col(S.US).isNotNull())
    lateness_us = _micros(rows.sparkSession, lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        F_.pass_on(batch, f"{checkpoint}/final", checkpoint, batch_id, 1, lateness_us)
        final = read_batch(batch, f"{checkpoint}/final", batch_id)
        is_progress = F.col(TRIP) == S.PROGRESS_TRIP
        until = final.where(is_progress).agg(F.max(S.US)).first()[0]
        kept = build_timeline(final.where(~is_progress).select(TS, TRIP, *deciding), dedup=True)
        new = window_sums(kept.df, size_seconds, slide_seconds)
        before = read_carried(batch, f"{checkpoint}/windows", batch_id, new.schema)
        sums = before.unionByName(new).groupBy(TRIP, "w").agg(F.sum("samples").alias("samples"), F.sum("_sum").alias("_sum"))
        is_open = F.coalesce(F.unix_micros("w.end") > F.lit(until) + 1, F.lit(True))
        sums = write_carried(sums.withColumn("open", is_open), f"{checkpoint}/sums", batch_id)
        write_batch(window_means(sums.where("NOT open")), table_path, batch_id)
        write_carried(sums.where("open").drop("open"), f"{checkpoint}/windows", batch_id)

    return (
        rows.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
