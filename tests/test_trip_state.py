"""Trips cut into batches anywhere give the rows of the batch jobs."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.plans import kinematics, road
from roadlens.schemas import CAN_COLUMNS
from roadlens.session import stored
from roadlens.sources.history import can_samples, fcds_samples
from roadlens.streaming import trip_state as S
from tests.compare import same_multiset


def rows(df, like):
    return [tuple(r) for r in df.select(like.columns).collect()]


def test_runs_and_episodes_continue_over_batches(spark, data_root, tmp_path, cuts=3):
    folder = f"{data_root}/sf0.001"
    # The busiest trips, so that runs and braking episodes lie across the cuts.
    busy = [r.trip_id for r in can_samples(spark, folder).groupBy("trip_id").count().orderBy(F.desc("count"), "trip_id").limit(6).collect()]
    can = can_samples(spark, folder).where(F.col("trip_id").isin(busy)).dropDuplicates(["trip_id", "timestamp"]).cache()
    fcds = fcds_samples(spark, folder).where(F.col("trip_id").isin(busy)).dropDuplicates(["trip_id", "timestamp"]).cache()
    # Batches of about equal size, with all rows of an instant in one.
    share = F.percent_rank().over(Window.partitionBy("trip_id").orderBy(S.US))
    every = S.unify(can, fcds).withColumn("batch", F.least(F.floor(share * cuts) + 1, F.lit(cuts))).cache()
    carried, events = spark.createDataFrame([], S.CARRIED_SCHEMA), []
    for batch in range(1, cuts + 1):
        found, carried = S.advance(every.where(F.col("batch") == batch).drop("batch"), carried, lambda df: stored(df, "aligned"))
        for name, part in (("events", found), ("carried", carried)):
            part.write.parquet(f"{tmp_path}/{name}/{batch}")
        events.append(spark.read.parquet(f"{tmp_path}/events/{batch}"))
        carried = spark.read.parquet(f"{tmp_path}/carried/{batch}")
    # Long after the last sample, the runs that are still open are closed.
    idle = S.paused(carried, int(dt.datetime(2100, 1, 1).timestamp() * 1_000_000)).where("idle")
    events.append(S.closed_runs(idle))
    whole = events[0]
    for part in events[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    braking = S.latest_braking(S.braking_updates(whole))
    for got, want in (
        (S.overspeed_rows(whole), road.overspeeding(can, fcds)),
        (braking, kinematics.average_braking_time(can).where("episodes > 0")),
        (S.kinematic_rows(whole), kinematics.kinematics(can)),
        (S.aligned_samples(whole), road.align_road(can, fcds)),
    ):
        ok, msg = same_multiset(rows(got, got), rows(want, got))
        assert ok and want.count(), msg


def test_rows_behind_their_trip_are_left_out(spark):
    def batch(*seconds):
        start = dt.datetime(2026, 3, 2)
        values = [{"timestamp": start + dt.timedelta(seconds=s), "trip_id": "a"} for s in seconds]
        can = spark.createDataFrame(
            [tuple(v.get(c.name, 0 if c.dataType.typeName() == "long" else 0.0) for c in S.CAN_SCHEMA) for v in values], S.CAN_SCHEMA)
        fixes = spark.createDataFrame([], S.FCDS_SCHEMA)
        return S.unify(can.select(CAN_COLUMNS), fixes)

    kept = lambda df: stored(df, "aligned")
    _, carried = S.advance(batch(1, 5), spark.createDataFrame([], S.CARRIED_SCHEMA), kept)
    events, _ = S.advance(batch(3, 6), kept(carried), kept)
    assert [(r.ts_us - r.prev_us) / 1e6 for r in events.where("out_kind = 'sample'").collect()] == [1.0]


def test_progress_comes_with_the_aligned_rows_and_closes_paused_runs(spark, data_root):
    folder = f"{data_root}/odd"
    final = S.unify(can_samples(spark, folder), fcds_samples(spark, folder))
    late = F.timestamp_micros(F.lit(int(dt.datetime(2100, 1, 1).timestamp() * 1_000_000)))
    mark = final.limit(1).select(
        F.lit(S.PROGRESS_TRIP).alias("trip_id"), late.alias("timestamp"), F.lit(-1).alias(S.KIND),
        *[F.lit(None).cast(final.schema[c].dataType).alias(c) for c in final.columns[3:-1]], F.unix_micros(late).alias(S.US))
    aligned = []

    def kept(df):
        aligned.append(df.columns)
        return stored(df, "aligned")

    events, carried = S.advance(final.unionByName(mark), spark.createDataFrame([], S.CARRIED_SCHEMA), kept, columns=S.MEASURED)
    # Only measured columns are stored; runs that are still open are idle at the progress row.
    assert {"speedLimit", "gx"} <= set(aligned[0]) and not {"voltage", "linkid"} & set(aligned[0])
    open_runs = carried.where("run IS NOT NULL")
    assert open_runs.count() and not open_runs.where("NOT idle").count()
    assert not events.where(F.col("trip_id") == S.PROGRESS_TRIP).count()
