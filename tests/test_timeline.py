"""The bucketed scans equal a plain per-trip window, whatever the bucket
width: series are cut into many buckets here on purpose."""

import random
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.operators.timeline import build_timeline, mark_runs, scan, with_next, with_previous

BASE = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        trip = rnd.choice(["a", "b", "A", "c d", "é"])
        ts = BASE + timedelta(milliseconds=rnd.randrange(0, 120_000))
        v = rnd.choice([None, 0, 1, 2, 5])
        rows.append((trip, ts, v))
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "trip_id string, timestamp timestamp, v long")
    return df.dropDuplicates(["trip_id", "timestamp"])


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 80), width=st.sampled_from([1, 3, 7, 60]))
def test_scans_match_plain_windows(spark, seed, n, width):
    df = _frame(spark, _rows(seed, n))
    tl = build_timeline(df, bucket_seconds=width)
    tl = with_previous(tl, ["v"])
    tl = with_next(tl, ["v"])
    tl = scan(tl, F.col("v"), "last_v", how="last")
    tl = scan(tl, F.coalesce(F.col("v"), F.lit(0)), "sum_v", how="sum")
    tl = scan(tl, F.col("v"), "max_v", how="max", include_current=False)
    tl = mark_runs(tl, F.col("v") > 0)
    got = tl.df.select(
        "trip_id", "timestamp", F.col("prev.timestamp").alias("p"), F.col("next.timestamp").alias("n"),
        "last_v", "sum_v", "max_v", "run_id",
    )
    w = Window.partitionBy("trip_id").orderBy("timestamp")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    member = F.coalesce(F.col("v") > 0, F.lit(False))
    want = df.select(
        "trip_id", "timestamp",
        F.lag("timestamp").over(w).alias("p"),
        F.lead("timestamp").over(w).alias("n"),
        F.last("v", ignorenulls=True).over(upto).alias("last_v"),
        F.sum(F.coalesce(F.col("v"), F.lit(0))).over(upto).alias("sum_v"),
        F.max("v").over(before).alias("max_v"),
        F.when(member, F.sum((~member).cast("long")).over(upto)).alias("run_id"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_runs_with_continuation_keep_an_existing_prev_column(spark):
    df = _frame(spark, _rows(11, 60))
    tl = with_previous(build_timeline(df, bucket_seconds=7), ["v"])
    before = sorted(tl.df.select("trip_id", "timestamp", "prev").collect())
    tl = mark_runs(tl, F.col("v").isNotNull(), continues=F.col("prev.v") == F.col("v"), prev_cols=["v"])
    after = sorted(tl.df.select("trip_id", "timestamp", "prev").collect())
    assert before == after
    assert "run_id" in tl.df.columns
