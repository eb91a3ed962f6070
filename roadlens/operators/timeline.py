"""Ordered per-trip series that stay balanced when one trip is huge.

Most measures compare a sample with the previous or next sample of its trip,
or follow runs of samples through time. The obvious plan, a window partitioned
by ``trip_id``, sends all rows of one trip to one task. Units without a trip
counter share one default id that holds a large share of all rows, so that
plan does not scale.

A :class:`Timeline` partitions rows by the series key plus a time bucket
(``floor(epoch / bucket)``), so a long trip is spread over many tasks. Each
scan (previous value, last non-null value, running sum or maximum) is done
in three exact steps:

1. a window over each ``(key, bucket)`` computes the in-bucket result;
2. a small per-bucket summary (one row per key and bucket) is scanned across
   buckets with a window over the key alone, giving what flows into each
   bucket from earlier buckets;
3. that carry-in is joined back on ``(key, bucket)``, which is the partitioning
   the rows already have, so the large side is not shuffled again.

Only the summary is shuffled by the key alone; it has one row per bucket that
holds data, which stays small even for the default trip id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schemas import TRIP, TS

BUCKET = "_bucket"
# Default time bucket. At 1 Hz a normal trip puts 60 rows in a bucket; the
# default trip id is cut into one group per minute of fleet time. A session
# can change it with this setting (smaller when one id is very dense).
DEFAULT_BUCKET_SECONDS = 60
BUCKET_SETTING = "roadlens.timeline.bucketSeconds"


def bucket_seconds_of(df: DataFrame) -> int:
    """The bucket width set on the session, or the default."""
    value = df.sparkSession.conf.get(BUCKET_SETTING, None)
    return int(value) if value else DEFAULT_BUCKET_SECONDS


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


@dataclass(frozen=True)
class Timeline:
    """Rows of ordered series, hash-partitioned by ``keys`` + time bucket.

    ``order`` lists the columns that order rows within a series; the first is
    the instant the bucket is taken from. Rows must be unique on
    ``keys + order``.
    """

    df: DataFrame
    keys: tuple[str, ...] = (TRIP,)
    order: tuple[str, ...] = (TS,)

    @property
    def part(self) -> list[str]:
        return [*self.keys, BUCKET]

    def with_df(self, df: DataFrame) -> Timeline:
        return replace(self, df=df)

    def window(self, descending: bool = False):
        cols = [F.col(c).desc() if descending else F.col(c).asc() for c in self.order]
        return Window.partitionBy(*self.part).orderBy(*cols)


def build_timeline(
    df: DataFrame,
    keys: Sequence[str] = (TRIP,),
    order: Sequence[str] = (TS,),
    bucket_seconds: int | None = None,
    dedup: bool = False,
) -> Timeline:
    """Partition ``df`` into a :class:`Timeline`, optionally keeping one row per
    ``keys + order``: the row greatest on the remaining columns, in column
    order, nulls lowest. The de-duplication shares the single shuffle.
    ``bucket_seconds`` defaults to the session setting (see
    :func:`bucket_seconds_of`)."""
    keys, order = tuple(keys), tuple(order)
    if bucket_seconds is None:
        bucket_seconds = bucket_seconds_of(df)
    # A row without a key or an instant belongs to no series. Stating this
    # filter up front also keeps both inputs of the carry join identical, so
    # Spark reuses one shuffle for them instead of scanning twice.
    present = F.lit(True)
    for c in (*keys, order[0]):
        present = present & F.col(c).isNotNull()
    keyed = df.where(present).withColumn(BUCKET, time_bucket(F.col(order[0]), bucket_seconds))
    keyed = keyed.repartition(*keys, BUCKET)
    if dedup:
        keyed = keep_greatest(keyed, [*keys, BUCKET, *order])
    return Timeline(keyed, keys, order)


def keep_greatest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest on the other columns in column order,
    with nulls lowest. Exact repeats collapse to one row."""
    rest = [c for c in df.columns if c not in key and c != BUCKET]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _join_carry(tl: Timeline, df: DataFrame, carry: DataFrame) -> DataFrame:
    # The carry table is re-partitioned on exactly the timeline's partition
    # columns so the join keeps the big side where it is.
    carry = carry.repartition(*tl.part)
    return df.join(carry, on=tl.part, how="left")


def _last_parts(reverse: bool, order_key: Column):
    pick = F.min_by if reverse else F.max_by

    def inner(v: str, w):
        return F.last(v, ignorenulls=True).over(w)

    def tail(v: str):
        return pick(F.col(v), F.when(F.col(v).isNotNull(), order_key))

    def across(c: Column, wb):
        return F.last(c, ignorenulls=True).over(wb)

    def combine(a: Column, b: Column):
        return F.coalesce(a, b)

    return inner, tail, across, combine


def _sum_parts():
    def inner(v: str, w):
        return F.sum(v).over(w)

    def tail(v: str):
        return F.sum(v)

    def across(c: Column, wb):
        return F.sum(c).over(wb)

    def combine(a: Column, b: Column):
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return inner, tail, across, combine


def _max_parts():
    def inner(v: str, w):
        return F.max(v).over(w)

    def tail(v: str):
        return F.max(v)

    def across(c: Column, wb):
        return F.max(c).over(wb)

    def combine(a: Column, b: Column):
        return F.greatest(a, b)

    return inner, tail, across, combine


def scan(
    tl: Timeline,
    value: Column,
    name: str,
    how: str = "last",
    include_current: bool = True,
    reverse: bool = False,
) -> Timeline:
    """Add column ``name``: an aggregate of ``value`` over all earlier rows of
    the series (later rows when ``reverse``), including the row itself when
    ``include_current``.

    ``how``: ``"last"`` = nearest non-null value, ``"sum"`` = running sum
    (0 when nothing precedes), ``"max"`` = running maximum.
    """
    return scan_many(tl, {name: value}, how, include_current, reverse)


def scan_many(
    tl: Timeline,
    values: dict[str, Column],
    how: str = "last",
    include_current: bool = True,
    reverse: bool = False,
) -> Timeline:
    """:func:`scan` of several values with the same frame in one pass: one
    window, one per-bucket summary and one carry join for all of them."""
    w = tl.window(descending=reverse).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    order_key = F.struct(*[F.col(c) for c in tl.order])
    if how == "last":
        inner, tail, across, combine = _last_parts(reverse, order_key)
    elif how == "sum":
        inner, tail, across, combine = _sum_parts()
    elif how == "max":
        inner, tail, across, combine = _max_parts()
    else:
        raise ValueError(f"unknown scan {how!r}")

    df = tl.df
    for i, (name, value) in enumerate(values.items()):
        df = df.withColumn(f"_scan_v{i}", value).withColumn(name, inner(f"_scan_v{i}", w))
    bucket_order = F.col(BUCKET).desc() if reverse else F.col(BUCKET).asc()
    wb = (
        Window.partitionBy(*tl.keys)
        .orderBy(bucket_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tails = df.groupBy(*tl.part).agg(*[tail(f"_scan_v{i}").alias(f"_tail{i}") for i in range(len(values))])
    carry = tails.select(
        *tl.part, *[across(F.col(f"_tail{i}"), wb).alias(f"_carry{i}") for i in range(len(values))]
    )
    out = _join_carry(tl, df, carry)
    for i, name in enumerate(values):
        out = out.withColumn(name, combine(F.col(name), F.col(f"_carry{i}"))).drop(f"_scan_v{i}", f"_carry{i}")
    return tl.with_df(out)


def with_previous(tl: Timeline, cols: Sequence[str], name: str = "prev") -> Timeline:
    """Add struct ``name`` holding the order columns and ``cols`` of the
    previous row of the series (null for the first row)."""
    fields = list(dict.fromkeys([*tl.order, *cols]))
    return scan(tl, F.struct(*fields), name, how="last", include_current=False)


def with_next(tl: Timeline, cols: Sequence[str], name: str = "next") -> Timeline:
    """Add struct ``name`` holding the order columns and ``cols`` of the next
    row of the series (null for the last row)."""
    fields = list(dict.fromkeys([*tl.order, *cols]))
    return scan(tl, F.struct(*fields), name, how="last", include_current=False, reverse=True)


def mark_runs(
    tl: Timeline,
    member: Column,
    continues: Column | None = None,
    prev_cols: Sequence[str] = (),
    name: str = "run_id",
) -> Timeline:
    """Label the maximal runs of consecutive rows for which ``member`` holds.

    Rows outside any run get a null ``name``; the rows of one run share a
    label that no other run of the series has.

    Without ``continues`` the label is the running count of non-member rows:
    it is constant inside a run and grows across the rows that separate two
    runs, so one scan suffices. With ``continues``, a member row also starts
    a new run when ``continues`` (which may read the previous row's
    ``prev_cols`` as ``prev.<col>``) is false, and the label is the running
    count of run starts.
    """
    df = tl.df.withColumn("_member", F.coalesce(member, F.lit(False)))
    if continues is None:
        tl2 = scan(tl.with_df(df), (~F.col("_member")).cast("long"), "_runs", how="sum")
        out = tl2.df
    else:
        # A ``prev`` column of the caller is set aside while this one is used.
        saved = "prev" in df.columns
        if saved:
            df = df.withColumnRenamed("prev", "_saved_prev")
        tl2 = with_previous(tl.with_df(df), ["_member", *prev_cols], name="prev")
        cont = F.coalesce(continues, F.lit(False))
        start = F.col("_member") & ~(F.coalesce(F.col("prev._member"), F.lit(False)) & cont)
        df = tl2.df.withColumn("_start", start.cast("long")).drop("prev")
        if saved:
            df = df.withColumnRenamed("_saved_prev", "prev")
        out = scan(tl.with_df(df), F.col("_start"), "_runs", how="sum").df
    out = out.withColumn(name, F.when(F.col("_member"), F.col("_runs")))
    return tl.with_df(out.drop("_member", "_start", "_runs"))
