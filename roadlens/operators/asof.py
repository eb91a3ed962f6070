"""As-of join of vehicle-bus samples to the latest road fix of their trip.

A range join (each sample against every fix of the previous seconds) builds
all pairs in a window and explodes on the default trip id, where many cars
interleave. Instead both record types are put on one ordered timeline per
trip, with fixes sorted before samples of the same instant, and the latest
fix is carried forward to every sample with the bucketed scan of
:mod:`roadlens.operators.timeline`. That is one shuffle of both inputs and
linear work, whatever the tolerance.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.timeline import (
    BUCKET,
    Timeline,
    build_timeline,
    scan_many,
)
from roadlens.schemas import CAN_COLUMNS, ROAD_COLUMNS, TRIP, TS

KIND = "_kind"
_FIX, _CAN = 0, 1


def aligned_timeline(
    can: DataFrame,
    fcds: DataFrame,
    tolerance_seconds: float = 5.0,
    bucket_seconds: int | None = None,
    prev_cols: list[str] | None = None,
    more_cols: tuple[str, ...] = (),
    columns: Collection[str] | None = None,
) -> Timeline:
    """Kept can samples with the road data of their trip's latest kept fix at
    or before them, if that fix is at most ``tolerance_seconds`` older.

    Both inputs keep one row per trip and instant (the greatest on the other
    columns). Output rows hold the 23 can columns, ``road_timestamp`` and the
    18 road columns, null when nothing matches; a fix is taken whole, so a
    null curvature is never filled from an older fix.

    With ``prev_cols``, rows also get struct ``prev``: the timestamp and
    ``prev_cols`` of the previous kept sample of the trip. It is carried in
    the same scan as the fix: on a sample row the fix value is null, so the
    last fix strictly before the row equals the last fix up to it.

    ``more_cols`` are further columns of ``can`` that stay with their sample.

    ``columns`` names the can and road columns that are needed, beside the trip and
    the two instants; all by default. Whole rows still decide which one of an instant
    is kept, but only these columns are carried along the timeline.
    """
    can_rest = [*CAN_COLUMNS[2:], *more_cols]
    can_struct = F.struct(*[F.col(c) for c in can_rest])
    fix_struct = F.struct(*[F.col(c) for c in ROAD_COLUMNS])
    can_rows = can.select(
        TRIP, TS, F.lit(_CAN).alias(KIND), can_struct.alias("_can"),
        F.lit(None).cast(fcds.select(fix_struct.alias("s")).schema["s"].dataType).alias("_fix"),
    )
    fix_rows = fcds.select(
        TRIP, TS, F.lit(_FIX).alias(KIND),
        F.lit(None).cast(can.select(can_struct.alias("s")).schema["s"].dataType).alias("_can"),
        fix_struct.alias("_fix"),
    )
    tl = build_timeline(
        can_rows.unionByName(fix_rows),
        order=(TS, KIND),
        bucket_seconds=bucket_seconds,
        dedup=True,
    )
    wanted = lambda names: [c for c in names if columns is None or c in columns]
    can_out, road_out = [*wanted(CAN_COLUMNS[2:]), *more_cols], wanted(ROAD_COLUMNS)
    if columns is not None:
        carried = dict.fromkeys([*can_out, *(prev_cols or [])])
        tl = tl.with_df(tl.df.select(TRIP, TS, KIND, BUCKET, "_fix", F.struct(*[F.col(f"_can.{c}").alias(c) for c in carried]).alias("_can")))
    fix_value = F.when(
        F.col(KIND) == _FIX,
        F.struct(F.col(TS).alias("road_timestamp"), *[F.col(f"_fix.{c}").alias(c) for c in road_out]),
    )
    carries = {"_match": fix_value}
    if prev_cols is not None:
        fields = [F.col(TS).alias("timestamp")] + [F.col(f"_can.{c}").alias(c) for c in prev_cols]
        carries["prev"] = F.when(F.col(KIND) == _CAN, F.struct(*fields))
    tl = scan_many(tl, carries, how="last", include_current=False)
    age_us = F.unix_micros(F.col(TS)) - F.unix_micros(F.col("_match.road_timestamp"))
    fresh = age_us <= F.lit(int(round(tolerance_seconds * 1_000_000)))
    road = F.when(fresh, F.col("_match"))
    out = tl.df.where(F.col(KIND) == _CAN).select(
        TS,
        TRIP,
        *[F.col(f"_can.{c}").alias(c) for c in can_out],
        road.alias("_road"),
        BUCKET,
        *(["prev"] if prev_cols is not None else []),
    )
    out = out.select(
        TS,
        TRIP,
        *can_out,
        F.col("_road.road_timestamp").alias("road_timestamp"),
        *[F.col(f"_road.{c}").alias(c) for c in road_out],
        BUCKET,
        *(["prev"] if prev_cols is not None else []),
    )
    return Timeline(out, (TRIP,), (TS,))


def align_road(can: DataFrame, fcds: DataFrame, tolerance_seconds: float = 5.0) -> DataFrame:
    """Public form of :func:`aligned_timeline` without the bucket column."""
    return aligned_timeline(can, fcds, tolerance_seconds).df.drop(BUCKET)
