"""Ordered measures of trips on a stream, batch by batch.

The first stage (:mod:`roadlens.streaming.finalize`) hands over rows that are
final: no earlier row of their trip can follow. :func:`advance` continues every
trip of such a batch from what was carried over from the batches before it: the
last sample, the last fix, an open speeding run and the braking figures.

What is carried of a trip stands on its timeline as one more sample, in front of
the new ones. An open run or braking episode counts there with all that it has
gathered. So the batch jobs' operators do the work, which cut a trip into minutes
that run in parallel and are then stitched together, and the default trip id,
which many units share, is spread over all tasks.

Rows of a batch come out as events, tagged by ``out_kind``:

* ``sample``: a can sample with its previous sample's values and the road data of
  its latest fix at most ``tolerance`` older (the as-of join);
* ``fix``: a fix;
* ``braking``: the running count and mean length of a trip's braking episodes, if
  some ended in this batch;
* ``overspeed``: a closed speeding run, which a sample has ended or which the trip
  has not continued for ``trip_idle`` of event time.

The last sample, the last fix and the braking figures of a trip are kept however
long it pauses. A row that comes before what its trip has already passed on is left
out, so every row passed on is never revised.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.timecols import seconds_between
from roadlens.operators.asof import align_road, aligned_timeline
from roadlens.operators.timeline import scan_many
from roadlens.plans.road import excess, over_limit
from roadlens.plans.safety import few_exceed, is_safe_from
from roadlens.plans.samples import fcds_timeline
from roadlens.schemas import CAN_COLUMNS, CAN_SCHEMA, FCDS_SCHEMA, ROAD_COLUMNS, TRIP, TS
from roadlens.streaming.batches import no_rows

#: Watermark delay: rows up to 36 hours late are used, that instant included.
LATENESS = "36 hours 1 millisecond"
KIND = "_kind"
US = "_us"
# Trip id of progress rows; no unit sends it (it is not a UUID or a path).
PROGRESS_TRIP = "\u0000progress"
CAN_REST = CAN_COLUMNS[2:]
SAMPLE, FIX = "_sample", "_fix"

PREV_FIELDS = ["gx", "gy", "dashboard_speed", "ecozone", "steering_angle", "brake"]
#: The can and road columns behind all measures; only whole aligned rows need more.
MEASURED = (*PREV_FIELDS, "speedLimit", "functionalRoadClass")

OUT_SCHEMA = T.StructType(
    [T.StructField("out_kind", T.StringType()), T.StructField(TRIP, T.StringType()), T.StructField("ts_us", T.LongType())]
    + [T.StructField(c, CAN_SCHEMA[c].dataType) for c in CAN_REST]
    + [T.StructField("road_us", T.LongType())]
    + [T.StructField(c, FCDS_SCHEMA[c].dataType) for c in ROAD_COLUMNS]
    + [T.StructField("prev_us", T.LongType())]
    + [T.StructField(f"prev_{c}", CAN_SCHEMA[c].dataType) for c in PREV_FIELDS]
    + [
        T.StructField("end_us", T.LongType()),
        T.StructField("samples", T.LongType()),
        T.StructField("max_excess", T.DoubleType()),
        T.StructField("episodes", T.LongType()),
        T.StructField("avg_seconds", T.DoubleType()),
    ]
)
RUN = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
    T.StructField("samples", T.LongType()),
    T.StructField("max_excess", T.DoubleType()),
])
BRAKE = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("episodes", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])
#: What is carried from batch to batch, one row for each trip. ``idle`` marks a run
#: that has been passed on because its trip paused.
CARRIED_SCHEMA = T.StructType([
    T.StructField(TRIP, T.StringType()),
    T.StructField("sample", T.StructType([CAN_SCHEMA[c] for c in (TS, *PREV_FIELDS)])),
    T.StructField("fix", T.StructType([FCDS_SCHEMA[c] for c in (TS, *ROAD_COLUMNS)])),
    T.StructField("run", RUN),
    T.StructField("brake", BRAKE),
    T.StructField("idle", T.BooleanType()),
])


def unify(can: DataFrame, fcds: DataFrame | None) -> DataFrame:
    """Both streams as one: trip, instant, kind (0 fix, 1 sample), the other columns of a
    sample or of a fix as one value, and the instant in microseconds. Whole rows pass
    through each batch several times, which costs far less than with fifty columns."""
    sample, fix = T.StructType([CAN_SCHEMA[c] for c in CAN_REST]), T.StructType([FCDS_SCHEMA[c] for c in ROAD_COLUMNS])
    both = can.select(TRIP, TS, F.lit(1).alias(KIND), F.struct(*CAN_REST).alias(SAMPLE), F.lit(None).cast(fix).alias(FIX))
    if fcds is not None:
        both = both.unionByName(
            fcds.select(TRIP, TS, F.lit(0).alias(KIND), F.lit(None).cast(sample).alias(SAMPLE), F.struct(*ROAD_COLUMNS).alias(FIX))
        )
    return both.withColumn(US, F.unix_micros(TS))


def not_passed(final: DataFrame, carried: DataFrame) -> DataFrame:
    """The rows of a batch that come after all that their trip has passed on."""
    passed = carried.select(TRIP, F.greatest("sample.timestamp", "fix.timestamp").alias("_passed"))
    return final.join(passed, TRIP, "left").where(F.col("_passed").isNull() | (F.col(TS) > F.col("_passed"))).drop("_passed")


def aligned_rows(final: DataFrame, carried: DataFrame, tolerance_seconds: float = 5.0) -> DataFrame:
    """A batch's whole samples with the road data of their latest fix, which may be a
    carried one. They are a result as they are, so no other copy of them is stored."""
    new = not_passed(final, carried)
    fixes = new.where(F.col(KIND) == 0).select(TRIP, TS, f"{FIX}.*")
    last_fixes = carried.where(F.col("fix").isNotNull()).select(TRIP, "fix.*")
    samples = new.where(F.col(KIND) == 1).select(TS, TRIP, f"{SAMPLE}.*")
    return align_road(samples, fixes.unionByName(last_fixes), tolerance_seconds)


def last_rows(final: DataFrame, carried: DataFrame) -> DataFrame:
    """What :func:`aligned_rows` needs of ``carried`` for the next batch: the last
    sample and the last fix of each trip."""
    own = lambda kind, row, columns: F.when(F.col(KIND) == kind, F.struct(TS, *[F.col(f"{row}.{c}").alias(c) for c in columns]))
    new = final.where(F.col(KIND) >= 0).select(
        TRIP, own(1, SAMPLE, PREV_FIELDS).alias("sample"), own(0, FIX, ROAD_COLUMNS).alias("fix"))
    last = new.unionByName(carried.select(TRIP, "sample", "fix")).groupBy(TRIP).agg(F.max("sample").alias("sample"), F.max("fix").alias("fix"))
    return no_rows(final.sparkSession, CARRIED_SCHEMA).unionByName(last, allowMissingColumns=True)


def advance(
    final: DataFrame,
    carried: DataFrame,
    kept: Callable[[DataFrame], DataFrame],
    tolerance_seconds: float = 5.0,
    columns: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Continue trips with one batch of final rows (in the form of :func:`unify`).

    Progress rows among them say up to which instant the batch is complete. They are
    stored with the aligned samples, so that finding the last one takes no further
    pass over the batch. Runs that have paused by then are marked as ``idle``.

    Returns the batch's events and what to carry on instead of ``carried``. Both
    come from the batch's aligned rows and from the runs and episodes in them.
    ``kept`` writes each of these and reads it back, so that they are worked out
    once and plans stay small. With ``columns``, such as :data:`MEASURED`, samples
    come with these columns alone, and the others are null.
    """
    new = not_passed(final, carried)
    going_on = carried.join(new.select(TRIP).distinct(), TRIP, "left_semi")
    resting = carried.join(new.select(TRIP).distinct(), TRIP, "left_anti")
    run = F.when(~F.coalesce("idle", F.lit(False)), F.col("run"))
    before = F.struct(run.alias("run"), "brake").alias("before")
    before_type = going_on.select(before).schema["before"].dataType

    samples = new.where(F.col(KIND) != 0).select(TS, TRIP, f"{SAMPLE}.*", F.lit(None).cast(before_type).alias("before"))
    last_samples = going_on.where(F.col("sample").isNotNull()).select(TRIP, "sample.*", before)
    fixes = new.where(F.col(KIND) == 0).select(TRIP, TS, f"{FIX}.*")
    last_fixes = going_on.where(F.col("fix").isNotNull()).select(TRIP, "fix.*")
    every_fix = fixes.unionByName(last_fixes)
    tl = aligned_timeline(
        samples.unionByName(last_samples, allowMissingColumns=True), every_fix, tolerance_seconds, prev_cols=PREV_FIELDS,
        more_cols=("before",), columns=columns,
    )
    rows = kept(tl.df)
    is_progress = F.col(TRIP) == PROGRESS_TRIP
    until = rows.where(is_progress).agg(F.max(F.unix_micros(TS))).first()[0]
    rows = rows.where(~is_progress)

    # A speeding run is numbered by the samples outside any run up to it, and a braking
    # episode, with the sample that ends it, by the samples without braking before it.
    old = F.col("before").isNotNull()
    speeding = F.coalesce(F.when(old, F.col("before.run").isNotNull()).otherwise(over_limit()), F.lit(False))
    free = F.coalesce(F.col("brake") == 0, F.lit(False))
    numbers = {"_run": (~speeding).cast("long"), "_free": free.cast("long")}
    marked = scan_many(tl.with_df(rows), numbers, how="sum").df

    last = kept(rows.groupBy(TRIP).agg(F.max(F.struct(TS, *PREV_FIELDS)).alias("sample")))
    runs = marked.where(speeding).groupBy(TRIP, "_run").agg(
        F.struct(
            F.min(F.coalesce("before.run.start", TS)).alias("start"),
            F.max(TS).alias("end"),
            F.sum(F.coalesce("before.run.samples", F.lit(1))).alias("samples"),
            F.max(F.coalesce("before.run.max_excess", excess())).alias("max_excess"),
        ).alias("run"),
    )
    runs = kept(runs.join(last, TRIP).select(TRIP, "run", (F.col("run.end") == F.col("sample.timestamp")).alias("open")))

    after_free = F.coalesce(F.col("prev.brake") == 0, F.lit(False))
    pressed = (F.col("brake") > 0) & (F.col("prev").isNull() | after_free)
    pressed_at = F.when(old, F.col("before.brake.start")).when(pressed, F.col(TS))
    episodes = marked.where(old | pressed | (free & ~after_free)).groupBy(TRIP, F.col("_free") - free.cast("long")).agg(
        F.max(pressed_at).alias("start"), F.max(F.when(free, F.col(TS))).alias("end"), F.max("before.brake").alias("earlier")
    )
    length = seconds_between("end", "start")
    braking = kept(episodes.groupBy(TRIP).agg(
        F.max(F.when(F.col("end").isNull(), F.col("start"))).alias("start"),
        (F.count(length) + F.coalesce(F.max("earlier.episodes"), F.lit(0))).alias("episodes"),
        (F.coalesce(F.sum(length), F.lit(0.0)) + F.coalesce(F.max("earlier.seconds"), F.lit(0.0))).alias("seconds"),
        F.max(F.when(length.isNotNull(), F.col("end"))).alias("updated"),
    ))

    parts = [
        last,
        braking.select(TRIP, F.struct("start", "episodes", "seconds").alias("brake")),
        every_fix.groupBy(TRIP).agg(F.max(F.struct(TS, *ROAD_COLUMNS)).alias("fix")),
        runs.where("open").select(TRIP, "run"),
        going_on.select(TRIP, "sample"),
    ]
    latest = parts[0]
    for part in parts[1:]:
        latest = latest.unionByName(part, allowMissingColumns=True)
    latest = latest.groupBy(TRIP).agg(*[F.max(c).alias(c) for c in ("sample", "fix", "run", "brake")])
    carry_on = resting.unionByName(latest.withColumn("idle", F.lit(False)))

    us = lambda c: F.unix_micros(c)
    events = [
        rows.where(~old).select(
            F.lit("sample").alias("out_kind"), TRIP, us(TS).alias("ts_us"), us("road_timestamp").alias("road_us"),
            *[c for c in rows.columns if c in (*CAN_REST, *ROAD_COLUMNS)], us("prev.timestamp").alias("prev_us"), *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in PREV_FIELDS],
        ),
        fcds_timeline(fixes).df.select(F.lit("fix").alias("out_kind"), TRIP, us(TS).alias("ts_us"), *ROAD_COLUMNS, us(TS).alias("road_us")),
        braking.where(F.col("updated").isNotNull()).select(
            F.lit("braking").alias("out_kind"), TRIP, us("updated").alias("ts_us"), "episodes",
            (F.col("seconds") / F.col("episodes")).alias("avg_seconds"),
        ),
        closed_runs(runs.where(~F.col("open"))),
    ]
    return _as_events(events), paused(carry_on, until)


def _as_events(parts: list[DataFrame]) -> DataFrame:
    whole = no_rows(parts[0].sparkSession, OUT_SCHEMA)
    for part in parts:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole


def closed_runs(runs: DataFrame) -> DataFrame:
    """Speeding runs as events."""
    return runs.select(
        F.lit("overspeed").alias("out_kind"), TRIP, F.unix_micros("run.start").alias("ts_us"), F.unix_micros("run.end").alias("end_us"),
        "run.samples", "run.max_excess",
    )


def paused(carried: DataFrame, until: int | None, trip_idle_seconds: float = 7 * 24 * 3600) -> DataFrame:
    """``carried`` with ``idle`` set for trips whose open run has not gone on for
    ``trip_idle_seconds`` at ``until`` (epoch microseconds), when nothing earlier
    can arrive any more."""
    if until is None:
        return carried
    since = F.unix_micros("sample.timestamp") + F.lit(int(trip_idle_seconds * 1_000_000))
    return carried.withColumn("idle", F.coalesce("idle", F.lit(False)) | (F.col("run").isNotNull() & (since <= F.lit(until))))


# ------------------------------------------------------- views of the events


def _ts(col: str) -> F.Column:
    return F.timestamp_micros(F.col(col))


def aligned_samples(events: DataFrame) -> DataFrame:
    """The as-of join rows: 23 can columns, road_timestamp, 18 road columns."""
    s = events.where(F.col("out_kind") == "sample")
    return s.select(
        _ts("ts_us").alias(TS), TRIP, *CAN_REST, _ts("road_us").alias("road_timestamp"), *ROAD_COLUMNS
    )


def _dt() -> F.Column:
    return (F.col("ts_us") - F.col("prev_us")) / F.lit(1_000_000.0)


def kinematic_rows(events: DataFrame) -> DataFrame:
    s = events.where((F.col("out_kind") == "sample") & F.col("prev_us").isNotNull())
    return s.select(
        _ts("ts_us").alias(TS),
        TRIP,
        ((F.col("gy") - F.col("prev_gy")) / _dt()).alias("lateral_jerk"),
        ((F.col("gx") - F.col("prev_gx")) / _dt()).alias("longitudinal_jerk"),
        ((F.col("dashboard_speed") - F.col("prev_dashboard_speed")) / F.lit(360) / _dt()).alias("acceleration"),
        (F.col("ecozone") - F.col("prev_ecozone")).alias("eco_variation"),
        (F.col("steering_angle") - F.col("prev_steering_angle")).alias("steering_variation"),
    )


def scored_rows(events: DataFrame) -> DataFrame:
    s = events.where(
        (F.col("out_kind") == "sample") & F.col("prev_us").isNotNull() & F.col("road_us").isNotNull()
    )
    acc = (F.col("dashboard_speed") - F.col("prev_dashboard_speed")) / F.lit(360) / _dt()
    return s.select(
        _ts("ts_us").alias(TS), TRIP, F.col("functionalRoadClass").alias("road_class"),
        F.abs(acc).alias("abs_acceleration"),
    )


def difference_rows(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Scored samples against static per-class thresholds (a handful of rows,
    broadcast to the stream)."""
    return scored_rows(events).join(F.broadcast(limits.select("road_class", "threshold")), "road_class").select(
        TS, TRIP, "road_class", (F.col("abs_acceleration") - F.col("threshold")).alias("difference")
    )


#: Counts behind a trip's safe-driving verdict, and whether the last batch changed them.
COUNTED = T.StructType([
    T.StructField(TRIP, T.StringType(), True),
    T.StructField("samples", T.LongType(), True),
    T.StructField("exceeding", T.LongType(), True),
    T.StructField("changed", T.BooleanType(), True),
])


def counted(before: DataFrame, differences: DataFrame) -> DataFrame:
    """The trips' counts ``before``, with those of new difference rows added."""
    new = is_safe_from(differences).select(TRIP, "samples", "exceeding", F.lit(True).alias("changed"))
    both = before.withColumn("changed", F.lit(False)).unionByName(new)
    return both.groupBy(TRIP).agg(
        F.sum("samples").alias("samples"), F.sum("exceeding").alias("exceeding"), F.bool_or("changed").alias("changed")
    )


def latest_verdicts(updates: DataFrame) -> DataFrame:
    """Current verdict of each trip; its counts only grow."""
    last = updates.groupBy(TRIP).agg(F.max(F.struct("samples", "exceeding")).alias("last")).select(TRIP, "last.*")
    return last.withColumn("is_safe", few_exceed())


def overspeed_rows(events: DataFrame) -> DataFrame:
    s = events.where(F.col("out_kind") == "overspeed")
    return s.select(
        TRIP, _ts("ts_us").alias("start_time"), _ts("end_us").alias("end_time"), "samples", "max_excess"
    )


def braking_updates(events: DataFrame) -> DataFrame:
    s = events.where(F.col("out_kind") == "braking")
    return s.select(TRIP, "episodes", "avg_seconds", _ts("ts_us").alias("updated_at"))


def latest_braking(updates: DataFrame) -> DataFrame:
    """Current value per trip of the running braking figures."""
    return updates.groupBy(TRIP).agg(
        F.max_by("episodes", "updated_at").alias("episodes"),
        F.max_by("avg_seconds", "updated_at").alias("avg_seconds"),
    )


def fix_rows(events: DataFrame) -> DataFrame:
    s = events.where(F.col("out_kind") == "fix")
    return s.select(_ts("ts_us").alias(TS), TRIP, *ROAD_COLUMNS)


def curvature_rows(events: DataFrame) -> DataFrame:
    f = fix_rows(events).where(F.col("curvature").isNotNull())
    return f.select(
        TS, TRIP, "curvature", F.when(F.col("curvature") != 0, F.lit(1.0) / F.abs("curvature")).alias("radius")
    )


def delta_rows(events: DataFrame) -> DataFrame:
    a = aligned_samples(events).where(F.col("road_timestamp").isNotNull() & (F.col("speedLimit") > 0))
    return a.select(TS, TRIP, ((F.col("dashboard_speed") - F.lit(100) * F.col("speedLimit")) / F.lit(100)).alias("delta"))
