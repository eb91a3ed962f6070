"""Safe-driving measures: acceleration thresholds per road class, per-sample
differences to them, the per-trip safety flag, and harsh-driving episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timecols import seconds_between
from roadlens.operators.asof import aligned_timeline
from roadlens.operators.percentile import approx_percentiles, discrete_percentile
from roadlens.operators.timeline import Timeline, mark_runs, scan_many
from roadlens.plans.kinematics import speed_change_rate
from roadlens.plans.road import ALIGNED_CTE, matched
from roadlens.plans.samples import KEPT_CAN_SQL, can_timeline
from roadlens.schemas import TRIP, TS
from roadlens.sources.history import can_samples, fcds_samples


def scored_samples(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """The base set: samples that have an acceleration value and a road match,
    with ``road_class`` and ``abs_acceleration``."""
    return scored_from(aligned_timeline(can, fcds, prev_cols=["dashboard_speed"], columns=["dashboard_speed", "functionalRoadClass"]))


def scored_from(aligned_tl: Timeline) -> DataFrame:
    """Scored samples of an aligned timeline that carries ``prev``."""
    tl = aligned_tl
    return tl.df.where(F.col("prev").isNotNull() & matched()).select(
        TS,
        TRIP,
        F.col("functionalRoadClass").alias("road_class"),
        F.abs(speed_change_rate()).alias("abs_acceleration"),
    )


def thresholds_from(scored: DataFrame, p: float = 0.95) -> DataFrame:
    """Exact discrete percentile ``p`` of |acceleration| per road class."""
    t = discrete_percentile(scored, "road_class", "abs_acceleration", p, few_groups=True)
    return t.select("road_class", "samples", F.col("percentile").alias("threshold"))


def materialized_scores(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """The base set written once to the session's checkpoint folder: the
    exact percentile reads it several times, and the narrow four-column
    result is far cheaper to re-read than to recompute."""
    return scored_samples(can, fcds).checkpoint(eager=True)


def thresholds(can: DataFrame, fcds: DataFrame, p: float = 0.95) -> DataFrame:
    """Per road class, the ``p`` percentile of absolute acceleration."""
    return thresholds_from(materialized_scores(can, fcds), p)


def thresholds_approx(can: DataFrame, fcds: DataFrame, p: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """As :func:`thresholds`, with an approximate percentile (rank error at
    most samples / accuracy); one map-side-combined aggregation."""
    t = approx_percentiles(scored_samples(can, fcds), "road_class", "abs_acceleration", [p], accuracy)
    return t.select("road_class", "samples", F.col("_p")[0].alias("threshold"))


def differences_from(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """|acceleration| minus the threshold of the sample's road class.

    ``limits`` has one row per functional road class, a code list of under a
    dozen values, so it is broadcast: joining on the class by shuffle would
    put each class's samples in one task.
    """
    small = F.broadcast(limits.select("road_class", "threshold"))
    return scored.join(small, "road_class").select(
        TS, TRIP, "road_class", (F.col("abs_acceleration") - F.col("threshold")).alias("difference")
    )


def differences(can: DataFrame, fcds: DataFrame, history: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Differences of the samples of ``can``/``fcds``; thresholds come from
    ``history`` (default: the same tables)."""
    scored = materialized_scores(can, fcds)
    limits = thresholds(*history) if history else thresholds_from(scored)
    return differences_from(scored, limits)


def few_exceed(max_percent: float = 5.0) -> F.Column:
    """Whether at most ``max_percent`` % of a trip's ``samples`` are ``exceeding``."""
    return F.lit(100) * F.col("exceeding") <= F.lit(max_percent) * F.col("samples")


def is_safe_from(diffs: DataFrame, max_percent: float = 5.0) -> DataFrame:
    g = diffs.groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("difference") > 0).alias("exceeding"),
    )
    return g.withColumn("is_safe", few_exceed(max_percent))


def is_safe(can: DataFrame, fcds: DataFrame, max_percent: float = 5.0) -> DataFrame:
    """A trip is safe when at most ``max_percent`` % of its scored samples
    exceed their class threshold (being equal does not count)."""
    return is_safe_from(differences(can, fcds), max_percent)


def _events(can: DataFrame, member: F.Column, extra: dict[str, F.Column]) -> DataFrame:
    tl = mark_runs(can_timeline(can), member)
    aggs = [F.min(TS).alias("start_time"), F.max(TS).alias("end_time"), F.count(F.lit(1)).alias("samples")]
    aggs += [e.alias(n) for n, e in extra.items()]
    return tl.df.where(F.col("run_id").isNotNull()).groupBy(TRIP, "run_id").agg(*aggs).drop("run_id")


def harsh_braking_events(can: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Runs of samples with gx <= -threshold m/s²."""
    return _events(can, F.col("gx") <= F.lit(-threshold), {"min_gx": F.min("gx")})


def harsh_acceleration_events(can: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Runs of samples with gx >= threshold m/s²."""
    return _events(can, F.col("gx") >= F.lit(threshold), {"max_gx": F.max("gx")})


def harsh_cornering_events(can: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Runs of samples with |gy| >= threshold m/s²."""
    return _events(can, F.abs("gy") >= F.lit(threshold), {"max_abs_gy": F.max(F.abs("gy"))})


def stop_episodes(can: DataFrame) -> DataFrame:
    """Runs of samples standing still (dashboard_speed = 0) and their length."""
    ev = _events(can, F.col("dashboard_speed") == 0, {})
    return ev.withColumn("duration_s", seconds_between(F.col("end_time"), F.col("start_time")))


def stability_interventions(can: DataFrame) -> DataFrame:
    """Episodes of anti-lock, stability-control and traction-control activity;
    each system is followed on its own, so episodes may overlap."""
    systems = ["abs", "esp", "trc"]
    # Active rows between two idle ones share the count of idle rows before
    # them. One scan counts for all three systems.
    active = {s: F.coalesce(F.col(s) > 0, F.lit(False)) for s in systems}
    tl = scan_many(can_timeline(can), {f"_idle_{s}": (~active[s]).cast("long") for s in systems}, how="sum")
    runs = [
        F.when(active[s], F.struct(F.lit(s).alias("system"), F.col(f"_idle_{s}").alias("run_id"))) for s in systems
    ]
    stacked = tl.df.select(TRIP, TS, F.explode(F.array_compact(F.array(*runs))).alias("e"))
    return (
        stacked.groupBy(TRIP, F.col("e.system").alias("system"), F.col("e.run_id"))
        .agg(F.min(TS).alias("start_time"), F.max(TS).alias("end_time"), F.count(F.lit(1)).alias("samples"))
        .select(TRIP, "system", "start_time", "end_time", "samples")
    )


# ---------------------------------------------------------------- jobs


def _both(spark: SparkSession, folder: str):
    return can_samples(spark, folder), fcds_samples(spark, folder)


def thresholds_job(spark, folder):
    return thresholds(*_both(spark, folder))


def thresholds_approx_job(spark, folder):
    return thresholds_approx(*_both(spark, folder))


def differences_job(spark, folder):
    return differences(*_both(spark, folder))


def is_safe_job(spark, folder):
    return is_safe(*_both(spark, folder))


def harsh_braking_events_job(spark, folder):
    return harsh_braking_events(can_samples(spark, folder))


def harsh_acceleration_events_job(spark, folder):
    return harsh_acceleration_events(can_samples(spark, folder))


def harsh_cornering_events_job(spark, folder):
    return harsh_cornering_events(can_samples(spark, folder))


def stop_episodes_job(spark, folder):
    return stop_episodes(can_samples(spark, folder))


def stability_interventions_job(spark, folder):
    return stability_interventions(can_samples(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

_SCORED_CTE = ALIGNED_CTE + """
, sd AS (
  SELECT *, lag("timestamp") OVER w AS p_ts, lag(dashboard_speed) OVER w AS p_speed
  FROM aligned WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
),
scored AS (
  SELECT "timestamp", trip_id, "functionalRoadClass" AS road_class,
    abs((dashboard_speed - p_speed) / 360 / ((epoch_us("timestamp") - epoch_us(p_ts)) / 1000000::DOUBLE)) AS a
  FROM sd WHERE p_ts IS NOT NULL AND road_timestamp IS NOT NULL
),
ranked AS (
  SELECT road_class, a, row_number() OVER (PARTITION BY road_class ORDER BY a) AS rn,
    count(*) OVER (PARTITION BY road_class) AS n
  FROM scored
),
limits AS (
  SELECT road_class, any_value(n) AS samples, min(a) FILTER (WHERE rn >= ceil(0.95 * n)) AS threshold
  FROM ranked GROUP BY road_class
)
"""

THRESHOLDS_SQL = _SCORED_CTE + "SELECT road_class, samples, threshold FROM limits"

DIFFERENCES_SQL = _SCORED_CTE + """
SELECT s."timestamp", s.trip_id, s.road_class, s.a - l.threshold AS difference
FROM scored s JOIN limits l USING (road_class)
"""

IS_SAFE_SQL = _SCORED_CTE + """
, d AS (SELECT s.trip_id, s.a - l.threshold AS difference FROM scored s JOIN limits l USING (road_class))
SELECT trip_id, count(*) AS samples, count(*) FILTER (WHERE difference > 0) AS exceeding,
  100 * count(*) FILTER (WHERE difference > 0) <= 5 * count(*) AS is_safe
FROM d GROUP BY trip_id
"""

_EVENTS_SQL = f"""
WITH kept AS ({KEPT_CAN_SQL}),
r AS (SELECT *, CASE WHEN {{cond}} THEN 1 ELSE 0 END AS m FROM kept),
g AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY "timestamp")
          - row_number() OVER (PARTITION BY trip_id, m ORDER BY "timestamp") AS grp
  FROM r
)
SELECT trip_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS samples{{extra}}
FROM g WHERE m = 1 GROUP BY trip_id, grp
"""

HARSH_BRAKING_EVENTS_SQL = _EVENTS_SQL.format(cond="gx <= -3.0", extra=", min(gx) AS min_gx")
HARSH_ACCELERATION_EVENTS_SQL = _EVENTS_SQL.format(cond="gx >= 2.5", extra=", max(gx) AS max_gx")
HARSH_CORNERING_EVENTS_SQL = _EVENTS_SQL.format(cond="abs(gy) >= 4.0", extra=", max(abs(gy)) AS max_abs_gy")
STOP_EPISODES_SQL = _EVENTS_SQL.format(
    cond="dashboard_speed = 0",
    extra=', (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000::DOUBLE AS duration_s',
)

STABILITY_INTERVENTIONS_SQL = " UNION ALL ".join(
    f"""SELECT trip_id, '{s}' AS system, start_time, end_time, samples FROM ({_EVENTS_SQL.format(cond=f"{s} > 0", extra="")})"""
    for s in ("abs", "esp", "trc")
)
