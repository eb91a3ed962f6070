"""Per-sample changes between consecutive kept samples of a trip.

The formulas here are this library's own definitions. Each row pairs a kept
sample with the trip's kept sample of the next-lower instant; a trip's first
sample gives no row.
Gaps are not bridged or capped and sentinel values are used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timecols import seconds_between
from roadlens.functions.units import kmh
from roadlens.operators.timeline import Timeline, scan, with_next, with_previous
from roadlens.plans.samples import KEPT_CAN_SQL, can_timeline
from roadlens.schemas import TRIP, TS
from roadlens.sources.history import can_samples

KINEMATIC_INPUTS = ["gx", "gy", "dashboard_speed", "ecozone", "steering_angle"]


def _dt() -> F.Column:
    return seconds_between(F.col(TS), F.col("prev.timestamp"))


def speed_change_rate() -> F.Column:
    """Acceleration in m/s²: Δ(hundredths of km/h) / 360 / Δt."""
    return (F.col("dashboard_speed") - F.col("prev.dashboard_speed")) / F.lit(360) / _dt()


def kinematics(can: DataFrame) -> DataFrame:
    """All difference measures of each kept sample that has a previous one."""
    return kinematics_from(can_timeline(can))


def kinematics_from(kept: Timeline) -> DataFrame:
    """:func:`kinematics` over an existing timeline of kept samples."""
    return changes(with_previous(kept, KINEMATIC_INPUTS).df)


def changes(samples: DataFrame) -> DataFrame:
    """:func:`kinematics` of kept samples that carry their previous one as ``prev``."""
    return samples.where(F.col("prev").isNotNull()).select(
        TS,
        TRIP,
        ((F.col("gy") - F.col("prev.gy")) / _dt()).alias("lateral_jerk"),
        ((F.col("gx") - F.col("prev.gx")) / _dt()).alias("longitudinal_jerk"),
        speed_change_rate().alias("acceleration"),
        (F.col("ecozone") - F.col("prev.ecozone")).alias("eco_variation"),
        (F.col("steering_angle") - F.col("prev.steering_angle")).alias("steering_variation"),
    )


def lateral_jerk(can: DataFrame) -> DataFrame:
    """Rate of change of lateral acceleration gy, in m/s³."""
    return kinematics(can).select(TS, TRIP, "lateral_jerk")


def longitudinal_jerk(can: DataFrame) -> DataFrame:
    """Rate of change of longitudinal acceleration gx, in m/s³."""
    return kinematics(can).select(TS, TRIP, "longitudinal_jerk")


def acceleration(can: DataFrame) -> DataFrame:
    """Longitudinal acceleration from the change of dashboard speed, m/s²."""
    return kinematics(can).select(TS, TRIP, "acceleration")


def eco_zone_variation(can: DataFrame) -> DataFrame:
    """Change of the eco-driving indicator; zero changes give rows too."""
    return kinematics(can).select(TS, TRIP, F.col("eco_variation").alias("variation"))


def steering_angle_variation(can: DataFrame) -> DataFrame:
    """Change of steering angle in degrees, with no wrap-around at 360."""
    return kinematics(can).select(TS, TRIP, F.col("steering_variation").alias("variation"))


def sampling_gaps(can: DataFrame, gap_seconds: float = 5.0) -> DataFrame:
    """Interruptions longer than ``gap_seconds`` between consecutive samples."""
    tl = with_previous(can_timeline(can), [])
    dt = _dt()
    return tl.df.where(F.col("prev").isNotNull() & (dt > F.lit(gap_seconds))).select(
        TRIP,
        F.col("prev.timestamp").alias("gap_start"),
        F.col(TS).alias("gap_end"),
        dt.alias("gap_seconds"),
    )


def time_in_speed_bands(
    can: DataFrame,
    bands_kmh: tuple[int, ...] = (0, 10, 30, 50, 70, 90, 110, 130),
    max_step_seconds: float = 300.0,
) -> DataFrame:
    """Seconds spent per trip in each speed band.

    Each kept sample whose next sample follows within ``max_step_seconds``
    credits the time to the band of its own speed. Negative speeds and the
    missing-speed code add nothing.
    """
    tl = with_next(can_timeline(can), [])
    step = seconds_between(F.col("next.timestamp"), F.col(TS))
    speed = kmh("dashboard_speed")
    band = F.lit(None).cast("long")
    for low in bands_kmh:
        band = F.when(speed >= F.lit(float(low)), F.lit(low).cast("long")).otherwise(band)
    valid = (
        F.col("next").isNotNull()
        & (step <= F.lit(max_step_seconds))
        & (F.col("dashboard_speed") != F.lit(65535))
        & (speed >= F.lit(float(bands_kmh[0])))
    )
    return (
        tl.df.where(valid)
        .select(TRIP, band.alias("band_low_kmh"), step.alias("seconds"))
        .groupBy(TRIP, "band_low_kmh")
        .agg(F.sum("seconds").alias("seconds"))
    )


def moving_average(can: DataFrame, size_seconds: int = 10, slide_seconds: int = 5) -> DataFrame:
    """Mean km/h per trip over epoch-aligned sliding windows.

    Windows are ``[start, start + size)`` with ``start`` a multiple of the
    slide; every kept sample lies in ``size / slide`` windows.
    """
    return moving_average_from(can_timeline(can), size_seconds, slide_seconds)


def moving_average_from(tl: Timeline, size_seconds: int = 10, slide_seconds: int = 5) -> DataFrame:
    return window_means(window_sums(tl.df, size_seconds, slide_seconds))


def window_sums(kept: DataFrame, size_seconds: int = 10, slide_seconds: int = 5) -> DataFrame:
    """Number and sum of speeds of each trip's windows ``w``; both add up over parts."""
    w = F.window(TS, f"{size_seconds} seconds", f"{slide_seconds} seconds")
    return kept.groupBy(TRIP, w.alias("w")).agg(F.count(F.lit(1)).alias("samples"), F.sum("dashboard_speed").alias("_sum"))


def window_means(sums: DataFrame) -> DataFrame:
    return sums.select(
        TRIP,
        F.col("w.start").alias("window_start"),
        "samples",
        (F.col("_sum") / (F.lit(100) * F.col("samples"))).alias("avg_speed"),
    )


def average_braking_time(can: DataFrame) -> DataFrame:
    """Completed braking episodes per trip and their mean length in seconds.

    An episode starts at a sample with ``brake > 0`` that is the trip's first
    or follows one with ``brake = 0``, and ends at the next sample with
    ``brake = 0``. Episodes with no such end are left out. Every trip gets a
    row; ``avg_seconds`` is null when it has no completed episode.
    """
    return average_braking_time_from(can_timeline(can))


def average_braking_time_from(kept: Timeline) -> DataFrame:
    """:func:`average_braking_time` over kept samples, which may carry ``prev`` already."""
    tl = kept if "prev" in kept.df.columns else with_previous(kept, ["brake"])
    zero_at = F.when(F.col("brake") == 0, F.col(TS))
    tl = scan(tl, zero_at, "_end", how="last", include_current=False, reverse=True)
    start = (F.col("brake") > 0) & (F.col("prev").isNull() | (F.col("prev.brake") == 0))
    done = start & F.col("_end").isNotNull()
    length = F.when(done, seconds_between(F.col("_end"), F.col(TS)))
    return tl.df.groupBy(TRIP).agg(
        F.count(length).alias("episodes"),
        F.avg(length).alias("avg_seconds"),
    )


def trip_segments(can: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Driving segments split wherever samples pause longer than the gap."""
    tl = with_previous(can_timeline(can), [])
    start = F.col("prev").isNull() | (_dt() > F.lit(gap_seconds))
    tl = scan(tl, start.cast("long"), "segment_no", how="sum")
    return tl.df.groupBy(TRIP, "segment_no").agg(
        F.min(TS).alias("start_time"),
        F.max(TS).alias("end_time"),
        F.count(F.lit(1)).alias("samples"),
    )


# ---------------------------------------------------------------- jobs


def _can(spark: SparkSession, folder: str) -> DataFrame:
    return can_samples(spark, folder)


def lateral_jerk_job(spark: SparkSession, folder: str) -> DataFrame:
    return lateral_jerk(_can(spark, folder))


def longitudinal_jerk_job(spark: SparkSession, folder: str) -> DataFrame:
    return longitudinal_jerk(_can(spark, folder))


def acceleration_job(spark: SparkSession, folder: str) -> DataFrame:
    return acceleration(_can(spark, folder))


def eco_zone_variation_job(spark: SparkSession, folder: str) -> DataFrame:
    return eco_zone_variation(_can(spark, folder))


def steering_angle_variation_job(spark: SparkSession, folder: str) -> DataFrame:
    return steering_angle_variation(_can(spark, folder))


def kinematics_job(spark: SparkSession, folder: str) -> DataFrame:
    return kinematics(_can(spark, folder))


def sampling_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling_gaps(_can(spark, folder))


def time_in_speed_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_in_speed_bands(_can(spark, folder))


def moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return moving_average(_can(spark, folder))


def average_braking_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_braking_time(_can(spark, folder))


def trip_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_segments(_can(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

_PREV_SQL = f"""
WITH kept AS ({KEPT_CAN_SQL}),
d AS (
  SELECT *,
    lag("timestamp") OVER w AS p_ts, lag(gx) OVER w AS p_gx, lag(gy) OVER w AS p_gy,
    lag(dashboard_speed) OVER w AS p_speed, lag(ecozone) OVER w AS p_eco,
    lag(steering_angle) OVER w AS p_steer, lag(brake) OVER w AS p_brake
  FROM kept WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
),
p AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(p_ts)) / 1000000::DOUBLE AS dt
  FROM d WHERE p_ts IS NOT NULL
)
"""

LATERAL_JERK_SQL = _PREV_SQL + 'SELECT "timestamp", trip_id, (gy - p_gy) / dt AS lateral_jerk FROM p'
LONGITUDINAL_JERK_SQL = (
    _PREV_SQL + 'SELECT "timestamp", trip_id, (gx - p_gx) / dt AS longitudinal_jerk FROM p'
)
ACCELERATION_SQL = (
    _PREV_SQL + 'SELECT "timestamp", trip_id, (dashboard_speed - p_speed) / 360 / dt AS acceleration FROM p'
)
ECO_ZONE_VARIATION_SQL = _PREV_SQL + 'SELECT "timestamp", trip_id, ecozone - p_eco AS variation FROM p'
STEERING_ANGLE_VARIATION_SQL = (
    _PREV_SQL + 'SELECT "timestamp", trip_id, steering_angle - p_steer AS variation FROM p'
)
KINEMATICS_SQL = _PREV_SQL + """SELECT "timestamp", trip_id, (gy - p_gy) / dt AS lateral_jerk,
  (gx - p_gx) / dt AS longitudinal_jerk, (dashboard_speed - p_speed) / 360 / dt AS acceleration,
  ecozone - p_eco AS eco_variation, steering_angle - p_steer AS steering_variation FROM p"""
SAMPLING_GAPS_SQL = (
    _PREV_SQL + 'SELECT trip_id, p_ts AS gap_start, "timestamp" AS gap_end, dt AS gap_seconds FROM p WHERE dt > 5'
)

MOVING_AVERAGE_SQL = f"""
WITH kept AS ({KEPT_CAN_SQL}),
w AS (
  SELECT trip_id, dashboard_speed,
    to_timestamp((epoch_us("timestamp") // 5000000 * 5000000 - k * 5000000) / 1000000) AS window_start
  FROM kept, (VALUES (0), (1)) AS t(k)
)
SELECT trip_id, window_start, count(*) AS samples, sum(dashboard_speed) / (100 * count(*)) AS avg_speed
FROM w GROUP BY trip_id, window_start
"""

AVERAGE_BRAKING_TIME_SQL = f"""
WITH kept AS ({KEPT_CAN_SQL}),
d AS (
  SELECT trip_id, "timestamp", brake,
    lag(brake) OVER w AS p_brake,
    row_number() OVER w AS rn,
    min(CASE WHEN brake = 0 THEN "timestamp" END) OVER (
      PARTITION BY trip_id ORDER BY "timestamp" ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_ts
  FROM kept WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
),
e AS (
  SELECT trip_id,
    CASE WHEN brake > 0 AND (rn = 1 OR p_brake = 0) AND end_ts IS NOT NULL
      THEN (epoch_us(end_ts) - epoch_us("timestamp")) / 1000000::DOUBLE END AS len
  FROM d
)
SELECT trip_id, count(len) AS episodes, avg(len) AS avg_seconds FROM e GROUP BY trip_id
"""

TRIP_SEGMENTS_SQL = _PREV_SQL.replace("WHERE p_ts IS NOT NULL", "") + """,
s AS (
  SELECT trip_id, "timestamp",
    sum(CASE WHEN p_ts IS NULL OR dt > 300 THEN 1 ELSE 0 END)
      OVER (PARTITION BY trip_id ORDER BY "timestamp") AS segment_no
  FROM p
)
SELECT trip_id, segment_no, min("timestamp") AS start_time, max("timestamp") AS end_time,
  count(*) AS samples FROM s GROUP BY trip_id, segment_no
"""

TIME_IN_SPEED_BANDS_SQL = f"""
WITH kept AS ({KEPT_CAN_SQL}),
d AS (
  SELECT trip_id, dashboard_speed, dashboard_speed / 100 AS kmh,
    (epoch_us(lead("timestamp") OVER (PARTITION BY trip_id ORDER BY "timestamp"))
      - epoch_us("timestamp")) / 1000000::DOUBLE AS step
  FROM kept
)
SELECT trip_id,
  CASE WHEN kmh >= 130 THEN 130 WHEN kmh >= 110 THEN 110 WHEN kmh >= 90 THEN 90
       WHEN kmh >= 70 THEN 70 WHEN kmh >= 50 THEN 50 WHEN kmh >= 30 THEN 30
       WHEN kmh >= 10 THEN 10 ELSE 0 END AS band_low_kmh,
  sum(step) AS seconds
FROM d WHERE step IS NOT NULL AND step <= 300 AND dashboard_speed <> 65535 AND kmh >= 0
GROUP BY 1, 2
"""
