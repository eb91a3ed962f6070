"""Measures that combine vehicle-bus samples with road and position data.

All of them start from the as-of alignment: each kept can sample with its
trip's latest kept fix at most 5 s older (see :mod:`roadlens.operators.asof`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import grid_cell
from roadlens.functions.timecols import seconds_between, utc_hour_of_day, utc_hour_start, window_start
from roadlens.functions.units import MISSING_SPEED, kmh
from roadlens.operators.asof import aligned_timeline
from roadlens.operators.percentile import approx_percentiles
from roadlens.operators.timeline import BUCKET, Timeline, mark_runs
from roadlens.plans.samples import KEPT_CAN_SQL, KEPT_FCDS_SQL, fcds_timeline
from roadlens.schemas import CAN_COLUMNS, ROAD_COLUMNS, TRIP, TS
from roadlens.sources.history import can_samples, fcds_samples


def matched() -> F.Column:
    """The sample has a fresh road fix."""
    return F.col("road_timestamp").isNotNull()


def speed_known() -> F.Column:
    return F.col("dashboard_speed") != F.lit(MISSING_SPEED)


def limit_known() -> F.Column:
    """A speed limit of 0 means unknown."""
    return F.col("speedLimit") > 0


def excess() -> F.Column:
    """Speed above the limit in km/h (negative below it)."""
    return (F.col("dashboard_speed") - F.lit(100) * F.col("speedLimit")) / F.lit(100)


def over_limit() -> F.Column:
    return matched() & limit_known() & (F.col("dashboard_speed") > F.lit(100) * F.col("speedLimit"))


def _mean_kmh(n: str = "samples") -> F.Column:
    """Mean km/h from an aggregated ``_sum`` of dashboard speeds: integer sum
    first, one division last."""
    return F.col("_sum") / (F.lit(100) * F.col(n))


def aligned(can: DataFrame, fcds: DataFrame) -> DataFrame:
    return aligned_timeline(can, fcds).df


def align_road(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Every kept can sample with the road data of its matched fix or nulls."""
    return aligned(can, fcds).drop(BUCKET)


def road_curvature(fcds: DataFrame) -> DataFrame:
    """Curvature and turning radius (1/|curvature| m, null at 0) per kept fix."""
    kept = fcds_timeline(fcds).df
    return kept.where(F.col("curvature").isNotNull()).select(
        TS,
        TRIP,
        "curvature",
        F.when(F.col("curvature") != 0, F.lit(1.0) / F.abs("curvature")).alias("radius"),
    )


def stats_road_type(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Speed statistics per functional road class over matched samples."""
    return stats_road_type_from(aligned(can, fcds))


def stats_road_type_from(aligned_rows: DataFrame) -> DataFrame:
    a = aligned_rows.where(matched())
    return a.groupBy(F.col("functionalRoadClass").alias("road_class")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(TRIP).alias("trips"),
        (F.min("dashboard_speed") / F.lit(100.0)).alias("min_speed"),
        (F.max("dashboard_speed") / F.lit(100.0)).alias("max_speed"),
        F.sum("dashboard_speed").alias("_sum"),
    ).select("road_class", "samples", "trips", "min_speed", "max_speed", _mean_kmh().alias("avg_speed"))


def delta_speed_limit(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Speed above (positive) or below the known limit of the matched road, km/h."""
    return delta_speed_limit_from(aligned(can, fcds))


def delta_speed_limit_from(a: DataFrame) -> DataFrame:
    return a.where(matched() & limit_known()).select(TS, TRIP, excess().alias("delta"))


def overspeeding(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Runs of consecutive samples above a known limit; an unmatched sample,
    an unknown limit or a sample at or under the limit ends a run."""
    return overspeeding_from(aligned_timeline(can, fcds))


def overspeeding_from(aligned_tl: Timeline) -> DataFrame:
    tl = mark_runs(aligned_tl, over_limit())
    return (
        tl.df.where(F.col("run_id").isNotNull())
        .groupBy(TRIP, "run_id")
        .agg(
            F.min(TS).alias("start_time"),
            F.max(TS).alias("end_time"),
            F.count(F.lit(1)).alias("samples"),
            F.max(excess()).alias("max_excess"),
        )
        .drop("run_id")
    )


def fcds_outages(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Runs of consecutive samples with no fresh fix, per trip."""
    tl = mark_runs(aligned_timeline(can, fcds), ~matched())
    return (
        tl.df.where(F.col("run_id").isNotNull())
        .groupBy(TRIP, "run_id")
        .agg(F.min(TS).alias("start_time"), F.max(TS).alias("end_time"), F.count(F.lit(1)).alias("samples"))
        .drop("run_id")
    )


def _link_rows(can: DataFrame, fcds: DataFrame) -> DataFrame:
    return aligned(can, fcds).where(matched() & (F.col("linkid") != "") & speed_known())


def overspeeding_by_link(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Per link and direction: samples with a known limit, those above it and
    the worst excess in km/h."""
    rows = _link_rows(can, fcds).where(limit_known())
    over = F.col("dashboard_speed") > F.lit(100) * F.col("speedLimit")
    return rows.groupBy("linkid", "dir").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(over).alias("over_samples"),
        F.max(F.when(over, excess())).alias("max_excess"),
    )


def top_overspeed_links(can: DataFrame, fcds: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` links and directions with the most samples above the limit.

    A top-k report: Spark plans ``orderBy().limit()`` as a per-partition
    top-k followed by a merge of ``n`` rows per partition.
    """
    by_link = overspeeding_by_link(can, fcds).where(F.col("over_samples") > 0)
    top = by_link.orderBy(
        F.col("over_samples").desc(), F.col("linkid").cast("binary").asc(), F.col("dir").asc()
    ).limit(n)
    w = Window.orderBy(F.col("over_samples").desc(), F.col("linkid").cast("binary").asc(), F.col("dir").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"), "linkid", "dir", "over_samples", "max_excess"
    )


def speed_limit_compliance(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Share of samples above the posted limit per functional road class."""
    rows = aligned(can, fcds).where(matched() & limit_known() & speed_known())
    over = F.col("dashboard_speed") > F.lit(100) * F.col("speedLimit")
    return (
        rows.groupBy(F.col("functionalRoadClass").alias("road_class"))
        .agg(F.count(F.lit(1)).alias("samples"), F.count_if(over).alias("over_samples"))
        .withColumn("over_share", F.col("over_samples") / F.col("samples"))
    )


def trip_road_mix(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """How each trip's matched samples divide over functional road classes."""
    rows = aligned(can, fcds).where(matched())
    per = rows.groupBy(TRIP, F.col("functionalRoadClass").alias("road_class")).agg(
        F.count(F.lit(1)).alias("samples")
    )
    return per.withColumn("share", F.col("samples") / F.sum("samples").over(Window.partitionBy(TRIP)))


def road_stats_cube(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Speed statistics rolled up over road class, form of way and built-up
    area, with subtotals and a grand total (one ROLLUP aggregation)."""
    rows = aligned(can, fcds).where(matched() & speed_known())
    r = rows.rollup(
        F.col("functionalRoadClass").alias("road_class"),
        F.col("formOfWay").alias("form_of_way"),
        F.col("builtupArea").alias("builtup"),
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("samples"),
        F.sum("dashboard_speed").alias("_sum"),
    )
    level = (
        F.lit(3)
        - F.expr("bit_count(_gid)")
    ).cast("int")
    return r.select(
        level.alias("level"), "road_class", "form_of_way", "builtup", "samples", _mean_kmh().alias("avg_speed")
    )


def link_speed_profile(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Typical speed per link, direction and UTC hour of day."""
    rows = _link_rows(can, fcds)
    return rows.groupBy("linkid", "dir", utc_hour_of_day(TS).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(TRIP).alias("trips"),
        F.sum("dashboard_speed").alias("_sum"),
        (F.max("dashboard_speed") / F.lit(100.0)).alias("max_speed"),
    ).select("linkid", "dir", "hour_of_day", "samples", "trips", _mean_kmh().alias("avg_speed"), "max_speed")


def link_congestion(
    can: DataFrame, fcds: DataFrame, minutes: int = 15, min_samples: int = 5, ratio: float = 0.5
) -> DataFrame:
    """Links and 15-minute periods where traffic moves under half the limit."""
    rows = _link_rows(can, fcds)
    g = rows.groupBy("linkid", "dir", window_start(TS, minutes * 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("dashboard_speed").alias("_sum"),
        F.max("speedLimit").alias("speed_limit"),
    )
    g = g.where((F.col("samples") >= min_samples) & (F.col("speed_limit") > 0))
    avg = _mean_kmh()
    return g.select(
        "linkid", "dir", "window_start", "samples", avg.alias("avg_speed"), "speed_limit",
        (avg < F.lit(ratio) * F.col("speed_limit")).alias("congested"),
    )


def link_energy_cost(can: DataFrame, fcds: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Fuel and battery energy per kilometre on each link and direction.

    A matched sample with a known speed stands for the time since the trip's
    previous sample, if that is at most ``max_gap_seconds``. Over that time it
    covers ``speed x dt`` and uses ``previous current x previous voltage x dt``
    of battery energy, negative when charging. In electric drive no fuel is
    burnt. Both costs are null where no distance was covered.
    """
    rows = aligned_timeline(can, fcds, prev_cols=["current", "voltage"]).df
    seconds = seconds_between(F.col(TS), F.col("prev.timestamp"))
    hours = seconds / F.lit(3600)
    rows = rows.where(matched() & (F.col("linkid") != "") & speed_known() & (seconds <= F.lit(max_gap_seconds)))
    return rows.groupBy("linkid", "dir").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(kmh() * hours).alias("km"),
        F.sum(F.coalesce("fuel_ml", F.lit(0.0))).alias("fuel_ml"),
        F.sum(F.col("prev.current") * F.col("prev.voltage") * hours).alias("battery_wh"),
    ).select(
        "*",
        F.try_divide("fuel_ml", "km").alias("fuel_ml_per_km"),
        F.try_divide("battery_wh", "km").alias("battery_wh_per_km"),
    )


def wheel_dashboard_calibration(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Ratio of wheel-sensor speed to dashboard speed per trip."""
    rows = aligned(can, fcds).where(
        matched() & (F.col("wheel_speed") > 10) & (F.col("dashboard_speed") > 1000) & speed_known()
    )
    return rows.groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("samples"),
        (F.sum("wheel_speed") / (F.sum("dashboard_speed") / F.lit(100.0))).alias("ratio"),
    )


def wiper_weather_cells(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Share of samples with wipers on and mean outside temperature per
    0.1-degree cell and UTC hour."""
    rows = aligned(can, fcds).where(matched())
    temp_ok = F.col("ambient_temp") != F.lit(-40)
    return rows.groupBy(
        grid_cell(F.col("location_latitude"), 10).alias("lat_cell"),
        grid_cell(F.col("location_longitude"), 10).alias("lon_cell"),
        utc_hour_start(TS).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct(TRIP).alias("trips"),
        (F.count_if(F.col("wiper") > 0) / F.count(F.lit(1))).alias("wiper_share"),
        F.avg(F.when(temp_ok, F.col("ambient_temp"))).alias("avg_temp"),
    )


def harsh_event_heatmap(can: DataFrame, fcds: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hard-braking samples per 0.01-degree cell of the matched fix."""
    rows = aligned(can, fcds).where(matched() & (F.col("gx") <= F.lit(-threshold)))
    return rows.groupBy(
        grid_cell(F.col("location_latitude"), 100).alias("lat_cell"),
        grid_cell(F.col("location_longitude"), 100).alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("samples"), F.count_distinct(TRIP).alias("trips"))


def speed_percentiles_by_class_approx(can: DataFrame, fcds: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 85th and 95th percentile km/h per road class (approximate,
    rank error at most samples / accuracy; sample counts are exact)."""
    rows = aligned(can, fcds).where(matched() & speed_known()).select(
        F.col("functionalRoadClass").alias("road_class"), kmh().alias("speed")
    )
    p = approx_percentiles(rows, "road_class", "speed", [0.5, 0.85, 0.95], accuracy)
    return p.select(
        "road_class", "samples", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p85"), F.col("_p")[2].alias("p95")
    )


# ---------------------------------------------------------------- jobs


def _both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return can_samples(spark, folder), fcds_samples(spark, folder)


def align_road_job(spark, folder):
    return align_road(*_both(spark, folder))


def road_curvature_job(spark, folder):
    return road_curvature(fcds_samples(spark, folder))


def stats_road_type_job(spark, folder):
    return stats_road_type(*_both(spark, folder))


def delta_speed_limit_job(spark, folder):
    return delta_speed_limit(*_both(spark, folder))


def overspeeding_job(spark, folder):
    return overspeeding(*_both(spark, folder))


def fcds_outages_job(spark, folder):
    return fcds_outages(*_both(spark, folder))


def overspeeding_by_link_job(spark, folder):
    return overspeeding_by_link(*_both(spark, folder))


def top_overspeed_links_job(spark, folder):
    return top_overspeed_links(*_both(spark, folder))


def speed_limit_compliance_job(spark, folder):
    return speed_limit_compliance(*_both(spark, folder))


def trip_road_mix_job(spark, folder):
    return trip_road_mix(*_both(spark, folder))


def road_stats_cube_job(spark, folder):
    return road_stats_cube(*_both(spark, folder))


def link_speed_profile_job(spark, folder):
    return link_speed_profile(*_both(spark, folder))


def link_congestion_job(spark, folder):
    return link_congestion(*_both(spark, folder))


def link_energy_cost_job(spark, folder):
    return link_energy_cost(*_both(spark, folder))


def wheel_dashboard_calibration_job(spark, folder):
    return wheel_dashboard_calibration(*_both(spark, folder))


def wiper_weather_cells_job(spark, folder):
    return wiper_weather_cells(*_both(spark, folder))


def harsh_event_heatmap_job(spark, folder):
    return harsh_event_heatmap(*_both(spark, folder))


def speed_percentiles_by_class_approx_job(spark, folder):
    return speed_percentiles_by_class_approx(*_both(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)


def _aligned_cte() -> str:
    can_cols = ", ".join(f'kc."{c}"' for c in CAN_COLUMNS)
    fix_cols = ", ".join(f'kf."{c}" AS "f_{c}"' for c in ROAD_COLUMNS)
    ok = "(f_ts IS NOT NULL AND epoch_us(\"timestamp\") - epoch_us(f_ts) <= 5000000)"
    road = ", ".join(f'CASE WHEN {ok} THEN "f_{c}" END AS "{c}"' for c in ROAD_COLUMNS)
    plain = ", ".join(f'"{c}"' for c in CAN_COLUMNS)
    return f"""
WITH kc AS ({KEPT_CAN_SQL}), kf AS ({KEPT_FCDS_SQL}),
j AS (
  SELECT {can_cols}, kf."timestamp" AS f_ts, {fix_cols}
  FROM kc ASOF LEFT JOIN kf ON kc.trip_id = kf.trip_id AND kc."timestamp" >= kf."timestamp"
),
aligned AS (
  SELECT {plain}, CASE WHEN {ok} THEN f_ts END AS road_timestamp, {road} FROM j
)
"""


ALIGNED_CTE = _aligned_cte()

ALIGN_ROAD_SQL = ALIGNED_CTE + "SELECT * FROM aligned"

ROAD_CURVATURE_SQL = f"""
WITH kf AS ({KEPT_FCDS_SQL})
SELECT "timestamp", trip_id, curvature,
  CASE WHEN curvature <> 0 THEN 1.0::DOUBLE / abs(curvature) END AS radius
FROM kf WHERE curvature IS NOT NULL
"""

STATS_ROAD_TYPE_SQL = ALIGNED_CTE + """
SELECT "functionalRoadClass" AS road_class, count(*) AS samples, count(DISTINCT trip_id) AS trips,
  min(dashboard_speed) / 100.0::DOUBLE AS min_speed, max(dashboard_speed) / 100.0::DOUBLE AS max_speed,
  sum(dashboard_speed) / (100 * count(*)) AS avg_speed
FROM aligned WHERE road_timestamp IS NOT NULL GROUP BY 1
"""

DELTA_SPEED_LIMIT_SQL = ALIGNED_CTE + """
SELECT "timestamp", trip_id, (dashboard_speed - 100 * "speedLimit") / 100 AS delta
FROM aligned WHERE road_timestamp IS NOT NULL AND "speedLimit" > 0
"""

_RUNS_SQL = """
, r AS (SELECT *, CASE WHEN {cond} THEN 1 ELSE 0 END AS m FROM {base}),
g AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY "timestamp")
          - row_number() OVER (PARTITION BY trip_id, m ORDER BY "timestamp") AS grp
  FROM r
)
"""

_OVER = 'road_timestamp IS NOT NULL AND "speedLimit" > 0 AND dashboard_speed > 100 * "speedLimit"'

OVERSPEEDING_SQL = ALIGNED_CTE + _RUNS_SQL.format(cond=_OVER, base="aligned") + """
SELECT trip_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS samples,
  max((dashboard_speed - 100 * "speedLimit") / 100) AS max_excess
FROM g WHERE m = 1 GROUP BY trip_id, grp
"""

FCDS_OUTAGES_SQL = ALIGNED_CTE + _RUNS_SQL.format(cond="road_timestamp IS NULL", base="aligned") + """
SELECT trip_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS samples
FROM g WHERE m = 1 GROUP BY trip_id, grp
"""

_LINK_ROWS = "road_timestamp IS NOT NULL AND linkid <> '' AND dashboard_speed <> 65535"

OVERSPEEDING_BY_LINK_SQL = ALIGNED_CTE + f"""
SELECT linkid, dir, count(*) AS samples,
  count(*) FILTER (WHERE dashboard_speed > 100 * "speedLimit") AS over_samples,
  max(CASE WHEN dashboard_speed > 100 * "speedLimit" THEN (dashboard_speed - 100 * "speedLimit") / 100 END) AS max_excess
FROM aligned WHERE {_LINK_ROWS} AND "speedLimit" > 0 GROUP BY linkid, dir
"""

TOP_OVERSPEED_LINKS_SQL = f"""
WITH b AS ({OVERSPEEDING_BY_LINK_SQL})
SELECT CAST(row_number() OVER (ORDER BY over_samples DESC, encode(linkid), dir) AS INTEGER) AS rank_no,
  linkid, dir, over_samples, max_excess
FROM b WHERE over_samples > 0 ORDER BY rank_no LIMIT 20
"""

SPEED_LIMIT_COMPLIANCE_SQL = ALIGNED_CTE + """
SELECT "functionalRoadClass" AS road_class, count(*) AS samples,
  count(*) FILTER (WHERE dashboard_speed > 100 * "speedLimit") AS over_samples,
  count(*) FILTER (WHERE dashboard_speed > 100 * "speedLimit") / count(*) AS over_share
FROM aligned WHERE road_timestamp IS NOT NULL AND "speedLimit" > 0 AND dashboard_speed <> 65535 GROUP BY 1
"""

TRIP_ROAD_MIX_SQL = ALIGNED_CTE + """
SELECT trip_id, "functionalRoadClass" AS road_class, count(*) AS samples,
  count(*) / sum(count(*)) OVER (PARTITION BY trip_id) AS share
FROM aligned WHERE road_timestamp IS NOT NULL GROUP BY 1, 2
"""

ROAD_STATS_CUBE_SQL = ALIGNED_CTE + """
SELECT CAST(3 - (grouping("functionalRoadClass") + grouping("formOfWay") + grouping("builtupArea")) AS INTEGER) AS level,
  "functionalRoadClass" AS road_class, "formOfWay" AS form_of_way, "builtupArea" AS builtup,
  count(*) AS samples, sum(dashboard_speed) / (100 * count(*)) AS avg_speed
FROM aligned WHERE road_timestamp IS NOT NULL AND dashboard_speed <> 65535
GROUP BY ROLLUP ("functionalRoadClass", "formOfWay", "builtupArea")
"""

LINK_SPEED_PROFILE_SQL = ALIGNED_CTE + f"""
SELECT linkid, dir, CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day, count(*) AS samples,
  count(DISTINCT trip_id) AS trips, sum(dashboard_speed) / (100 * count(*)) AS avg_speed,
  max(dashboard_speed) / 100.0::DOUBLE AS max_speed
FROM aligned WHERE {_LINK_ROWS} GROUP BY 1, 2, 3
"""

LINK_CONGESTION_SQL = ALIGNED_CTE + f"""
, g AS (
  SELECT linkid, dir, to_timestamp((epoch_us("timestamp") // 900000000 * 900) ) AS window_start,
    count(*) AS samples, sum(dashboard_speed) / (100 * count(*)) AS avg_speed, max("speedLimit") AS speed_limit
  FROM aligned WHERE {_LINK_ROWS} GROUP BY 1, 2, 3
)
SELECT linkid, dir, window_start, samples, avg_speed, speed_limit, avg_speed < 0.5 * speed_limit AS congested
FROM g WHERE samples >= 5 AND speed_limit > 0
"""

LINK_ENERGY_COST_SQL = ALIGNED_CTE + f"""
, d AS (
  SELECT *, lag(current) OVER w AS p_current, lag(voltage) OVER w AS p_voltage,
    (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1000000::DOUBLE AS dt
  FROM aligned WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
), g AS (
  SELECT linkid, dir, count(*) AS samples, sum(dashboard_speed / 100::DOUBLE * dt / 3600) AS km,
    sum(coalesce(fuel_ml, 0)) AS fuel_ml, sum(p_current * p_voltage * dt / 3600) AS battery_wh
  FROM d WHERE {_LINK_ROWS} AND dt <= 10 GROUP BY linkid, dir
)
SELECT *, CASE WHEN km <> 0 THEN fuel_ml / km END AS fuel_ml_per_km,
  CASE WHEN km <> 0 THEN battery_wh / km END AS battery_wh_per_km FROM g
"""

WHEEL_DASHBOARD_CALIBRATION_SQL = ALIGNED_CTE + """
SELECT trip_id, count(*) AS samples, sum(wheel_speed) / (sum(dashboard_speed) / 100.0::DOUBLE) AS ratio
FROM aligned WHERE road_timestamp IS NOT NULL AND wheel_speed > 10 AND dashboard_speed > 1000
  AND dashboard_speed <> 65535 GROUP BY trip_id
"""

WIPER_WEATHER_CELLS_SQL = ALIGNED_CTE + """
SELECT CAST(floor(location_latitude * 10) AS BIGINT) AS lat_cell,
  CAST(floor(location_longitude * 10) AS BIGINT) AS lon_cell,
  to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour,
  count(*) AS samples, count(DISTINCT trip_id) AS trips,
  count(*) FILTER (WHERE wiper > 0) / count(*) AS wiper_share,
  avg(CASE WHEN ambient_temp <> -40 THEN ambient_temp END) AS avg_temp
FROM aligned WHERE road_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

HARSH_EVENT_HEATMAP_SQL = ALIGNED_CTE + """
SELECT CAST(floor(location_latitude * 100) AS BIGINT) AS lat_cell,
  CAST(floor(location_longitude * 100) AS BIGINT) AS lon_cell,
  count(*) AS samples, count(DISTINCT trip_id) AS trips
FROM aligned WHERE road_timestamp IS NOT NULL AND gx <= -3.0 GROUP BY 1, 2
"""
