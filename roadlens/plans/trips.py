"""Per-trip summaries, energy and fuel, positions, and the observed road graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import grid_cell, haversine_m
from roadlens.functions.timecols import seconds_between, utc_hour_start
from roadlens.functions.units import MISSING_SPEED
from roadlens.operators.components import connected_components
from roadlens.operators.timeline import mark_runs, with_previous
from roadlens.plans.samples import KEPT_CAN_SQL, KEPT_FCDS_SQL, can_timeline, fcds_timeline
from roadlens.schemas import TRIP, TS
from roadlens.sources.history import can_samples, fcds_samples


def _kept_can(can: DataFrame) -> DataFrame:
    return can_timeline(can).df


def _kept_fcds(fcds: DataFrame) -> DataFrame:
    return fcds_timeline(fcds).df


def _speed_ok() -> F.Column:
    return F.col("dashboard_speed") != F.lit(MISSING_SPEED)


def trip_summary(can: DataFrame) -> DataFrame:
    """One row per trip: span, kept samples, speed figures (the missing-speed
    code left out), braking samples and fuel used."""
    ok = _speed_ok()
    return _kept_can(can).groupBy(TRIP).agg(
        F.min(TS).alias("start_time"),
        F.max(TS).alias("end_time"),
        F.count(F.lit(1)).alias("samples"),
        (F.sum(F.when(ok, F.col("dashboard_speed"))) / (F.lit(100) * F.count(F.when(ok, F.lit(1))))).alias(
            "avg_speed"
        ),
        (F.max(F.when(ok, F.col("dashboard_speed"))) / F.lit(100.0)).alias("max_speed"),
        F.count_if(F.col("brake") > 0).alias("brake_samples"),
        F.sum("fuel_ml").alias("fuel_ml"),
    )


def eco_zone_share(can: DataFrame) -> DataFrame:
    """Share of each trip's kept samples per eco-driving indicator value."""
    g = _kept_can(can).groupBy(TRIP, "ecozone").agg(F.count(F.lit(1)).alias("samples"))
    total = F.sum("samples").over(Window.partitionBy(TRIP))
    return g.withColumn("share", F.col("samples") / total)


def ev_mode_share(can: DataFrame) -> DataFrame:
    """Share of each trip's kept samples driven in electric mode."""
    g = _kept_can(can).groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("ev_status") == 1).alias("ev_samples")
    )
    return g.withColumn("ev_share", F.col("ev_samples") / F.col("samples"))


def soc_drop(can: DataFrame) -> DataFrame:
    """Battery bars at the first and last kept sample, the drop and the range."""
    g = _kept_can(can).groupBy(TRIP).agg(
        F.min_by("soc_bar", TS).alias("first_soc"),
        F.max_by("soc_bar", TS).alias("last_soc"),
        F.min("soc_bar").alias("min_soc"),
        F.max("soc_bar").alias("max_soc"),
    )
    return g.select(
        TRIP, "first_soc", "last_soc", (F.col("first_soc") - F.col("last_soc")).alias("soc_drop"), "min_soc", "max_soc"
    )


def regen_capture(can: DataFrame) -> DataFrame:
    """Share of braking samples that recuperate energy, per trip."""
    braking = F.col("brake") > 0
    regen = braking & (F.col("regen") > 0)
    g = _kept_can(can).groupBy(TRIP).agg(
        F.count_if(braking).alias("brake_samples"),
        F.count_if(regen).alias("regen_samples"),
        F.coalesce(F.sum(F.when(regen, F.col("regen"))), F.lit(0.0)).alias("regen_kw_sum"),
    )
    return g.withColumn(
        "regen_share",
        F.when(F.col("brake_samples") > 0, F.col("regen_samples") / F.col("brake_samples")),
    )


def battery_energy(can: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Energy drawn from and returned to the battery per trip, in Wh.

    Each kept sample whose previous sample is at most ``max_gap_seconds``
    earlier adds ``previous current x previous voltage x dt / 3600``.
    """
    tl = with_previous(can_timeline(can), ["current", "voltage"])
    dt = seconds_between(F.col(TS), F.col("prev.timestamp"))
    paired = F.col("prev").isNotNull() & (dt <= F.lit(max_gap_seconds))
    e = F.when(paired, F.col("prev.current") * F.col("prev.voltage") * dt / F.lit(3600))
    df = tl.df.withColumn("_e", e)
    return df.groupBy(TRIP).agg(
        F.coalesce(F.sum(F.when(F.col("_e") > 0, F.col("_e"))), F.lit(0.0)).alias("discharge_wh"),
        F.coalesce(F.sum(F.when(F.col("_e") < 0, -F.col("_e"))), F.lit(0.0)).alias("charge_wh"),
        F.count("_e").alias("pairs"),
    )


def fuel_consumption(can: DataFrame, fcds: DataFrame) -> DataFrame:
    """Fuel used per trip (bus counters) over odometer distance (position data)."""
    fuel = _kept_can(can).groupBy(TRIP).agg((F.sum("fuel_ml") / F.lit(1000)).alias("fuel_l"))
    dist = _kept_fcds(fcds).groupBy(TRIP).agg(
        ((F.max("location_distance") - F.min("location_distance")) / F.lit(1000)).alias("distance_km")
    )
    j = fuel.join(dist, TRIP, "left")
    return j.withColumn(
        "l_per_100km",
        F.when(F.col("distance_km") != 0, F.lit(100) * F.col("fuel_l") / F.col("distance_km")),
    )


def _fix_steps(fcds: DataFrame) -> DataFrame:
    tl = with_previous(fcds_timeline(fcds), ["location_latitude", "location_longitude"])
    step = haversine_m(
        F.col("prev.location_latitude"), F.col("prev.location_longitude"),
        F.col("location_latitude"), F.col("location_longitude"),
    )
    return tl.df.withColumn("_step_m", step)


def gps_distance(fcds: DataFrame) -> DataFrame:
    """GPS path length per trip next to the odometer distance."""
    g = _fix_steps(fcds).groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("fixes"),
        (F.coalesce(F.sum("_step_m"), F.lit(0.0)) / F.lit(1000)).alias("gps_km"),
        ((F.max_by("location_distance", TS) - F.min_by("location_distance", TS)) / F.lit(1000)).alias(
            "odometer_km"
        ),
    )
    return g.withColumn("ratio", F.when(F.col("odometer_km") != 0, F.col("gps_km") / F.col("odometer_km")))


def gps_jumps(fcds: DataFrame, max_kmh: float = 300.0) -> DataFrame:
    """Consecutive fixes whose distance implies more than ``max_kmh``."""
    df = _fix_steps(fcds).where(F.col("prev").isNotNull())
    kmh = F.lit(3.6) * F.col("_step_m") / seconds_between(F.col(TS), F.col("prev.timestamp"))
    return df.withColumn("implied_kmh", kmh).where(F.col("implied_kmh") > F.lit(max_kmh)).select(
        TRIP, TS, F.col("prev.timestamp").alias("prev_timestamp"), F.col("_step_m").alias("distance_m"), "implied_kmh"
    )


def map_match_offset(fcds: DataFrame) -> DataFrame:
    """Distance between raw and map-matched positions, per link."""
    kept = _kept_fcds(fcds).where(F.col("linkid") != "")
    off = haversine_m(F.col("location_latitude"), F.col("location_longitude"), F.col("mmLat"), F.col("mmLon"))
    return kept.withColumn("_off", off).groupBy("linkid").agg(
        F.count(F.lit(1)).alias("fixes"), F.avg("_off").alias("avg_offset_m"), F.max("_off").alias("max_offset_m")
    )


def origin_destination(fcds: DataFrame) -> DataFrame:
    """Trips counted by the 0.1-degree cells of their first and last fix."""
    ends = _kept_fcds(fcds).groupBy(TRIP).agg(
        F.min_by(F.struct("location_latitude", "location_longitude"), TS).alias("o"),
        F.max_by(F.struct("location_latitude", "location_longitude"), TS).alias("d"),
    )
    return ends.groupBy(
        grid_cell(F.col("o.location_latitude"), 10).alias("origin_lat_cell"),
        grid_cell(F.col("o.location_longitude"), 10).alias("origin_lon_cell"),
        grid_cell(F.col("d.location_latitude"), 10).alias("dest_lat_cell"),
        grid_cell(F.col("d.location_longitude"), 10).alias("dest_lon_cell"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def _transitions(fcds: DataFrame) -> DataFrame:
    tl = fcds_timeline(fcds)
    tl = tl.with_df(tl.df.where(F.col("linkid") != ""))
    tl = with_previous(tl, ["linkid"])
    return tl.df.where(F.col("prev").isNotNull() & (F.col("prev.linkid") != F.col("linkid"))).select(
        TRIP, F.col("prev.linkid").alias("from_link"), F.col("linkid").alias("to_link")
    )


def link_transitions(fcds: DataFrame) -> DataFrame:
    """Moves from one link to the next between consecutive matched fixes."""
    return _transitions(fcds).groupBy("from_link", "to_link").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(TRIP).alias("trips")
    )


def road_network_components(fcds: DataFrame) -> DataFrame:
    """Connected components of the observed road graph (links as nodes,
    transitions as undirected edges)."""
    nodes = fcds.where(F.col("linkid") != "").select(F.col("linkid").alias("node")).distinct()
    edges = _transitions(fcds).select(F.col("from_link").alias("src"), F.col("to_link").alias("dst")).distinct()
    cc = connected_components(nodes, edges)
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return cc.join(sizes, "component").select(F.col("node").alias("linkid"), "component", "component_size")


def link_travel_time(fcds: DataFrame) -> DataFrame:
    """Time spent per traversal of a link and direction: a traversal is a run
    of consecutive kept fixes on the same non-empty link and direction."""
    tl = mark_runs(
        fcds_timeline(fcds),
        F.col("linkid") != "",
        continues=(F.col("prev.linkid") == F.col("linkid")) & (F.col("prev.dir") == F.col("dir")),
        prev_cols=["linkid", "dir"],
    )
    trav = (
        tl.df.where(F.col("run_id").isNotNull())
        .groupBy(TRIP, "run_id", "linkid", "dir")
        .agg(F.min(TS).alias("_t0"), F.max(TS).alias("_t1"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_s", seconds_between(F.col("_t1"), F.col("_t0")))
    )
    return trav.groupBy("linkid", "dir").agg(
        F.count(F.lit(1)).alias("traversals"),
        F.avg("_s").alias("avg_seconds"),
        F.max("_s").alias("max_seconds"),
        F.sum("_n").alias("fixes"),
    )


def road_links(fcds: DataFrame) -> DataFrame:
    """Reference table of the road links seen: one row per link and direction
    with its most frequent attributes (the greatest value on a tie) and its
    mean map-matched position.

    A speed limit of 0 means unknown and has no say. ``known_limits`` above 1
    shows conflicting map data.
    """

    def most_frequent(value: F.Column) -> F.Column:
        # ``mode`` settles ties by the lowest value, here the lowest negative.
        return -F.mode(-value, deterministic=True)

    limit = F.when(F.col("speedLimit") > 0, F.col("speedLimit"))
    return _kept_fcds(fcds).where(F.col("linkid") != "").groupBy("linkid", "dir").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct(TRIP).alias("trips"),
        most_frequent(limit).alias("speed_limit"),
        most_frequent(F.col("functionalRoadClass")).alias("road_class"),
        most_frequent(F.col("formOfWay")).alias("form_of_way"),
        most_frequent(F.col("builtupArea")).alias("builtup_area"),
        # A link has a handful of limits; a second distinct count would double every row.
        F.size(F.collect_set(limit)).cast("long").alias("known_limits"),
        F.avg("mmLat").alias("latitude"),
        F.avg("mmLon").alias("longitude"),
    )


def distinct_trips_per_link_approx(fcds: DataFrame, log2_size: int = 14) -> DataFrame:
    """Approximate distinct trips per link. The sketches are combined map-side
    and stay as small as the trips they have seen; at ``2 ** log2_size`` cells
    the relative standard deviation is under 1 %."""
    return (
        fcds.where(F.col("linkid") != "")
        .groupBy("linkid")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(TRIP, log2_size)).alias("trips_est"))
    )


def hourly_fleet_activity(can: DataFrame) -> DataFrame:
    """Fleet activity per UTC hour: samples, active and moving trips, mean km/h."""
    speed = F.when(_speed_ok(), F.col("dashboard_speed"))
    by_trip = _kept_can(can).groupBy(utc_hour_start(TS).alias("hour"), TRIP).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(speed).alias("_n_speed"),
        F.sum(speed).alias("_sum"),
        F.max(speed).alias("_top"),
    )
    return by_trip.groupBy("hour").agg(
        F.sum("_n").alias("samples"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("_top") > 0).alias("moving_trips"),
        F.try_divide(F.sum("_sum"), F.lit(100) * F.sum("_n_speed")).alias("avg_speed"),
    )


def top_speed_trips(can: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` trips with the highest recorded speed over all stored rows
    (a top-k report; the missing-speed code is left out)."""
    per = (
        can.where(_speed_ok())
        .groupBy(TRIP)
        .agg((F.max("dashboard_speed") / F.lit(100.0)).alias("max_speed"))
    )
    order = [F.col("max_speed").desc(), F.col(TRIP).cast("binary").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), TRIP, "max_speed")


# ---------------------------------------------------------------- jobs


def trip_summary_job(spark, folder):
    return trip_summary(can_samples(spark, folder))


def eco_zone_share_job(spark, folder):
    return eco_zone_share(can_samples(spark, folder))


def ev_mode_share_job(spark, folder):
    return ev_mode_share(can_samples(spark, folder))


def soc_drop_job(spark, folder):
    return soc_drop(can_samples(spark, folder))


def regen_capture_job(spark, folder):
    return regen_capture(can_samples(spark, folder))


def battery_energy_job(spark, folder):
    return battery_energy(can_samples(spark, folder))


def fuel_consumption_job(spark: SparkSession, folder: str) -> DataFrame:
    return fuel_consumption(can_samples(spark, folder), fcds_samples(spark, folder))


def gps_distance_job(spark, folder):
    return gps_distance(fcds_samples(spark, folder))


def gps_jumps_job(spark, folder):
    return gps_jumps(fcds_samples(spark, folder))


def map_match_offset_job(spark, folder):
    return map_match_offset(fcds_samples(spark, folder))


def origin_destination_job(spark, folder):
    return origin_destination(fcds_samples(spark, folder))


def link_transitions_job(spark, folder):
    return link_transitions(fcds_samples(spark, folder))


def road_network_components_job(spark, folder):
    return road_network_components(fcds_samples(spark, folder))


def link_travel_time_job(spark, folder):
    return link_travel_time(fcds_samples(spark, folder))


def road_links_job(spark, folder):
    return road_links(fcds_samples(spark, folder))


def distinct_trips_per_link_approx_job(spark, folder):
    return distinct_trips_per_link_approx(fcds_samples(spark, folder))


def hourly_fleet_activity_job(spark, folder):
    return hourly_fleet_activity(can_samples(spark, folder))


def top_speed_trips_job(spark, folder):
    return top_speed_trips(can_samples(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

_KC = f"WITH kept AS ({KEPT_CAN_SQL})\n"
_KF = f"WITH kf AS ({KEPT_FCDS_SQL})\n"

TRIP_SUMMARY_SQL = _KC + """
SELECT trip_id, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS samples,
  sum(dashboard_speed) FILTER (WHERE dashboard_speed <> 65535)
    / (100 * count(*) FILTER (WHERE dashboard_speed <> 65535)) AS avg_speed,
  max(dashboard_speed) FILTER (WHERE dashboard_speed <> 65535) / 100.0::DOUBLE AS max_speed,
  count(*) FILTER (WHERE brake > 0) AS brake_samples, sum(fuel_ml) AS fuel_ml
FROM kept GROUP BY trip_id
"""

ECO_ZONE_SHARE_SQL = _KC + """
SELECT trip_id, ecozone, count(*) AS samples, count(*) / sum(count(*)) OVER (PARTITION BY trip_id) AS share
FROM kept GROUP BY trip_id, ecozone
"""

EV_MODE_SHARE_SQL = _KC + """
SELECT trip_id, count(*) AS samples, count(*) FILTER (WHERE ev_status = 1) AS ev_samples,
  count(*) FILTER (WHERE ev_status = 1) / count(*) AS ev_share
FROM kept GROUP BY trip_id
"""

SOC_DROP_SQL = _KC + """
SELECT trip_id, arg_min(soc_bar, "timestamp") AS first_soc, arg_max(soc_bar, "timestamp") AS last_soc,
  arg_min(soc_bar, "timestamp") - arg_max(soc_bar, "timestamp") AS soc_drop,
  min(soc_bar) AS min_soc, max(soc_bar) AS max_soc
FROM kept GROUP BY trip_id
"""

REGEN_CAPTURE_SQL = _KC + """
SELECT trip_id, count(*) FILTER (WHERE brake > 0) AS brake_samples,
  count(*) FILTER (WHERE brake > 0 AND regen > 0) AS regen_samples,
  coalesce(sum(regen) FILTER (WHERE brake > 0 AND regen > 0), 0.0) AS regen_kw_sum,
  CASE WHEN count(*) FILTER (WHERE brake > 0) > 0 THEN
    count(*) FILTER (WHERE brake > 0 AND regen > 0) / count(*) FILTER (WHERE brake > 0) END AS regen_share
FROM kept GROUP BY trip_id
"""

BATTERY_ENERGY_SQL = _KC + """
, d AS (
  SELECT trip_id, lag(current) OVER w * lag(voltage) OVER w
      * ((epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1000000::DOUBLE) / 3600 AS e,
    (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1000000::DOUBLE AS dt
  FROM kept WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
)
SELECT trip_id,
  coalesce(sum(CASE WHEN dt <= 10 AND e > 0 THEN e END), 0.0) AS discharge_wh,
  coalesce(sum(CASE WHEN dt <= 10 AND e < 0 THEN -e END), 0.0) AS charge_wh,
  count(*) FILTER (WHERE dt <= 10) AS pairs
FROM d GROUP BY trip_id
"""

FUEL_CONSUMPTION_SQL = f"""
WITH kept AS ({KEPT_CAN_SQL}), kf AS ({KEPT_FCDS_SQL}),
f AS (SELECT trip_id, sum(fuel_ml) / 1000 AS fuel_l FROM kept GROUP BY trip_id),
d AS (SELECT trip_id, (max(location_distance) - min(location_distance)) / 1000 AS distance_km FROM kf GROUP BY trip_id)
SELECT f.trip_id, fuel_l, distance_km,
  CASE WHEN distance_km <> 0 THEN 100 * fuel_l / distance_km END AS l_per_100km
FROM f LEFT JOIN d USING (trip_id)
"""

_HAV = """2 * 6371008.8 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"""

_STEPS = _KF + """
, d AS (
  SELECT *, lag("timestamp") OVER w AS p_ts, lag(location_latitude) OVER w AS p_lat,
    lag(location_longitude) OVER w AS p_lon
  FROM kf WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
), s AS (SELECT *, """ + _HAV.format(
    lat1="p_lat", lon1="p_lon", lat2="location_latitude", lon2="location_longitude"
) + """ AS step FROM d)
"""

GPS_DISTANCE_SQL = _STEPS + """
SELECT trip_id, count(*) AS fixes, coalesce(sum(step), 0.0) / 1000 AS gps_km,
  (arg_max(location_distance, "timestamp") - arg_min(location_distance, "timestamp")) / 1000 AS odometer_km,
  CASE WHEN arg_max(location_distance, "timestamp") - arg_min(location_distance, "timestamp") <> 0 THEN
    (coalesce(sum(step), 0.0) / 1000)
      / ((arg_max(location_distance, "timestamp") - arg_min(location_distance, "timestamp")) / 1000) END AS ratio
FROM s GROUP BY trip_id
"""

GPS_JUMPS_SQL = _STEPS + """
, j AS (SELECT *, 3.6 * step / ((epoch_us("timestamp") - epoch_us(p_ts)) / 1000000::DOUBLE) AS implied_kmh
  FROM s WHERE p_ts IS NOT NULL)
SELECT trip_id, "timestamp", p_ts AS prev_timestamp, step AS distance_m, implied_kmh FROM j WHERE implied_kmh > 300
"""

MAP_MATCH_OFFSET_SQL = _KF + """
, o AS (SELECT linkid, """ + _HAV.format(
    lat1="location_latitude", lon1="location_longitude", lat2='"mmLat"', lon2='"mmLon"'
) + """ AS off FROM kf WHERE linkid <> '')
SELECT linkid, count(*) AS fixes, avg(off) AS avg_offset_m, max(off) AS max_offset_m FROM o GROUP BY linkid
"""

ORIGIN_DESTINATION_SQL = _KF + """
, e AS (
  SELECT trip_id, arg_min(location_latitude, "timestamp") AS olat, arg_min(location_longitude, "timestamp") AS olon,
    arg_max(location_latitude, "timestamp") AS dlat, arg_max(location_longitude, "timestamp") AS dlon
  FROM kf GROUP BY trip_id
)
SELECT CAST(floor(olat * 10) AS BIGINT) AS origin_lat_cell, CAST(floor(olon * 10) AS BIGINT) AS origin_lon_cell,
  CAST(floor(dlat * 10) AS BIGINT) AS dest_lat_cell, CAST(floor(dlon * 10) AS BIGINT) AS dest_lon_cell,
  count(*) AS trips
FROM e GROUP BY 1, 2, 3, 4
"""

_TRANSITIONS = _KF + """
, m AS (SELECT * FROM kf WHERE linkid <> ''),
t AS (
  SELECT trip_id, lag(linkid) OVER (PARTITION BY trip_id ORDER BY "timestamp") AS from_link, linkid AS to_link FROM m
)
"""

LINK_TRANSITIONS_SQL = _TRANSITIONS + """
SELECT from_link, to_link, count(*) AS transitions, count(DISTINCT trip_id) AS trips
FROM t WHERE from_link IS NOT NULL AND from_link <> to_link GROUP BY 1, 2
"""

LINK_TRAVEL_TIME_SQL = _KF + """
, d AS (
  SELECT *, CASE WHEN linkid <> '' AND NOT coalesce(
      lag(linkid) OVER w = linkid AND lag(dir) OVER w = dir, FALSE) THEN 1 ELSE 0 END AS st
  FROM kf WINDOW w AS (PARTITION BY trip_id ORDER BY "timestamp")
), r AS (SELECT *, sum(st) OVER (PARTITION BY trip_id ORDER BY "timestamp") AS run FROM d),
t AS (
  SELECT trip_id, run, linkid, dir, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000::DOUBLE AS s,
    count(*) AS n
  FROM r WHERE linkid <> '' GROUP BY 1, 2, 3, 4
)
SELECT linkid, dir, count(*) AS traversals, avg(s) AS avg_seconds, max(s) AS max_seconds, sum(n) AS fixes
FROM t GROUP BY linkid, dir
"""

# The most frequent value of an attribute per link; on a tie the greatest.
_MOST_FREQUENT = """
{name} AS (
  SELECT linkid, dir, arg_max(v, (n, v)) AS v
  FROM (SELECT linkid, dir, {col} AS v, count(*) AS n FROM m WHERE {cond} GROUP BY 1, 2, 3) GROUP BY 1, 2
)"""

ROAD_LINKS_SQL = _KF + ", m AS (SELECT * FROM kf WHERE linkid <> '')," + ",".join(
    _MOST_FREQUENT.format(name=name, col=col, cond=cond)
    for name, col, cond in [
        ("sl", '"speedLimit"', '"speedLimit" > 0'),
        ("rc", '"functionalRoadClass"', '"functionalRoadClass" IS NOT NULL'),
        ("fw", '"formOfWay"', '"formOfWay" IS NOT NULL'),
        ("ba", '"builtupArea"', '"builtupArea" IS NOT NULL'),
    ]
) + """,
g AS (
  SELECT linkid, dir, count(*) AS fixes, count(DISTINCT trip_id) AS trips,
    count(DISTINCT "speedLimit") FILTER (WHERE "speedLimit" > 0) AS known_limits,
    avg("mmLat") AS latitude, avg("mmLon") AS longitude
  FROM m GROUP BY 1, 2
)
SELECT g.linkid, g.dir, fixes, trips, sl.v AS speed_limit, rc.v AS road_class, fw.v AS form_of_way,
  ba.v AS builtup_area, known_limits, latitude, longitude
FROM g
LEFT JOIN sl ON g.linkid = sl.linkid AND g.dir IS NOT DISTINCT FROM sl.dir
LEFT JOIN rc ON g.linkid = rc.linkid AND g.dir IS NOT DISTINCT FROM rc.dir
LEFT JOIN fw ON g.linkid = fw.linkid AND g.dir IS NOT DISTINCT FROM fw.dir
LEFT JOIN ba ON g.linkid = ba.linkid AND g.dir IS NOT DISTINCT FROM ba.dir
"""

HOURLY_FLEET_ACTIVITY_SQL = _KC + """
SELECT to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour, count(*) AS samples,
  count(DISTINCT trip_id) AS trips,
  count(DISTINCT trip_id) FILTER (WHERE dashboard_speed > 0 AND dashboard_speed <> 65535) AS moving_trips,
  sum(dashboard_speed) FILTER (WHERE dashboard_speed <> 65535)
    / (100 * count(*) FILTER (WHERE dashboard_speed <> 65535)) AS avg_speed
FROM kept GROUP BY 1
"""

TOP_SPEED_TRIPS_SQL = """
WITH p AS (SELECT trip_id, max(dashboard_speed) / 100.0::DOUBLE AS max_speed
  FROM can_samples WHERE dashboard_speed <> 65535 GROUP BY trip_id)
SELECT CAST(row_number() OVER (ORDER BY max_speed DESC, encode(trip_id)) AS INTEGER) AS rank_no, trip_id, max_speed
FROM p ORDER BY rank_no LIMIT 10
"""
