"""Recompute every result table from stored history and replace its rows.

The fifteen tables share their expensive input: the kept can samples with the
previous sample of their trip and the road fix that they are aligned to. It is
computed in one pass and stored with just the columns that the tables need; every
table is then a cheap projection or aggregation of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.asof import aligned_timeline
from roadlens.operators.timeline import BUCKET
from roadlens.plans import history, kinematics, road, safety
from roadlens.schemas import TRIP, TS
from roadlens.session import run_dir, stored
from roadlens.sinks.tables import VersionedTable
from roadlens.sources.history import can_samples, fcds_samples

RESULT_TABLES = [
    "speed",
    "lateral_jerk",
    "longitudinal_jerk",
    "acceleration",
    "road_curvature",
    "eco_zone_variation",
    "steering_angle_variation",
    "moving_average",
    "average_braking_time",
    "stats_road_type",
    "thresholds",
    "differences",
    "is_safe",
    "delta_speed_limit",
    "overspeeding",
]


def trip_tables(can: DataFrame, fcds: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The tables whose rows depend on their own trip only, over shared,
    materialized inputs; and two of those inputs: the samples aligned to road data
    and the scored samples."""
    measured = [*kinematics.KINEMATIC_INPUTS, "brake"]
    tl = aligned_timeline(can, fcds, prev_cols=measured, columns=[*measured, "functionalRoadClass", "speedLimit"])
    tl = tl.with_df(stored(tl.df, "aligned"))
    kin = kinematics.changes(tl.df)
    scored = stored(safety.scored_from(tl), "scored")
    tables = {
        "speed": history.speed_rows(can),
        "lateral_jerk": kin.select(TS, TRIP, "lateral_jerk"),
        "longitudinal_jerk": kin.select(TS, TRIP, "longitudinal_jerk"),
        "acceleration": kin.select(TS, TRIP, "acceleration"),
        "road_curvature": road.road_curvature(fcds),
        "eco_zone_variation": kin.select(TS, TRIP, F.col("eco_variation").alias("variation")),
        "steering_angle_variation": kin.select(TS, TRIP, F.col("steering_variation").alias("variation")),
        "moving_average": kinematics.moving_average_from(tl),
        "average_braking_time": kinematics.average_braking_time_from(tl),
        "delta_speed_limit": road.delta_speed_limit_from(tl.df),
        "overspeeding": road.overspeeding_from(tl),
    }
    return tables, tl.df.drop(BUCKET, "prev"), scored


def result_tables(spark: SparkSession, can: DataFrame, fcds: DataFrame) -> dict[str, DataFrame]:
    """The fifteen result tables as DataFrames over shared, materialized inputs."""
    tables, aligned, scored = trip_tables(can, fcds)
    limits = stored(safety.thresholds_from(scored), "thresholds")
    diffs = safety.differences_from(scored, limits)
    return tables | {
        "stats_road_type": road.stats_road_type_from(aligned),
        "thresholds": limits,
        "differences": diffs,
        "is_safe": safety.is_safe_from(diffs),
    }


def refresh_results(
    spark: SparkSession, can: DataFrame, fcds: DataFrame, targets: dict, parallel_jobs: int = 4
) -> DataFrame:
    """Replace the rows of every table in ``targets`` (name -> table) and
    return ``table_name, row_count`` read back from the tables.

    The tables are independent once the shared inputs are materialized, so
    they are written by up to ``parallel_jobs`` concurrent Spark jobs, which
    keeps the cluster busy while small tables finish.
    """
    tables = result_tables(spark, can, fcds)

    def write(name: str) -> tuple[str, int]:
        target = targets[name]
        target.replace(tables[name])
        return name, target.read(spark).count()

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = list(pool.map(write, RESULT_TABLES))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
    )
    return spark.createDataFrame(counts, schema)


def parquet_targets(base: str) -> dict[str, VersionedTable]:
    return {name: VersionedTable(f"{base}/{name}") for name in RESULT_TABLES}


def results_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    targets = parquet_targets(run_dir(spark, "results"))
    return refresh_results(spark, can_samples(spark, folder), fcds_samples(spark, folder), targets)
