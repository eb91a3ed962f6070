"""Stored sketches of acceleration: safe-driving thresholds of any range of days.

Exact thresholds read all samples of the range. Here each day's samples are
summed up once, in one mergeable KLL sketch for each road class, of some 20 kB
however many samples there are. The thresholds of a week, a season or a rolling
window then come from merging these few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timecols import utc_day
from roadlens.plans.safety import scored_samples
from roadlens.schemas import TS
from roadlens.session import run_dir
from roadlens.sinks.tables import VersionedTable
from roadlens.sources.history import can_samples, fcds_samples

#: Size of a sketch. Ranks are off by less than 1 % of the samples at this size.
SKETCH_K = 800


def daily_sketches(scored: DataFrame) -> DataFrame:
    """``day, road_class, samples, sketch`` of scored samples (see
    :func:`roadlens.plans.safety.scored_samples`). Sketches are built where the
    samples lie, so only these are shuffled, and a busy class is no hot key."""
    known = scored.where(F.col("abs_acceleration").isNotNull())
    return known.groupBy(utc_day(F.col(TS)).alias("day"), "road_class").agg(
        F.count(F.lit(1)).alias("samples"), F.kll_sketch_agg_double("abs_acceleration", SKETCH_K).alias("sketch")
    )


def store_days(sketches: DataFrame, table: VersionedTable) -> None:
    """Put sketches into ``table``. A day that it already holds is replaced as a
    whole, so a day can be summed up again after late records."""
    spark = sketches.sparkSession
    if table.exists(spark):
        sketches = sketches.checkpoint(eager=True)  # read twice
        sketches = table.read(spark).join(sketches.select("day").distinct(), "day", "left_anti").unionByName(sketches)
    table.replace(sketches)


def _merged(sketches: DataFrame, keys: list[str], p: float) -> DataFrame:
    merged = sketches.groupBy(*keys).agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")
    )
    return merged.select(*keys, "samples", F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("threshold"))


def thresholds_between(sketches: DataFrame, first: dt.date, last: dt.date, p: float = 0.95) -> DataFrame:
    """``road_class, samples, threshold`` over the days from ``first`` to ``last``."""
    return _merged(sketches.where(F.col("day").between(F.lit(first), F.lit(last))), ["road_class"], p)


def rolling_thresholds(sketches: DataFrame, days: int = 7, p: float = 0.95) -> DataFrame:
    """``day, road_class, samples, threshold``: for every stored day the thresholds
    of the ``days`` days that end with it. A class has a row if one of these days
    has samples of it."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    windows = sketches.select(later, "road_class", "samples", "sketch")
    return _merged(windows.join(sketches.select("day").distinct(), "day", "left_semi"), ["day", "road_class"], p)


def rolling_thresholds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly thresholds up to each day of the history, out of stored sketches."""
    table = VersionedTable(run_dir(spark, "acceleration_sketches"))
    store_days(daily_sketches(scored_samples(can_samples(spark, folder), fcds_samples(spark, folder))), table)
    return rolling_thresholds(table.read(spark))
