"""Stored acceleration sketches against exact ranks over the samples."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.plans import sketches as K
from roadlens.plans.safety import scored_samples
from roadlens.sources.history import can_samples, fcds_samples


def assert_near_rank(threshold, values, p=0.95, most=0.01):
    """``threshold`` is a value whose rank is at most ``most`` away from ``p``."""
    values = sorted(values)
    assert threshold in values
    slack = most * len(values) + 1
    assert bisect_left(values, threshold) - slack <= p * len(values) <= bisect_right(values, threshold) + slack


def test_rolling_thresholds_of_the_history(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = scored_samples(can_samples(spark, folder), fcds_samples(spark, folder))
    by_day = defaultdict(list)
    for r in scored.select(F.to_date("timestamp").alias("day"), "road_class", "abs_acceleration").collect():
        by_day[r.day, r.road_class].append(r.abs_acceleration)
    days, classes = {day for day, _ in by_day}, {c for _, c in by_day}
    want = {}
    for day in days:
        for c in classes:
            values = [v for back in range(7) for v in by_day.get((day - dt.timedelta(back), c), [])]
            if values:
                want[day, c] = values
    got = {(r.day, r.road_class): r for r in K.rolling_thresholds_job(spark, folder).collect()}
    assert got.keys() == want.keys() and len(days) > 1
    for key, row in got.items():
        assert row.samples == len(want[key])
        assert_near_rank(row.threshold, want[key])
