"""Jobs that share one ordered pass over the samples give the rows of separate ones."""

import datetime as dt

from pyspark.sql import functions as F

from roadlens.operators.asof import aligned_timeline
from roadlens.plans import kinematics, refresh
from roadlens.schemas import CAN_SCHEMA
from roadlens.sources.history import can_samples, fcds_samples
from tests.compare import same_multiset

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_narrow_alignment_keeps_the_same_samples(spark, data_root):
    folder = f"{data_root}/odd"
    can, fcds = can_samples(spark, folder), fcds_samples(spark, folder)
    narrow = aligned_timeline(can, fcds, prev_cols=["gx"], columns=["dashboard_speed", "speedLimit"]).df.drop("_bucket")
    assert narrow.columns == ["timestamp", "trip_id", "dashboard_speed", "road_timestamp", "speedLimit", "prev"]
    whole = aligned_timeline(can, fcds, prev_cols=["gx"]).df.select(narrow.columns)
    ok, msg = same_multiset([tuple(r) for r in narrow.collect()], [tuple(r) for r in whole.collect()])
    assert ok and whole.count(), msg


def test_result_tables_read_one_stored_alignment(spark, data_root):
    folder = f"{data_root}/odd"
    can = can_samples(spark, folder)
    tables, aligned, _ = refresh.trip_tables(can, fcds_samples(spark, folder))
    (source,) = {f.rsplit("/", 1)[0] for f in aligned.inputFiles()}
    for name in ("acceleration", "moving_average", "average_braking_time", "overspeeding"):
        assert {f.rsplit("/", 1)[0] for f in tables[name].inputFiles()} == {source}, name
    assert tables["acceleration"].agg(F.count("*")).first() == kinematics.acceleration(can).agg(F.count("*")).first()
