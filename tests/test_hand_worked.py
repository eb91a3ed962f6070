"""One small trip worked by hand, plus edge cases of alignment and ordering."""

from datetime import datetime, timedelta

import pytest

from roadlens.plans import kinematics, road, safety
from roadlens.schemas import CAN_COLUMNS, CAN_SCHEMA, FCDS_COLUMNS, FCDS_SCHEMA

# Naive instants are read in the session time zone, which the tests pin to UTC.
T0 = datetime(2024, 1, 1)


def at(seconds: float) -> datetime:
    return T0 + timedelta(milliseconds=round(seconds * 1000))


def can_frame(spark, samples):
    """samples: list of dicts with t and any can fields; others are 0 / null."""
    rows = []
    for s in samples:
        r = {c: 0 for c in CAN_COLUMNS}
        r.update({"accelerator": 0.0, "yaw": 0.0, "gx": 0.0, "gy": 0.0, "regen": None, "fuel_ml": None})
        r.update({k: v for k, v in s.items() if k != "t"})
        r["timestamp"] = at(s["t"])
        r.setdefault("trip_id", "t1")
        r["trip_id"] = s.get("trip_id", "t1")
        rows.append(tuple(float(r[c]) if CAN_SCHEMA[c].dataType.typeName() == "double" and r[c] is not None
                          else r[c] for c in CAN_COLUMNS))
    return spark.createDataFrame(rows, CAN_SCHEMA)


def fcds_frame(spark, fixes):
    rows = []
    for s in fixes:
        r = {c: 0.0 for c in FCDS_COLUMNS}
        r.update({"speedLimit": 0, "functionalRoadClass": 0, "formOfWay": 0, "builtupArea": 0, "linkid": "l", "dir": 0})
        r.update({k: v for k, v in s.items() if k != "t"})
        r["timestamp"] = at(s["t"])
        r["trip_id"] = s.get("trip_id", "t1")
        rows.append(tuple(r[c] for c in FCDS_COLUMNS))
    return spark.createDataFrame(rows, FCDS_SCHEMA)


CAN_T = [0, 1, 2, 4, 5, 6, 7]
SPEED = [3600, 5400, 7200, 5400, 3600, 3600, 0]
GX = [0, 1, 1.5, -0.5, -1.5, 0, -2]
GY = [0, 0.5, -0.5, 0.5, 0.5, 0, 0]
STEER = [0, 10, -20, -20, 0, 0, 5]
ECO = [1, 1, 3, 2, 0, 0, 0]
BRAKE = [0, 0, 0, 1, 1, 0, 1]


@pytest.fixture(scope="module")
def trip(spark):
    can = can_frame(spark, [
        {"t": t, "dashboard_speed": s, "gx": gx, "gy": gy, "steering_angle": st, "ecozone": e, "brake": b}
        for t, s, gx, gy, st, e, b in zip(CAN_T, SPEED, GX, GY, STEER, ECO, BRAKE)
    ])
    fcds = fcds_frame(spark, [
        {"t": 0.5, "speedLimit": 50, "functionalRoadClass": 3, "curvature": None},
        {"t": 4, "speedLimit": 70, "functionalRoadClass": 2, "curvature": -0.0078125},
        {"t": 6.5, "speedLimit": 0, "functionalRoadClass": 2, "curvature": 0.0},
    ])
    return can, fcds


def by_time(df, col):
    return {round((r.timestamp - T0).total_seconds(), 3): r[col] for r in df.collect()}


def test_per_sample_changes(trip):
    can, _ = trip
    k = kinematics.kinematics(can)
    assert by_time(k, "lateral_jerk") == {1: 0.5, 2: -1.0, 4: 0.5, 5: 0.0, 6: -0.5, 7: 0.0}
    assert by_time(k, "longitudinal_jerk") == {1: 1.0, 2: 0.5, 4: -1.0, 5: -1.0, 6: 1.5, 7: -2.0}
    assert by_time(k, "acceleration") == {1: 5.0, 2: 5.0, 4: -2.5, 5: -5.0, 6: 0.0, 7: -10.0}
    assert by_time(k, "eco_variation") == {1: 0, 2: 2, 4: -1, 5: -2, 6: 0, 7: 0}
    assert by_time(k, "steering_variation") == {1: 10, 2: -30, 4: 0, 5: 20, 6: 0, 7: 5}


def test_road_measures(trip):
    can, fcds = trip
    assert by_time(road.delta_speed_limit(can, fcds), "delta") == {1: 4.0, 2: 22.0, 4: -16.0, 5: -34.0, 6: -34.0}
    curv = by_time(road.road_curvature(fcds), "radius")
    assert curv == {4: 128.0, 6.5: None}
    stats = {r.road_class: r for r in road.stats_road_type(can, fcds).collect()}
    assert (stats[3].samples, stats[3].min_speed, stats[3].max_speed, stats[3].avg_speed) == (2, 54.0, 72.0, 63.0)
    assert (stats[2].samples, stats[2].min_speed, stats[2].max_speed, stats[2].avg_speed) == (4, 0.0, 54.0, 31.5)
    over = road.overspeeding(can, fcds).collect()
    assert len(over) == 1
    assert (over[0].start_time, over[0].end_time, over[0].samples, over[0].max_excess) == (at(1), at(2), 2, 22.0)


def test_windows_and_braking(trip):
    can, _ = trip
    ma = {r.window_start: (r.samples, r.avg_speed) for r in kinematics.moving_average(can).collect()}
    assert ma[at(-5)] == (4, 54.0)
    assert ma[at(0)][0] == 7 and ma[at(0)][1] == pytest.approx(288 / 7)
    assert ma[at(5)] == (3, 24.0)
    b = kinematics.average_braking_time(can).collect()
    assert [(r.trip_id, r.episodes, r.avg_seconds) for r in b] == [("t1", 1, 2.0)]


def test_safety(trip):
    can, fcds = trip
    limits = {r.road_class: r.threshold for r in safety.thresholds(can, fcds).collect()}
    assert limits == {3: 5.0, 2: 10.0}
    diffs = by_time(safety.differences(can, fcds), "difference")
    assert diffs == {1: 0.0, 2: 0.0, 4: -7.5, 5: -5.0, 6: -10.0, 7: 0.0}
    safe = safety.is_safe(can, fcds).collect()
    assert [(r.samples, r.exceeding, r.is_safe) for r in safe] == [(6, 0, True)]


def test_tolerance_boundary_and_whole_fix(spark):
    can = can_frame(spark, [{"t": 10}, {"t": 20.001}, {"t": 30}])
    fcds = fcds_frame(spark, [
        {"t": 5, "curvature": 0.5, "functionalRoadClass": 1},
        {"t": 15, "curvature": 0.25, "functionalRoadClass": 2},
        {"t": 29, "curvature": None, "functionalRoadClass": 3},
    ])
    a = {round((r.timestamp - T0).total_seconds(), 3): r for r in road.align_road(can, fcds).collect()}
    assert a[10].road_timestamp == at(5) and a[10].functionalRoadClass == 1
    assert a[20.001].road_timestamp is None and a[20.001].curvature is None
    assert a[30].road_timestamp == at(29) and a[30].curvature is None and a[30].functionalRoadClass == 3


def test_empty_input_keeps_schema(spark):
    can = spark.createDataFrame([], CAN_SCHEMA)
    fcds = spark.createDataFrame([], FCDS_SCHEMA)
    out = road.align_road(can, fcds)
    assert out.count() == 0
    assert out.columns[:23] == CAN_COLUMNS and out.columns[23] == "road_timestamp"
    assert kinematics.kinematics(can).count() == 0
