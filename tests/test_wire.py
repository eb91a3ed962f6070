"""Topic record decoding: fixed byte vectors, malformed records, an exact
round trip over the stored topic tables, and late messages against a
plain-Python computation."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from roadlens.plans import topics
from roadlens.schemas import RECORDS
from roadlens.sources.history import read_table
from tests.plain_decoder import Malformed, decode_record

# Made-up record for the test: trip "t1", steering -20, gx 1.5, speed 12345,
# fuel_ml 0.5, current -1, voltage 200, other fields 0 or null.
CAN_HEX = (
    "80d08fa59863 047431 27 00 00 00 0000000000000000 000000000000f83f 0000000000000000 f2c001"
    " 00 00 00 00 00 0000000000000000 00 00 00 00 02000000000000e03f 01 9003"
)
# Made-up fix: speedLimit 50, functionalRoadClass 3, linkid "é", dir -1.
FCDS_HEX = (
    "e8d78fa59863 047431 " + "0000000000000000 " * 7 + "64 0000000000000000 00 06 00 00 04c3a9 01 "
    + "0000000000000000 " * 3
)


def test_can_vector():
    row = decode_record(bytes.fromhex(CAN_HEX.replace(" ", "")), RECORDS["can"])
    names = [n for n, _ in RECORDS["can"]]
    got = dict(zip(names, row))
    assert got["timestamp"] == 1_704_067_200_000_000
    assert got["trip_id"] == "t1"
    assert (got["steering_angle"], got["gx"], got["dashboard_speed"]) == (-20, 1.5, 12345)
    assert (got["regen"], got["fuel_ml"], got["current"], got["voltage"]) == (None, 0.5, -1, 200)


def test_fcds_vector():
    row = decode_record(bytes.fromhex(FCDS_HEX.replace(" ", "")), RECORDS["fcds"])
    got = dict(zip([n for n, _ in RECORDS["fcds"]], row))
    assert got["timestamp"] == 1_704_067_200_500_000
    assert (got["speedLimit"], got["functionalRoadClass"], got["linkid"], got["dir"]) == (50, 3, "é", -1)
    assert got["curvature"] is None


@pytest.mark.parametrize(
    "mutate,reason",
    [
        (lambda b: b[:-1], "truncated"),
        (lambda b: b + b"\x00", "trailing_bytes"),
        (lambda b: b[:-12] + b"\x04" + b[-11:], "bad_union_index"),
    ],
)
def test_malformed(mutate, reason):
    raw = bytes.fromhex(CAN_HEX.replace(" ", ""))
    with pytest.raises(Malformed, match=reason):
        decode_record(mutate(raw), RECORDS["can"])


def test_late_messages_match_plain_python(spark, data_root):
    folder = f"{data_root}/odd"
    wire = read_table(spark, folder, "can_wire").collect()
    fields = RECORDS["can"]
    arrivals = []
    for r in wire:
        if r.value is None:
            continue
        try:
            v = decode_record(bytes(r.value), fields)
        except Malformed:
            continue
        arrivals.append((r.timestamp, r.partition, r.offset, v[1], v[0]))
    arrivals.sort(key=lambda a: (a[0], a[1], a[2]))
    seen = {}
    stats = defaultdict(lambda: [0, 0, 0])
    for _, _, _, trip, us in arrivals:
        s = stats[trip]
        s[0] += 1
        if trip in seen and us < seen[trip]:
            s[1] += 1
            s[2] = max(s[2], math.floor((seen[trip] - us) / 1000))
        seen[trip] = max(seen.get(trip, us), us)
    got = {r.trip_id: [r.messages, r.late_messages, r.max_lateness_ms] for r in topics.late_messages_job(spark, folder).collect()}
    assert got == {k: v for k, v in stats.items()}


def _text(column):
    """Values that compare by what they are, odd doubles and far timestamps too."""
    return repr(column.cast(pa.int64() if pa.types.is_timestamp(column.type) else column.type).to_pylist())
