"""Queries without a fixed answer are checked against their stated bounds or
a brute-force computation."""

import math

from pyspark.sql import functions as F

from roadlens.plans import road, safety, trips
from roadlens.sources.history import can_samples, fcds_samples


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    k = math.ceil(q * n)
    tol = math.ceil(0.01 * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return lo - tol <= k <= hi + tol


def test_distinct_trips_per_link_within_bound(spark, data_root):
    fcds = fcds_samples(spark, f"{data_root}/odd")
    exact = {
        r.linkid: r.n
        for r in fcds.where(F.col("linkid") != "").groupBy("linkid").agg(F.count_distinct("trip_id").alias("n")).collect()
    }
    got = {r.linkid: r.trips_est for r in trips.distinct_trips_per_link_approx(fcds).collect()}
    assert set(got) == set(exact)
    for link, n in exact.items():
        assert abs(got[link] - n) <= max(2, 0.05 * n)


def test_approximate_percentiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.001"
    can, fcds = can_samples(spark, folder), fcds_samples(spark, folder)
    scored = safety.scored_samples(can, fcds).collect()
    by_class = {}
    for r in scored:
        by_class.setdefault(r.road_class, []).append(r.abs_acceleration)
    approx = {r.road_class: r for r in safety.thresholds_approx(can, fcds).collect()}
    exact = {r.road_class: r for r in safety.thresholds(can, fcds).collect()}
    assert set(approx) == set(by_class) == set(exact)
    for c, vals in by_class.items():
        assert approx[c].samples == len(vals) == exact[c].samples
        assert _rank_ok(vals, approx[c].threshold, 0.95)
        assert exact[c].threshold == sorted(vals)[math.ceil(0.95 * len(vals)) - 1]
    aligned = road.align_road(can, fcds).where("road_timestamp IS NOT NULL AND dashboard_speed <> 65535").collect()
    speeds = {}
    for r in aligned:
        speeds.setdefault(r.functionalRoadClass, []).append(r.dashboard_speed / 100)
    for r in road.speed_percentiles_by_class_approx(can, fcds).collect():
        vals = speeds[r.road_class]
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.85, r.p85), (0.95, r.p95)):
            assert _rank_ok(vals, v, q)


def test_road_network_components_match_union_find(spark, data_root):
    fcds = fcds_samples(spark, f"{data_root}/odd")
    edges = [(r.from_link, r.to_link) for r in trips.link_transitions(fcds).collect()]
    nodes = {r.linkid for r in fcds.where(F.col("linkid") != "").select("linkid").distinct().collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (smallest, len(members))
    got = {r.linkid: (r.component, r.component_size) for r in trips.road_network_components(fcds).collect()}
    assert got == want
