"""Clusters, distance joins, fire events, daily briefings and perimeter changes against plain Python loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from ashfall.operators.clusters import box_clusters
from ashfall.operators.components import components
from ashfall.operators.spatial import points_in_boxes, points_within
from ashfall.plans import detections, exposure, monitors, plumes, refresh
from ashfall.sources.tables import read_table

from .test_exposure import in_shape, known


def linked_groups(points, reach):
    """Groups by comparing all pairs; the group is the set of its members."""
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if group[i] != group[j] and all(abs(x - y) <= r for x, y, r in zip(a, points[j], reach)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = defaultdict(set)
    for p, g in zip(points, group):
        members[g].add(p)
    return {frozenset(m) for m in members.values()}


@pytest.mark.parametrize("seed", range(4))
def test_clusters_equal_a_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    spread = [60, 90, 140, 200][seed]
    points = list({tuple(rng.randrange(-spread, spread) for _ in range(3)) for _ in range(350)})
    table = spark.createDataFrame(points, "a int, b int, c int")
    found = defaultdict(set)
    for r in box_clusters(table, {"a": 20, "b": 10, "c": 15}).collect():
        found[r.cluster].add((r.a, r.b, r.c))
    assert {frozenset(m) for m in found.values()} == linked_groups(points, (20, 10, 15))


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)], "a long, b long")
    assert dict(components(links).collect()) == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def kilometres(lat1, lon1, lat2, lon2):
    a, b, turn = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    x = [math.cos(a), 0, math.sin(a)]
    y = [math.cos(b) * math.cos(turn), math.cos(b) * math.sin(turn), math.sin(b)]
    return 6371 * 2 * math.asin(min(1, math.dist(x, y) / 2))


@pytest.mark.parametrize("join", [lambda a, b: points_within(a, b, 10.0), points_in_boxes])
def test_rows_copied_to_many_cells_are_not_broadcast(spark, join, capsys):
    points = spark.createDataFrame([(1.0, 1.0)], "latitude double, longitude double")
    boxes = points.selectExpr("0D minx", "0D miny", "90D maxx", "90D maxy")
    join(points, boxes if join is points_in_boxes else points).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_near_positions_across_the_pole_and_the_date_line(spark):
    rng = random.Random(8)
    spots = [(89.9, 0), (-89.8, 20), (0, 179.9), (45, -180), (30, 10)]
    points = [(i, lat + rng.uniform(-0.4, 0.1), (lon + rng.uniform(-180, 180) if abs(lat) > 80 else lon + rng.uniform(-0.5, 0.5)))
              for i, (lat, lon) in enumerate(spots * 30)]
    points = [(i, max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for i, lat, lon in points] + [(900, None, 1.0), (901, float("nan"), 1.0)]
    left = spark.createDataFrame(points, "id int, latitude double, longitude double")
    right = left.withColumnRenamed("id", "other")
    found = {(r.id, r.other) for r in points_within(left, right, 25.0).collect()}
    usable = points[:-2]
    assert found == {(i, j) for i, a, b in usable for j, c, d in usable if kilometres(a, b, c, d) <= 25}


def test_fire_events(spark, sf0001):
    rows = defaultdict(list)
    for r in detections.fire_detects(spark, sf0001).collect():
        if None not in (r.latitude, r.longitude, r.utc_ts):
            rows[round(r.latitude * 10000), round(r.longitude * 10000), int(r.utc_ts.timestamp())].append(r)
    expected = set()
    for group in linked_groups(list(rows), (200, 200, 86400)):
        hits = [r for p in group for r in rows[p]]
        first = min(hits, key=lambda r: (r.utc_ts, r.latitude, r.longitude))
        power = [r.frp for r in hits if r.frp is not None and not math.isnan(r.frp)]
        lat, lon = [r.latitude for r in hits], [r.longitude for r in hits]
        expected.add((first.utc_ts, first.latitude, first.longitude, max(r.utc_ts for r in hits), len(group),
                      min(lon), min(lat), max(lon), max(lat), max(power, default=None)))
    assert {tuple(r) for r in detections.fire_events(spark, sf0001).collect()} == expected


def test_incident_situation(spark, odd):
    day = dt.date(2025, 7, 20)
    fires = defaultdict(set)
    for r in read_table(spark, odd, "fire_points").collect():
        fires[r.fire_id].add((r.latitude, r.longitude))
    pieces = defaultdict(set)
    for r in read_table(spark, odd, "fire_perimeters").collect():
        pieces[r.fire_id].add(r.geom)
    seen = {(r.latitude, r.longitude, r.utc_ts) for r in detections.fire_detects(spark, odd).collect() if r.utc_ts and r.utc_ts.date() == day}
    seen = {s for s in seen if known(*s[:2])}
    smoke = {(r.geom, r.start_utc, r.end_utc, r.density) for r in plumes.plume_rows(spark, odd).collect()
             if r.start_utc and r.end_utc and r.start_utc <= r.end_utc and r.start_utc.date() <= day <= r.end_utc.date()}
    readings = {(r.feed, r.unit_id, r.latitude, r.longitude, r.aqi) for r in monitors.reported_readings(spark, odd).collect()
                if r.unit_id is not None and r.utc_ts.date() == day and known(r.latitude, r.longitude)}
    got = {r.fire_id: r for r in exposure.incident_situation(spark, odd).collect()}
    assert set(got) == set(fires)
    for fire, places in fires.items():
        places = [p for p in places if known(*p)]
        inside = sum(any(in_shape(g, lon, lat) for g in pieces[fire]) for lat, lon, _ in seen)
        overhead = sum(any(in_shape(g, lon, lat) for lat, lon in places) for g, *_ in smoke)
        near = [(feed, unit, aqi) for feed, unit, lat, lon, aqi in readings if any(kilometres(lat, lon, *p) <= 50 for p in places)]
        worst = max((aqi for *_, aqi in near if aqi is not None), default=None)
        assert tuple(got[fire])[1:] == (inside, overhead, len({n[:2] for n in near}), worst), fire


def box(x0, y0, x1, y1, turn=0):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1]]
    ring = ring[turn:] + ring[:turn]
    return ring + ring[:1]


def shape(*rings):
    return str({"type": "Polygon", "coordinates": [list(r) for r in rings]}).replace("'", '"')


def test_map_refresh_writes_every_table(spark, sf0001):
    rows = dict(refresh.map_refresh(spark, sf0001).collect())
    assert set(rows) == set(refresh.TABLES) and len(rows) == 14
    assert rows["fire_perimeters"] > 0 and rows["reading_history"] > 0
