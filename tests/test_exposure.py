"""Positions against outlooks, plumes and perimeters, and archived copies, compared with plain Python loops."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ashfall.functions import geometry as G
from ashfall.operators.spatial import points_in_boxes, points_in_shapes
from ashfall.plans import detections, exposure, history, monitors, outlooks, payloads, plumes
from ashfall.sources.tables import read_table


def in_ring(ring, x, y):
    odd = False
    for (x1, y1, *_), (x2, y2, *_) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def in_shape(geom, x, y):
    shape = json.loads(geom)
    parts = {"Polygon": [shape["coordinates"]], "MultiPolygon": shape["coordinates"]}.get(shape["type"], [])
    return any(in_ring(p[0], x, y) and not any(in_ring(hole, x, y) for hole in p[1:]) for p in parts)


def known(*values):
    return all(v is not None and not math.isnan(v) for v in values)


@pytest.fixture(scope="module")
def readings(spark, sf0001):
    columns = ["feed", "unit_id", "utc_ts", "latitude", "longitude", "aqi"]
    rows = set()
    for feed, job in (("airnow", monitors.airnow_monitors), ("clarity", monitors.clarity_sensors),
                      (None, monitors.mobile_monitors)):
        df = job(spark, sf0001)
        df = df if feed is None else df.withColumn("feed", F.lit(feed))
        rows |= {tuple(r) for r in df.select(*columns).collect()}
    return [r for r in rows if r[1] is not None and known(r[3], r[4])]


def worst(found):
    out = {}
    for key, hits in found.items():
        values = [aqi for _, aqi in hits if aqi is not None]
        out[key] = (len({ts for ts, _ in hits}), max(values) if values else None)
    return out


def test_outlook_monitor_exposure(spark, sf0001, readings):
    chosen = outlooks.active_forecasts(spark, sf0001).select("objectid", F.col("forecast_date").alias("day"))
    boxes = read_table(spark, sf0001, "forecasts").join(chosen, "objectid").collect()
    found = defaultdict(list)
    for b in boxes:
        if known(b.west, b.east, b.south, b.north):
            (west, east), (south, north) = sorted((b.west, b.east)), sorted((b.south, b.north))
            for feed, unit, ts, lat, lon, aqi in readings:
                if ts.date() == b.day and west <= lon <= east and south <= lat <= north:
                    found[b.collection_id, feed, unit, b.day].append((ts, aqi))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in exposure.outlook_monitor_exposure(spark, sf0001).collect()}
    assert got == worst(found)


def test_plume_monitor_exposure(spark, sf0001, readings):
    by_day = defaultdict(list)
    for r in readings:
        by_day[r[2].date()].append(r)
    found = defaultdict(list)
    for p in plumes.plume_rows(spark, sf0001).where("start_utc <= end_utc and geom is not null").collect():
        for day in {p.start_utc.date(), p.end_utc.date()} | {d for d in by_day if p.start_utc.date() < d < p.end_utc.date()}:
            for feed, unit, ts, lat, lon, aqi in by_day[day]:
                if p.start_utc <= ts <= p.end_utc and in_shape(p.geom, lon, lat):
                    found[p.payload_id, p.feature_pos, feed, unit, p.density].append((ts, aqi))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in exposure.plume_monitor_exposure(spark, sf0001).collect()}
    assert got == worst(found)


def test_detection_to_perimeter(spark, sf0001):
    pieces = [r for r in read_table(spark, sf0001, "fire_perimeters").collect() if r.fire_id is not None]
    acres, names = {}, {}
    for r in pieces:
        size = r.cumulative_acres if known(r.cumulative_acres) else -math.inf
        acres[r.fire_id] = max(acres.get(r.fire_id, -math.inf), size)
        names[r.fire_id] = max(filter(None, (names.get(r.fire_id), r.incident_name)), default=None)
    expected = {}
    for d in detections.fire_detects(spark, sf0001).collect():
        inside = {p.fire_id for p in pieces if known(d.latitude, d.longitude) and in_shape(p.geom, d.longitude, d.latitude)}
        best = min(inside, key=lambda f: (-acres[f], f), default=None)
        expected[d.payload_id, d.latitude, d.longitude] = (len(inside), best, names.get(best))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in exposure.detection_to_perimeter(spark, sf0001).collect()}
    assert got == expected


def test_archive_reconciliation(spark, sf0001):
    versions = {r.payload_id: r.version_id for r in read_table(spark, sf0001, "payload_versions").collect()}
    fetched = [r for r in read_table(spark, sf0001, "feed_payloads").collect() if r.feed == "smoke"]
    copies = read_table(spark, sf0001, "archived_payloads").collect()
    expected, matched = set(), set()
    for f in fetched:
        version = versions.get(f.payload_id)
        own = [c for c in copies if version is not None and c.version_id == version]
        matched |= {c.object_id for c in own}
        expected |= {(f.payload_id, c.object_id, version, c.archive_key, "intact" if c.content == f.content else "damaged")
                     for c in own} or {(f.payload_id, None, version, None, "missing")}
    expected |= {(None, c.object_id, c.version_id, c.archive_key, "orphan") for c in copies if c.object_id not in matched}
    got = [tuple(r) for r in payloads.archive_reconciliation(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_history_rows_get_points(spark):
    rows = spark.createDataFrame([(1.5, -120.25), (None, 3.0), (float("nan"), 3.0)], "latitude double, longitude double")
    got = [(r.geom and json.loads(r.geom), r.srid) for r in history.with_points(rows).collect()]
    assert got == [({"type": "Point", "coordinates": [-120.25, 1.5]}, 4326), (None, None), (None, None)]


def test_points_meet_boxes_and_shapes_across_cells(spark):
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.0, 3.0), (3, 1.5, 1.5), (4, None, 1.0), (5, float("nan"), 1.0), (6, 3.5, 0.5)],
                                   "p int, latitude double, longitude double")
    # a square of three degrees with a hole around (1.5, 1.5)
    square = [[[0.0, 0.0], [3.0, 0.0], [3.0, 3.0], [0.0, 3.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
    shapes = spark.createDataFrame([("a", [square]), ("none", None), ("empty", [])], f"s string, coords {G.MULTIPOLYGON_TYPE}")
    boxes = spark.createDataFrame([("b", 0.0, 0.0, 3.0, 3.0), ("n", None, 0.0, 3.0, 3.0)],
                                  "b string, minx double, miny double, maxx double, maxy double")
    for size in (0.25, 1.0, 50.0):
        assert {(r.p, r.s) for r in points_in_shapes(points, shapes, size=size).collect()} == {(1, "a")}
        assert sorted((r.p, r.b) for r in points_in_boxes(points, boxes, size=size).collect()) == [(1, "b"), (2, "b"), (3, "b")]


def test_units_whose_position_wavers_are_met_once_for_each_shape(spark):
    """Only where an outline runs through its neighbourhood does the position of every report count."""
    day, noon = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 12)
    readings = spark.createDataFrame(
        [("f", "u", noon + dt.timedelta(minutes=i // 4), 0.1 + i % 4 * 0.01, 0.1, i, day) for i in range(40)],
        "feed string, unit_id string, utc_ts timestamp, latitude double, longitude double, aqi bigint, day date")
    square = "array(array(array(array({0}, {0}), array({1}, {0}), array({1}, {1}), array({0}, {1}))))"
    shapes = spark.createDataFrame([("around", 0.0, 1.0), ("through", 0.0, 0.115), ("beside", 0.2, 1.0)], "s string, a double, b double").selectExpr(
        "s", "a minx", "a miny", "b maxx", "b maxy", "date'2025-07-01' day", "timestamp'2025-07-01 12:05' start_utc",
        "timestamp'2025-07-01 23:00' end_utc", square.format("a", "b") + " coords").withColumn("edges", G.edges("coords"))
    holds = G.edges_contain("edges", "longitude", "latitude")
    cuts = G.edges_cross_box("edges", "west", "south", "east", "north")
    assert [r.s for r in shapes.selectExpr("*", "0.1D west", "0.1D south", "0.1D east", "0.13D north").where(cuts).collect()] == ["through"]
    found = exposure._exposure(readings, shapes, ["s"], holds, cuts).collect()
    assert {tuple(r) for r in found} == {("around", "f", "u", 5, 39), ("through", "f", "u", 5, 37)}
