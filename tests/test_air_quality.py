"""NowCast, PM2.5 surfaces and detection grids against plain Python loops."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ashfall.functions import plume_time
from ashfall.plans import air_quality, detections, plumes
from ashfall.sources.tables import SCHEMAS, read_table

from .test_exposure import in_shape, known
from .test_fire_relations import kilometres

HOUR = dt.timedelta(hours=1)


def value_of(r):
    v = r.corrected_pm25 if r.history_table == "purple_air" else r.raw_pm25
    return None if v is None or not math.isfinite(v) else max(v, 0.0)


def test_nowcast_history(spark, odd):
    rows = read_table(spark, odd, "reading_history").collect()
    values = {(r.history_table, r.unit_id, r.utc_ts): value_of(r) for r in rows}
    got = {tuple(r)[:3]: r for r in air_quality.nowcast_history(spark, odd).collect()}
    assert set(got) == set(values)
    for (table, unit, ts), r in got.items():
        c = [values.get((table, unit, ts - i * HOUR)) for i in range(12)]
        known = [x for x in c if x is not None]
        assert r.hours == len(known)
        if sum(x is not None for x in c[:3]) < 2:
            assert r.nowcast is None and r.aqi is None
        else:
            w = max(0.5, min(known) / max(known)) if max(known) else 1
            total = sum(x * w ** i for i, x in enumerate(c) if x is not None)
            assert r.nowcast == pytest.approx(total / sum(w ** i for i, x in enumerate(c) if x is not None))


def test_pm25_surface_near_poles_and_the_date_line(spark, scratch_dir):
    names = [f.split()[0] for f in SCHEMAS["reading_history"].split(", ")]
    ts = dt.datetime(2025, 7, 1, 3)
    places = [(10.1, 179.95, 5.0), (10.0, -179.9, 7.0), (89.8, 12.0, 9.0), (-90.0, 0.0, 1.0), (40.0, -120.0, -3.0), (40.0, -120.0, 8.0),
              (None, 1.0, 1.0), (1.0, float("nan"), 1.0), (1.0, 1.0, float("inf")), (1.0, 1.0, None)]
    rows = [{"history_table": "permanent_monitors", "unit_id": str(i), "utc_ts": ts, "latitude": a, "longitude": b, "raw_pm25": v}
            for i, (a, b, v) in enumerate(places)]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["reading_history"]).write.parquet(
        f"{scratch_dir}/reading_history.parquet")
    near = defaultdict(list)
    for y in [*range(-360, -357), *range(37, 45), *range(158, 163), *range(356, 361)]:
        for x in range(-720, 720):
            for lat, lon, v in places[:6]:
                km = kilometres(lat, lon, y / 4, x / 4)
                if km <= 50:
                    near[y / 4, x / 4].append((max(v, 0.0), max(km, 1.0) ** -2))
    got = {(r.latitude, r.longitude): (r.readings, r.pm25) for r in air_quality.pm25_surface(spark, scratch_dir).collect()}
    assert set(got) == set(near)
    for point, hits in near.items():
        assert got[point] == (len(hits), pytest.approx(sum(v * w for v, w in hits) / sum(w for _, w in hits), rel=1e-6))


def test_detect_grid_build(spark, odd):
    seen = {(round(r.latitude * 10000), round(r.longitude * 10000), r.utc_ts) for r in detections.detection_rows(spark, odd).collect()
            if None not in (r.latitude, r.longitude, r.utc_ts)}
    expected = Counter((ts.date() + dt.timedelta(days=d), x // 500, y // 500) for y, x, ts in seen for d in range(3))
    rows = detections.detect_grid_build(spark, odd).collect()
    assert {tuple(r)[:3]: r.last_72hr for r in rows} == expected and len(rows) == len(expected)
    for r in rows[:50]:
        (ring,) = json.loads(r.geom)["coordinates"]
        assert min(ring) == [round(r.cell_x * 0.05, 4), round(r.cell_y * 0.05, 4)]


def test_days_that_a_year_lacks_are_no_time(spark):
    texts = ["2025001 0000", "2025365 2400", "2025000 0000", "2025366 0000", "2024366 0100", "2025400 0000"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(plume_time(F.col("t")).alias("ts")).collect()
    assert [r.ts for r in rows] == [dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1), None, None, dt.datetime(2024, 12, 31, 1), None]


def test_smoke_contribution(spark, odd):
    smoke = {(r.geom, r.start_utc, r.end_utc, r.density) for r in plumes.plume_rows(spark, odd).collect() if r.geom and r.start_utc and r.end_utc}
    classes = {r.density: r.c for r in spark.createDataFrame([(d,) for d in {s[3] for s in smoke}], "density string")
               .select("density", plumes.density_class("density").alias("c")).collect()}
    days, places = defaultdict(list), defaultdict(set)
    for r in read_table(spark, odd, "reading_history").collect():
        v = r.corrected_pm25 if r.history_table == "purple_air" else r.raw_pm25
        if v is not None and math.isfinite(v):
            days[r.history_table, r.unit_id, r.utc_ts.date()].append(v)
            if known(r.latitude, r.longitude):
                places[r.utc_ts.date(), r.longitude, r.latitude].add((r.history_table, r.unit_id, r.utc_ts.date()))
    over = defaultdict(set)
    for geom, start, end, density in smoke:
        for (day, x, y), units in places.items():
            midnight = dt.datetime(day.year, day.month, day.day)
            if start < midnight + 24 * HOUR and end > midnight and in_shape(geom, x, y):
                for unit in units:
                    over[unit].add(classes[density])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in air_quality.smoke_contribution(spark, odd).collect()}
    assert set(got) == set(over) and got
    clear = defaultdict(list)
    for (table, unit, day), values in days.items():
        if (table, unit, day) not in over:
            clear[table, unit].append(statistics.fmean(values))
    for key, (density, readings, mean, background, added) in got.items():
        assert density == next((d for d in ("Dense", "Medium", "Light") if d in over[key]), None)
        assert readings == len(days[key]) and mean == pytest.approx(statistics.fmean(days[key]))
        if clear[key[:2]]:
            assert background == pytest.approx(statistics.median(clear[key[:2]])) and added == pytest.approx(mean - background, abs=2e-6)
        else:
            assert background is None and added is None
