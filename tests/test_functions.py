"""Column expressions: AQI, freshness, ordinal times, title case, density classes, keys, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ashfall.functions import (
    aqi_category,
    aqi_from_pm25,
    dated_key,
    detection_time,
    freshness_status,
    in_hour_window,
    latency_minutes,
    plume_time,
    round_half_away,
    round_half_even,
    title_case,
    wall_clock,
)
from ashfall.plans.plumes import density_class


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


AQI_CASES = [
    (None, None), (-3.0, 0), (0.0, 0), (0.45, 2), (9.0, 50), (9.05, 51), (12.0, 56), (35.4, 100), (35.45, 101),
    (55.5, 151), (225.5, 301), (325.4, 500), (500.0, 848), (1000.0, 1844),
]


def test_aqi_bands_rounding_and_extrapolation(spark):
    got = one_column(spark, [c for c, _ in AQI_CASES], "double", aqi_from_pm25)
    assert got == [e for _, e in AQI_CASES]


def test_aqi_categories(spark):
    got = one_column(spark, [None, -4, 0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 900], "bigint",
                     aqi_category)
    assert got == [None, "good", "good", "good", "moderate", "moderate", "usg", "usg", "unhealthy", "unhealthy",
                   "very_unhealthy", "very_unhealthy", "hazardous", "hazardous"]


@pytest.mark.parametrize("age_seconds, latency, status", [
    (-119, -1, 0), (160 * 60 + 59, 160, 0), (161 * 60, 161, 1), (250 * 60, 250, 1), (251 * 60, 251, 2),
])
def test_latency_truncates_and_status_thresholds(spark, age_seconds, latency, status):
    reading = dt.datetime(2025, 7, 5, 7, 0, 0)
    as_of = reading + dt.timedelta(seconds=age_seconds)
    df = spark.createDataFrame([(reading, as_of)], "ts timestamp, as_of timestamp")
    row = df.select(latency_minutes("ts", "as_of").alias("m")).select("m", freshness_status("m").alias("s")).first()
    assert (row.m, row.s) == (latency, status)


def test_detection_time_from_number_text_and_float(spark):
    df = spark.createDataFrame([("2026193", "1200"), ("2026193", "1230"), ("2026193", "1230.0"), ("2026193", "5"),
                                ("2026193", "2400"), (None, "1200"), ("2026193", None)], "yd string, t string")
    got = [r[0] for r in df.select(detection_time("yd", "t")).collect()]
    assert got == [dt.datetime(2026, 7, 12, 12, 0), dt.datetime(2026, 7, 12, 12, 30), dt.datetime(2026, 7, 12, 12, 30),
                   dt.datetime(2026, 7, 12, 0, 5), dt.datetime(2026, 7, 13, 0, 0), None, None]


def test_plume_time_rolls_2400_and_rejects_malformed(spark):
    got = one_column(spark, ["2026193 2400", "2025182 0950", "2025182", "bad", None], "string", plume_time)
    assert got == [dt.datetime(2026, 7, 13, 0, 0), dt.datetime(2025, 7, 1, 9, 50), None, None, None]


def test_title_case_restarts_after_every_non_letter(spark):
    got = one_column(spark, ["o'brien mc-coy 3rd FIRE/rx", "  two  spaces ", "", None, "élan VITAL"], "string",
                     title_case)
    assert got == ["O'Brien Mc-Coy 3Rd Fire/Rx", "  Two  Spaces ", "", None, "Élan Vital"]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="abcXYZ '-/3é", max_size=12))
def test_title_case_matches_python_title(spark, text):
    assert one_column(spark, [text], "string", title_case) == [text.title()]


def test_density_classes(spark):
    got = one_column(spark, [" light ", "5", "5.0", "MED", "Medium", "10", "16", "27", "dense", "Heavy",
                             "very light", None], "string", density_class)
    assert got == ["Light", "Light", "Light", "Medium", "Medium", "Medium", "Medium", "Dense", "Dense", "Heavy",
                   "very light", "None"]


def test_hour_window_plain_and_wrapping(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 19, 8),), (dt.datetime(2026, 8, 19, 18),),
                                (dt.datetime(2026, 8, 19, 23),), (dt.datetime(2026, 8, 19, 12),)], "ts timestamp")
    plain = [r[0] for r in df.select(in_hour_window("ts", 2, 16)).collect()]
    wrap = [r[0] for r in df.select(in_hour_window("ts", 22, 4)).collect()]
    assert plain == [True, False, False, True]
    assert wrap == [False, False, True, False]


def test_dated_archive_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 19, 21, 30, 0),)], "ts timestamp")
    row = df.select(dated_key("hms/archive", "smoke", "geojson", F.col("ts")).alias("a"),
                    dated_key("status/archive", "hms_status", "json", F.col("ts")).alias("s")).first()
    assert row.a == "hms/archive/2026/08/19/smoke_20260819_213000Z.geojson"
    assert row.s == "status/archive/2026/08/19/hms_status_20260819_213000Z.json"


def test_two_rounding_modes(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (-2.5,), (0.125,)], "x double")
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    away = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert even == [1.01, 2.5, -2.5, 0.12]
    assert away == [1.0, 3.0, -3.0, 0.0]
    five = [r[0] for r in df.select(round_half_away(F.col("x") / 100000, 5)).collect()]
    assert five == [0.00001, 0.00003, -0.00003, 0.0]


def test_wall_clock_in_zone_and_null_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 5, 7, 0), "America/Denver"), (dt.datetime(2025, 7, 5, 7, 0), None)],
                               "ts timestamp, zone string")
    got = [r[0] for r in df.select(wall_clock("ts", "zone")).collect()]
    assert got == [dt.datetime(2025, 7, 5, 1, 0), None]


def test_odd_values_give_null_instead_of_an_error(spark):
    row = spark.sql("select double('Infinity') c, 'Mars/Olympus' zone, timestamp '2025-07-04 10:00:00' ts").select(
        aqi_from_pm25("c").alias("aqi"), wall_clock("ts", "zone").alias("local")).first()
    assert row == (None, None)
