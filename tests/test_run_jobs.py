"""The writing jobs: each run writes readable, complete results into a fresh folder."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ashfall.plans import history, monitors, outlooks, plumes
from ashfall.sources.tables import read_table


def test_history_sync_reports_counts(spark, sf0001, scratch_dir):
    records = history.run_history_sync(spark, sf0001, f"{scratch_dir}/store")
    assert set(records) == set(history.TABLES_BY_NAME)
    assert all(r.get("through_snapshot") for r in records.values())


def test_payloads_of_one_second_are_all_archived(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a", b"{}"), (2, "b", b"[]")], "payload_id long, source_key string, content binary")
    rows = rows.withColumn("fetched_at", F.lit("2025-07-04 10:00:00").cast("timestamp"))
    for one in (1, 2):
        plumes.archive_payloads(rows.where(F.col("payload_id") == one), f"{scratch_dir}/archive")
    assert spark.read.parquet(f"{scratch_dir}/archive").count() == 2


def test_current_table_is_empty_when_the_newest_snapshot_has_no_usable_row(spark):
    readings = spark.createDataFrame([(1, "x")], "snapshot_id long, unit_id string")
    raw = spark.createDataFrame([(1,), (2,)], "snapshot_id long")
    assert monitors.latest_snapshot(readings, raw).count() == 0


def test_newest_snapshot_is_chosen_in_the_scan(spark, sf0001):
    raw = read_table(spark, sf0001, "purple_rows")
    newest = monitors.latest_snapshot(monitors.purple_air_readings(spark, sf0001), raw)
    assert "EqualTo(snapshot_id," in newest._jdf.queryExecution().executedPlan().toString()
