"""One run that refreshes every map table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sinks.tables import current_version, read_current, replace_table
from ..sources.tables import read_table
from . import detections, history, incidents, monitors, outlooks, perimeters, plumes

log = logging.getLogger(__name__)


def _current_feed(job, feed: str | None = None):
    """The newest snapshot of a monitor feed, as ``job`` normalises it."""
    def rows(spark: SparkSession, tables_dir: str) -> DataFrame:
        raw = read_table(spark, tables_dir, "monitor_features" if feed else "purple_rows")
        readings = job(spark, tables_dir)
        if feed:
            raw = raw.where(F.col("feed") == feed)
        if "feed" in readings.columns:
            readings = readings.where(F.col("feed") == feed).drop("feed")
        return monitors.latest_snapshot(readings, raw)
    return rows


def _exclusions(name: str):
    return lambda spark, tables_dir: read_table(spark, tables_dir, "exclusion_entries").where(F.col("list_name") == name)


TABLES = {
    "airnow_monitors": _current_feed(monitors.airnow_monitors, "airnow"),
    "clarity_sensors": _current_feed(monitors.clarity_sensors, "clarity"),
    "airsis_monitors": _current_feed(monitors.mobile_monitors, "airsis"),
    "wrcc_monitors": _current_feed(monitors.mobile_monitors, "wrcc"),
    "purple_air": _current_feed(monitors.purple_air_readings),
    "fire_points": incidents.fire_points,
    "fire_perimeters": perimeters.fire_perimeters,
    "detect_grid": incidents.detect_grid_copy,
    "fire_detects": lambda spark, tables_dir: detections.current_detections(detections.fire_payloads(spark, tables_dir)),
    "smoke_plumes": plumes.smoke_plumes,
    "outlooks": outlooks.outlooks,
    "purple_air_exclusion": _exclusions("purple_air"),
    "record_exclusion": _exclusions("records"),
    "reading_history": history.history_sync_all,
}


def refresh_tables(spark: SparkSession, tables_dir: str, out_dir: str, tables=None) -> dict[str, str]:
    """Replace each table below ``out_dir`` by its job's new result; returns the errors of jobs that failed.

    A failed job leaves its own table as it was and does not stop the others.
    """
    failed = {}
    for name, job in (tables or TABLES).items():
        try:
            replace_table(job(spark, tables_dir), f"{out_dir.rstrip('/')}/{name}")
        except Exception as error:  # whatever went wrong concerns this table alone
            log.exception("%s was not refreshed", name)
            failed[name] = str(error)
    return failed


def table_counts(spark: SparkSession, out_dir: str, names) -> DataFrame:
    """``table_name`` and ``row_count`` of the current tables; 0 for one that was never written."""
    counts = None
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        rows = read_current(spark, path).select() if current_version(spark, path) else spark.range(0).select()
        one = rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.union(one)
    return counts


def map_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every feed job once and report how many rows each map table then holds."""
    out_dir = out_dir or new_work_dir(spark, "map-tables")
    refresh_tables(spark, tables_dir, out_dir)
    return table_counts(spark, out_dir, TABLES)
