"""Every job that has an independent DuckDB statement of its result agrees with it at sf0.01 and on odd rows."""

from __future__ import annotations

import duckdb
import pytest

from ashfall.plans import agreement, history, incidents, monitors, outlooks, payloads, perimeters, plumes
from ashfall.plans.duckdb_sql import BY_QUERY
from ashfall.sources.tables import SCHEMAS, table_path

from .conftest import assert_same_rows

JOBS = {
    "airnow_monitors": monitors.airnow_monitors,
    "clarity_sensors": monitors.clarity_sensors,
    "mobile_monitors": monitors.mobile_monitors,
    "purple_air_readings": monitors.purple_air_readings,
    "feed_load_counts": monitors.feed_load_counts,
    "repeated_readings": monitors.repeated_readings,
    "latest_monitor_readings": monitors.latest_monitor_readings,
    "stale_monitors": monitors.stale_monitors,
    "monitor_freshness_by_snapshot": monitors.monitor_freshness_by_snapshot,
    "unit_daily_completeness": monitors.unit_daily_completeness,
    "hourly_feed_coverage": monitors.hourly_feed_coverage,
    "airnow_routing": monitors.airnow_routing,
    "monitor_catalog": monitors.monitor_catalog,
    "detect_grid_copy": incidents.detect_grid_copy,
    "exclusion_lists": incidents.exclusion_lists,
    "unit_overrides": incidents.unit_overrides,
    "forecast_latest_revision": outlooks.forecast_latest_revision,
    "active_forecasts": outlooks.active_forecasts,
    "outlook_areas": outlooks.outlook_areas,
    "payload_fingerprints": payloads.payload_fingerprints,
    "payload_archive": plumes.payload_archive,
    "overnight_lull_flags": plumes.overnight_lull_flags,
    "daily_unit_pm25": history.daily_unit_pm25,
    "aqi_category_days": history.aqi_category_days,
    "fire_growth": perimeters.fire_growth,
    "sensor_monitor_agreement": agreement.sensor_monitor_agreement,
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def test_every_statement_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, name, folder):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    actual = JOBS[name](spark, tables_dir).toPandas()
    expected = duck(tables_dir).execute(BY_QUERY[name]).df()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
