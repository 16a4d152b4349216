"""Declared schemas of the input tables and a reader that applies them.

Every job reads its inputs through ``read_table`` so that a drifting file
schema fails loudly at the scan instead of deep inside a plan, and so that
Parquet column pruning and filter pushdown see exactly the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "monitor_features": (
        "snapshot_id bigint, feed string, fetched_at timestamp, feature_pos int, geometry_type string, "
        "coordinates array<double>, properties map<string,string>"),
    "purple_rows": (
        "snapshot_id bigint, fetched_at timestamp, line_no int, sensor_index bigint, latitude double, "
        "longitude double, utc_ts string, epa_pm25 double, epa_nowcast double, timezone string, raw_pm25 double"),
    "reading_history": (
        "history_table string, unit_id string, utc_ts timestamp, local_ts timestamp_ntz, latitude double, "
        "longitude double, timezone string, raw_pm25 double, nowcast double, corrected_pm25 double, aqi bigint, "
        "latency_mins bigint, status int, site_name string, location_name string, deployment_type string, "
        "device_type string, instrument string, aqsid string, full_aqsid string, provider string, "
        "created_at timestamp"),
    "feed_payloads": (
        "payload_id bigint, feed string, source_key string, modification_time timestamp, fetched_at timestamp, "
        "content binary"),
    "fire_points": (
        "fire_id string, source_id string, latitude double, longitude double, incident_name string, "
        "start_time timestamp, last_updated timestamp, fire_type string, fire_cause string, fire_behavior string, "
        "cumulative_acres double, cumulative_ha double, complex_name string, inciweb_url string, "
        "calfire_url string, canadian_incident_url string, has_perimeter boolean, "
        "perimeter_last_updated timestamp"),
    "fire_perimeters": (
        "fire_id string, irwin_id string, incident_name string, incident_type string, cumulative_acres double, "
        "cumulative_ha double, last_modified timestamp, geom string"),
    "perimeter_snapshots": (
        "snapshot_id bigint, source_key string, fetched_at timestamp, piece_no int, fire_id string, "
        "incident_name string, cumulative_acres double, geom string"),
    "detect_grid": "lsd string, last_72hr int, geom string",
    "forecasts": (
        "objectid bigint, collection_id string, display_name string, author_name string, forecast_date string, "
        "north double, south double, east double, west double, creation_time timestamp, "
        "publication_time timestamp"),
    "sensor_outliers": "unit_id string, unit_status int",
    "name_overrides": "unit_id string, location_name string",
    "exclusion_entries": "list_name string, unit_id string, unit_type string, note string, local_ts string",
    "payload_versions": "payload_id bigint, version_id string",
    "archived_payloads": (
        "object_id bigint, archive_key string, source_key string, version_id string, archived_at timestamp, "
        "content binary"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
