"""Independent DuckDB statements of what several jobs return, used to test them.

Each constant is one query over views named after the input tables
(``monitor_features``, ``purple_rows``, ...).  They restate the rules in
plain SQL rather than reuse the Spark code, so a passing comparison means
two separate formulations agree.  Instants are returned as naive UTC
timestamps (``make_timestamp(epoch_us(...))``) so the result does not
depend on the DuckDB session time zone.
"""

from __future__ import annotations

from ..functions.aqi import PM25_BANDS


def _aqi(c: str) -> str:
    """The AQI rule as a CASE expression over a DOUBLE column ``c``."""
    arms = []
    for i, (clo, chi, ilo, ihi) in enumerate(PM25_BANDS):
        linear = f"round_even(({ihi!r}::DOUBLE - {ilo!r}::DOUBLE) / ({chi!r}::DOUBLE - {clo!r}::DOUBLE) " \
                 f"* ({c} - {clo!r}::DOUBLE) + {ilo!r}::DOUBLE, 0)"
        cond = "ELSE" if i == len(PM25_BANDS) - 1 else f"WHEN {c} <= {chi!r}::DOUBLE THEN"
        arms.append(f"{cond} {linear}")
    return f"(CASE WHEN {c} IS NULL THEN NULL WHEN {c} <= 0 THEN 0 {' '.join(arms)} END)::BIGINT"


def _status(m: str) -> str:
    return f"(CASE WHEN {m} IS NULL THEN NULL WHEN {m} <= 160 THEN 0 WHEN {m} <= 250 THEN 1 ELSE 2 END)::INTEGER"


def _minutes(later_us: str, earlier_us: str) -> str:
    return f"trunc(({later_us} - {earlier_us}) / 60000000.0)::BIGINT"


def _not_nan(x: str) -> str:
    # NaN tested through its text: DuckDB may drop an isnan() branch using Parquet statistics that omit NaN
    return f"(CASE WHEN lower(({x})::VARCHAR) = 'nan' THEN NULL ELSE {x} END)"


def _clamped(key: str) -> str:
    v = _not_nan(f"try_cast(properties['{key}'] AS DOUBLE)")
    return f"(CASE WHEN {v} < 0 THEN 0.0 ELSE {v} END)"


# One row per distinct monitor feature with a parseable time, every feed, shifted one hour,
# with the per-snapshot deploymentType default applied to the mobile feeds.
_ENRICHED_MONITORS = f"""
WITH distinct_features AS (
    SELECT DISTINCT ON (snapshot_id, feature_pos) * FROM monitor_features
), presence AS (
    SELECT snapshot_id, bool_or(list_contains(map_keys(properties), 'deploymentType')) AS has_deployment
    FROM distinct_features WHERE feed IN ('airsis', 'wrcc') GROUP BY snapshot_id
), shaped AS (
    SELECT f.feed, f.snapshot_id, f.feature_pos, epoch_us(f.fetched_at) AS fetched_us,
           properties['monitorID'] AS unit_id,
           coordinates[2] AS latitude, coordinates[1] AS longitude,
           epoch_us(try_cast(properties['lastValidUTCTime'] AS TIMESTAMPTZ)) + 3600000000 AS ts_us,
           properties['timezone'] AS timezone,
           {_clamped('PM2.5_1hr')} AS raw_pm25,
           {_clamped('PM2.5_nowcast')} AS nowcast,
           properties['siteName'] AS site_name,
           CASE WHEN f.feed IN ('airsis', 'wrcc') AND NOT coalesce(p.has_deployment, false) THEN 'Temporary'
                ELSE properties['deploymentType'] END AS deployment_type,
           properties['deviceType'] AS device_type,
           properties['instrumentDescription'] AS instrument,
           properties['AQSID'] AS aqsid,
           properties['fullAQSID'] AS full_aqsid
    FROM distinct_features f LEFT JOIN presence p USING (snapshot_id)
), enriched AS (
    SELECT *, make_timestamp(ts_us) AS utc_ts, {_aqi('nowcast')} AS aqi,
           {_minutes('fetched_us', 'ts_us')} AS latency_mins
    FROM shaped WHERE ts_us IS NOT NULL
)
"""

CURRENT_AIRNOW_READINGS_SQL = _ENRICHED_MONITORS + f"""
SELECT snapshot_id, feature_pos, unit_id, latitude, longitude, utc_ts, timezone, raw_pm25, nowcast, site_name,
       deployment_type, device_type, instrument, aqsid, full_aqsid, aqi, latency_mins,
       {_status('latency_mins')} AS status
FROM enriched WHERE feed = 'airnow'
"""

CURRENT_CLARITY_READINGS_SQL = _ENRICHED_MONITORS + f"""
SELECT snapshot_id, feature_pos, unit_id, latitude, longitude, utc_ts, timezone, raw_pm25, nowcast, site_name,
       aqi, latency_mins, {_status('latency_mins')} AS status
FROM enriched WHERE feed = 'clarity'
"""

CURRENT_MOBILE_READINGS_SQL = _ENRICHED_MONITORS + f"""
SELECT feed, snapshot_id, feature_pos, unit_id, latitude, longitude, utc_ts, timezone, raw_pm25, nowcast,
       site_name, deployment_type, aqsid, full_aqsid, aqi, latency_mins, {_status('latency_mins')} AS status
FROM enriched WHERE feed IN ('airsis', 'wrcc')
"""

_PURPLE = f"""
WITH lines AS (
    SELECT DISTINCT ON (snapshot_id, line_no) * FROM purple_rows
), shaped AS (
    SELECT snapshot_id, line_no, epoch_us(fetched_at) AS fetched_us, sensor_index::VARCHAR AS unit_id,
           {_not_nan('latitude')} AS latitude,
           {_not_nan('longitude')} AS longitude,
           epoch_us(try_cast(utc_ts AS TIMESTAMPTZ)) AS ts_us,
           {_not_nan('epa_pm25')} AS corrected_pm25,
           {_not_nan('epa_nowcast')} AS nowcast,
           timezone,
           {_not_nan('raw_pm25')} AS raw_pm25
    FROM lines
), enriched AS (
    SELECT *, make_timestamp(ts_us) AS utc_ts, {_aqi('nowcast')} AS aqi,
           {_minutes('fetched_us', 'ts_us')} AS latency_mins
    FROM shaped WHERE ts_us IS NOT NULL
)
"""

CURRENT_PURPLE_AIR_READINGS_SQL = _PURPLE + f"""
SELECT snapshot_id, line_no, unit_id, latitude, longitude, utc_ts, corrected_pm25, nowcast, timezone, raw_pm25,
       aqi, latency_mins, {_status('latency_mins')} AS status
FROM enriched
"""

FEED_LOAD_COUNTS_SQL = """
WITH per_feature AS (
    SELECT feed, snapshot_id, feature_pos, count(*) AS copies,
           max(CASE WHEN properties['lastValidUTCTime'] IS NOT NULL THEN 1 ELSE 0 END) AS timed
    FROM monitor_features GROUP BY feed, snapshot_id, feature_pos
)
SELECT feed, snapshot_id, sum(copies)::BIGINT AS rows_in, (sum(copies) - count(*))::BIGINT AS repeats_removed,
       sum(timed)::BIGINT AS rows_loaded
FROM per_feature GROUP BY feed, snapshot_id
"""

REPEATED_READINGS_SQL = """
WITH f AS (SELECT DISTINCT ON (snapshot_id, feature_pos) * FROM monitor_features)
SELECT feed, properties['monitorID'] AS unit_id, properties['lastValidUTCTime'] AS reading_utc,
       count(DISTINCT snapshot_id) AS snapshots,
       count(DISTINCT [properties['PM2.5_1hr'], properties['PM2.5_nowcast']]) AS distinct_values
FROM f
WHERE properties['monitorID'] IS NOT NULL AND properties['lastValidUTCTime'] IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT snapshot_id) >= 2
"""

_LATEST = _ENRICHED_MONITORS + """
, latest AS (
    SELECT feed, unit_id,
           arg_max(struct_pack(utc_ts, ts_us, snapshot_id, raw_pm25, nowcast, aqi, site_name),
                   struct_pack(ts_us, snapshot_id, feature_pos)) AS r
    FROM enriched WHERE unit_id IS NOT NULL GROUP BY feed, unit_id
)
"""

LATEST_MONITOR_READINGS_SQL = _LATEST + f"""
SELECT feed, unit_id, r.utc_ts AS utc_ts, r.snapshot_id AS snapshot_id, r.raw_pm25 AS raw_pm25,
       r.nowcast AS nowcast, r.aqi AS aqi,
       {_minutes("epoch_us(TIMESTAMP '2025-07-31 00:00:00')", 'r.ts_us')} AS latency_mins,
       {_status(_minutes("epoch_us(TIMESTAMP '2025-07-31 00:00:00')", 'r.ts_us'))} AS status
FROM latest
"""

STALE_MONITORS_SQL = _LATEST + f"""
SELECT feed, unit_id, r.utc_ts AS utc_ts,
       {_minutes("epoch_us(TIMESTAMP '2025-07-31 00:00:00')", 'r.ts_us')} AS latency_mins,
       r.site_name AS site_name
FROM latest
WHERE {_minutes("epoch_us(TIMESTAMP '2025-07-31 00:00:00')", 'r.ts_us')} > 250
"""

MONITOR_FRESHNESS_BY_SNAPSHOT_SQL = _ENRICHED_MONITORS + f"""
SELECT feed, snapshot_id, make_timestamp(max(fetched_us)) AS fetched_at, count(*) AS readings,
       count(*) FILTER ({_status('latency_mins')} = 0) AS status_0,
       count(*) FILTER ({_status('latency_mins')} = 1) AS status_1,
       count(*) FILTER ({_status('latency_mins')} = 2) AS status_2,
       avg(latency_mins::DOUBLE) AS mean_latency_mins
FROM enriched GROUP BY feed, snapshot_id
"""

_ALL_FEED_HOURS = _ENRICHED_MONITORS + """
, purple_lines AS (SELECT DISTINCT ON (snapshot_id, line_no) * FROM purple_rows)
, readings AS (
    SELECT feed, unit_id, ts_us, snapshot_id FROM enriched WHERE unit_id IS NOT NULL
    UNION ALL
    SELECT 'purple', sensor_index::VARCHAR, epoch_us(try_cast(utc_ts AS TIMESTAMPTZ)), snapshot_id
    FROM purple_lines WHERE sensor_index IS NOT NULL AND try_cast(utc_ts AS TIMESTAMPTZ) IS NOT NULL
)
"""

UNIT_DAILY_COMPLETENESS_SQL = _ALL_FEED_HOURS + """
SELECT feed, unit_id, make_timestamp(ts_us)::DATE AS reading_date,
       count(DISTINCT date_trunc('hour', make_timestamp(ts_us)))::INTEGER AS hours_reported,
       count(DISTINCT date_trunc('hour', make_timestamp(ts_us))) / 24.0 AS completeness
FROM readings GROUP BY ALL
"""

HOURLY_FEED_COVERAGE_SQL = _ALL_FEED_HOURS + """
SELECT feed, date_trunc('hour', make_timestamp(ts_us)) AS reading_hour, count(DISTINCT unit_id) AS units,
       count(DISTINCT snapshot_id) AS snapshots
FROM readings GROUP BY ALL
"""

AIRNOW_ROUTING_SQL = _ENRICHED_MONITORS + """
SELECT snapshot_id, make_timestamp(max(fetched_us)) AS fetched_at, count(*) AS readings,
       count(*) FILTER (deployment_type <> 'Temporary' AND device_type <> 'Sensor') AS permanent,
       count(*) FILTER (deployment_type <> 'Temporary' AND device_type = 'Sensor') AS sensors,
       count(*) FILTER (deployment_type = 'Temporary') AS temporary,
       count(*) FILTER (deployment_type IS NULL OR (deployment_type <> 'Temporary' AND device_type IS NULL))
           AS unrouted
FROM enriched WHERE feed = 'airnow' GROUP BY snapshot_id
"""

MONITOR_CATALOG_SQL = """
WITH f AS (SELECT DISTINCT ON (snapshot_id, feature_pos) * FROM monitor_features),
shaped AS (
    SELECT feed, properties['monitorID'] AS unit_id, snapshot_id,
           epoch_us(try_cast(properties['lastValidUTCTime'] AS TIMESTAMPTZ)) AS ts_us,
           trim(properties['siteName']) AS site,
           CASE WHEN coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL THEN coordinates[2] END AS lat,
           CASE WHEN coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL THEN coordinates[1] END AS lon
    FROM f WHERE properties['monitorID'] IS NOT NULL
)
SELECT feed, unit_id, make_timestamp(min(ts_us)) AS first_reading, make_timestamp(max(ts_us)) AS last_reading,
       count(DISTINCT snapshot_id) AS snapshots, count(DISTINCT site) AS site_names,
       CASE WHEN max(lat) IS NULL THEN NULL ELSE greatest(max(lat) - min(lat), max(lon) - min(lon)) END
           AS max_move_deg
FROM shaped GROUP BY feed, unit_id
"""

DETECT_GRID_COPY_SQL = """
SELECT lsd, last_72hr, geom, 4326 AS srid FROM detect_grid
"""

EXCLUSION_LISTS_SQL = """
SELECT list_name, unit_id, CASE WHEN list_name <> 'purple_air' THEN unit_type END AS unit_type,
       count(*) AS entry_count
FROM exclusion_entries GROUP BY ALL
"""

UNIT_OVERRIDES_SQL = """
WITH units AS (SELECT unit_id FROM sensor_outliers UNION SELECT unit_id FROM name_overrides),
status AS (
    SELECT unit_id, max(unit_status) AS override_status FROM sensor_outliers
    WHERE unit_status IS NOT NULL AND unit_status <> 0 GROUP BY unit_id
)
SELECT u.unit_id, s.override_status::INTEGER AS override_status, n.location_name
FROM units u LEFT JOIN status s USING (unit_id) LEFT JOIN name_overrides n USING (unit_id)
"""

_NEWEST_PUBLISHED = """
WITH published AS (SELECT * FROM forecasts WHERE publication_time IS NOT NULL),
newest AS (
    SELECT collection_id, arg_max(objectid, objectid) AS objectid, count(*) AS revisions
    FROM published GROUP BY collection_id
),
chosen AS (SELECT p.*, n.revisions FROM published p JOIN newest n USING (collection_id, objectid))
"""

FORECAST_LATEST_REVISION_SQL = _NEWEST_PUBLISHED + """
SELECT c.collection_id, c.objectid, c.forecast_date, make_timestamp(epoch_us(c.publication_time))
           AS publication_time, c.revisions,
       (SELECT count(*) FROM forecasts d WHERE d.collection_id = c.collection_id
            AND d.publication_time IS NULL AND d.objectid > c.objectid) AS drafts_after
FROM chosen c
"""

ACTIVE_FORECASTS_SQL = _NEWEST_PUBLISHED + """
SELECT collection_id, objectid, strptime(forecast_date, '%Y%m%d')::DATE AS forecast_date, display_name, author_name
FROM chosen
WHERE strptime(forecast_date, '%Y%m%d')::DATE >=
      (timezone('America/Denver', TIMESTAMPTZ '2025-07-20 18:00:00+00')::DATE - INTERVAL 1 DAY)::DATE
"""

OUTLOOK_AREAS_SQL = _NEWEST_PUBLISHED + """
, active AS (
    SELECT collection_id AS outlook_path,
           abs(round(east, 6) - round(west, 6)) * abs(round(north, 6) - round(south, 6)) AS area
    FROM chosen
    WHERE strptime(forecast_date, '%Y%m%d')::DATE >=
          (timezone('America/Denver', TIMESTAMPTZ '2025-07-20 18:00:00+00')::DATE - INTERVAL 1 DAY)::DATE
      AND north IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND west IS NOT NULL
)
SELECT outlook_path, area, row_number() OVER (ORDER BY area DESC, outlook_path)::INTEGER AS area_rank FROM active
"""

PAYLOAD_FINGERPRINTS_SQL = """
SELECT payload_id, sha256(content) AS sha256_hash, octet_length(content)::BIGINT AS byte_length,
       strftime(make_timestamp(epoch_us(modification_time)), '%Y-%m-%dT%H:%M:%SZ') AS source_last_modified
FROM feed_payloads
"""

PAYLOAD_ARCHIVE_SQL = """
SELECT payload_id,
       'hms/archive/' || strftime(t, '%Y/%m/%d') || '/smoke_' || strftime(t, '%Y%m%d_%H%M%S') || 'Z.geojson'
           AS archive_key,
       year(t)::INTEGER AS year, month(t)::INTEGER AS month, day(t)::INTEGER AS day,
       sha256(content) AS sha256_hash, octet_length(content)::BIGINT AS byte_length
FROM (SELECT *, make_timestamp(epoch_us(fetched_at)) AS t FROM feed_payloads WHERE feed = 'smoke')
"""

OVERNIGHT_LULL_FLAGS_SQL = """
SELECT payload_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       hour(make_timestamp(epoch_us(fetched_at))) >= 2 AND hour(make_timestamp(epoch_us(fetched_at))) < 16
           AS in_window
FROM feed_payloads WHERE feed = 'smoke'
"""

DAILY_UNIT_PM25_SQL = f"""
SELECT history_table, unit_id, make_timestamp(epoch_us(utc_ts))::DATE AS reading_date, count(*) AS readings,
       avg({_not_nan('raw_pm25')}) AS mean_raw_pm25,
       max({_not_nan('nowcast')}) AS max_nowcast,
       max(aqi) AS max_aqi
FROM reading_history GROUP BY ALL
"""

AQI_CATEGORY_DAYS_SQL = """
WITH worst AS (
    SELECT history_table, unit_id, make_timestamp(epoch_us(utc_ts))::DATE AS reading_date, max(aqi) AS worst
    FROM reading_history GROUP BY ALL HAVING max(aqi) IS NOT NULL
)
SELECT history_table, reading_date,
       CASE WHEN worst >= 301 THEN 'hazardous' WHEN worst >= 201 THEN 'very_unhealthy'
            WHEN worst >= 151 THEN 'unhealthy' WHEN worst >= 101 THEN 'usg'
            WHEN worst >= 51 THEN 'moderate' ELSE 'good' END AS category,
       count(*) AS units
FROM worst GROUP BY ALL
"""

FIRE_GROWTH_SQL = """
WITH rows AS (SELECT DISTINCT * FROM fire_perimeters WHERE fire_id IS NOT NULL AND last_modified IS NOT NULL),
daily AS (
    SELECT fire_id, make_timestamp(epoch_us(last_modified))::DATE AS modified_date,
           max(cumulative_acres) AS max_acres, count(*) AS pieces
    FROM rows GROUP BY ALL
)
SELECT fire_id, modified_date, max_acres, pieces,
       max_acres - last(max_acres IGNORE NULLS) OVER (PARTITION BY fire_id ORDER BY modified_date
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS growth_acres
FROM daily
"""

# Registered query name -> the statement above that states its result.
SENSOR_MONITOR_AGREEMENT_SQL = """
WITH readings AS (
    SELECT history_table, unit_id, utc_ts, radians(latitude) AS lat, radians(longitude) AS lon,
           CASE WHEN history_table = 'purple_air' THEN corrected_pm25 ELSE raw_pm25 END AS pm25
    FROM reading_history
    WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
usable AS (SELECT * FROM readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25)),
pairs AS (
    SELECT s.history_table, s.unit_id, s.utc_ts, s.pm25, m.unit_id AS monitor, m.pm25 AS monitor_pm25,
           12742 * asin(least(1, sqrt(pow(sin((m.lat - s.lat) / 2), 2)
                                      + cos(s.lat) * cos(m.lat) * pow(sin((m.lon - s.lon) / 2), 2)))) AS km
    FROM usable s JOIN usable m ON s.utc_ts = m.utc_ts
    WHERE m.history_table = 'permanent_monitors'
      AND s.history_table IN ('purple_air', 'clarity_sensors', 'airnow_sensors')),
nearest AS (
    SELECT * FROM pairs WHERE km <= 10
    QUALIFY row_number() OVER (PARTITION BY history_table, unit_id, utc_ts ORDER BY km, monitor) = 1)
SELECT history_table, unit_id, count(*) AS pairs, count(DISTINCT monitor) AS monitors, avg(pm25) AS mean_sensor,
       avg(monitor_pm25) AS mean_monitor, avg(abs(pm25 - monitor_pm25)) AS mean_abs_difference
FROM nearest GROUP BY ALL
"""

BY_QUERY = {
    "sensor_monitor_agreement": SENSOR_MONITOR_AGREEMENT_SQL,
    "airnow_monitors": CURRENT_AIRNOW_READINGS_SQL,
    "clarity_sensors": CURRENT_CLARITY_READINGS_SQL,
    "mobile_monitors": CURRENT_MOBILE_READINGS_SQL,
    "purple_air_readings": CURRENT_PURPLE_AIR_READINGS_SQL,
    "feed_load_counts": FEED_LOAD_COUNTS_SQL,
    "repeated_readings": REPEATED_READINGS_SQL,
    "latest_monitor_readings": LATEST_MONITOR_READINGS_SQL,
    "stale_monitors": STALE_MONITORS_SQL,
    "monitor_freshness_by_snapshot": MONITOR_FRESHNESS_BY_SNAPSHOT_SQL,
    "unit_daily_completeness": UNIT_DAILY_COMPLETENESS_SQL,
    "hourly_feed_coverage": HOURLY_FEED_COVERAGE_SQL,
    "airnow_routing": AIRNOW_ROUTING_SQL,
    "monitor_catalog": MONITOR_CATALOG_SQL,
    "detect_grid_copy": DETECT_GRID_COPY_SQL,
    "exclusion_lists": EXCLUSION_LISTS_SQL,
    "unit_overrides": UNIT_OVERRIDES_SQL,
    "forecast_latest_revision": FORECAST_LATEST_REVISION_SQL,
    "active_forecasts": ACTIVE_FORECASTS_SQL,
    "outlook_areas": OUTLOOK_AREAS_SQL,
    "payload_fingerprints": PAYLOAD_FINGERPRINTS_SQL,
    "payload_archive": PAYLOAD_ARCHIVE_SQL,
    "overnight_lull_flags": OVERNIGHT_LULL_FLAGS_SQL,
    "daily_unit_pm25": DAILY_UNIT_PM25_SQL,
    "aqi_category_days": AQI_CATEGORY_DAYS_SQL,
    "fire_growth": FIRE_GROWTH_SQL,
}
