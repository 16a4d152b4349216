"""Monitor feed jobs: current readings per feed, load accounting and freshness reports.

Every function takes ``(spark, tables_dir, ...)`` and returns a lazy
DataFrame over all snapshots in the input; the ``run_*`` functions write the
current tables.  Aggregations group on (feed, snapshot) or (feed, unit)
keys, so Spark combines map-side before any shuffle and a unit that replays
a long backlog in every snapshot is collapsed early.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import freshness_status, is_iso_instant, latency_minutes, parse_instant
from ..operators.readings import (
    AIRNOW,
    ALL_MONITORS,
    CLARITY,
    MOBILE,
    PURPLE_COLUMNS,
    distinct_features,
    enriched_monitor_readings,
    flatten_features,
    normalize_monitors,
    normalize_rows,
    prop,
    purple_air_rows,
)
from ..session import tasks_for
from ..sinks.tables import replace_table
from ..sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 7, 31, 0, 0, 0)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monitor_features")


def _as_of_lit(as_of: dt.datetime | str):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def airnow_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current AirNow readings with AQI, latency and status, for every snapshot."""
    return normalize_monitors(_features(spark, tables_dir), AIRNOW).drop("fetched_at")


def clarity_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current Clarity readings with AQI, latency and status, for every snapshot."""
    return normalize_monitors(_features(spark, tables_dir), CLARITY).drop("fetched_at")


def mobile_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AIRSIS and WRCC readings; deployment type defaults per snapshot to 'Temporary'."""
    return normalize_monitors(_features(spark, tables_dir), MOBILE, keep=["feed"]).drop("fetched_at")


def purple_air_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PurpleAir CSV rows with AQI, latency and status; no clamp and no hour shift."""
    return purple_air_rows(read_table(spark, tables_dir, "purple_rows")).select(*PURPLE_COLUMNS)


def latest_snapshot(readings: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Readings of the newest snapshot (largest snapshot_id) in the raw ``feed_rows``; none if it has no usable row."""
    newest = feed_rows.agg(F.max("snapshot_id")).first()[0]  # as a plain value it lets the scan skip all older rows
    return readings.where(F.col("snapshot_id") == F.lit(newest))


def run_current_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Replace each feed's current table with its latest snapshot's rows.

    AIRSIS and WRCC get one table each; a feed whose latest snapshot holds
    no usable reading gets an empty table with the full schema.
    """
    out = out_dir.rstrip("/")
    raw = _features(spark, tables_dir)
    purple = read_table(spark, tables_dir, "purple_rows")

    def newest(readings: DataFrame, feed: str) -> DataFrame:
        return latest_snapshot(readings, raw.where(F.col("feed") == feed))

    written = {
        "airnow": replace_table(newest(airnow_monitors(spark, tables_dir), "airnow"), f"{out}/airnow"),
        "clarity": replace_table(newest(clarity_sensors(spark, tables_dir), "clarity"), f"{out}/clarity"),
        "purple_air": replace_table(latest_snapshot(purple_air_readings(spark, tables_dir), purple), f"{out}/purple_air"),
    }
    mobile = mobile_monitors(spark, tables_dir)
    for feed in ("airsis", "wrcc"):
        written[feed] = replace_table(newest(mobile.where(F.col("feed") == feed), feed).drop("feed"),
                                      f"{out}/{feed}")
    return written


def feed_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: rows in, exact repeats removed, rows that reach the current table."""
    per_feature = (_features(spark, tables_dir)
                   .groupBy("feed", "snapshot_id", "feature_pos")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.max(F.col("properties").getItem("lastValidUTCTime").isNotNull().cast("int"))
                        .alias("timed")))
    return (per_feature.groupBy("feed", "snapshot_id")
            .agg(F.sum("copies").cast("long").alias("rows_in"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats_removed"),
                 F.sum("timed").cast("long").alias("rows_loaded")))


def monitor_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine feature rows that cannot become a usable reading, with the first problem."""
    rows = distinct_features(_features(spark, tables_dir))
    unit = prop("monitorID")
    when_text = prop("lastValidUTCTime")
    value = prop("PM2.5_1hr")
    parsed_value = value.try_cast("double")
    problem = (F.when(unit.isNull() | (F.trim(unit) == ""), F.lit("no_unit_id"))
               .when(when_text.isNull(), F.lit("no_time"))
               .when(~is_iso_instant(when_text), F.lit("bad_time"))
               .when(F.col("coordinates").isNull() | (F.size("coordinates") < 2), F.lit("no_position"))
               .when(value.isNull() | (F.lower(F.trim(value)) == "nan") | parsed_value.isNull()
                     | F.isnan(parsed_value), F.lit("bad_value")))
    return (rows.select("feed", "snapshot_id", "feature_pos", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def run_feed_validation(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the quarantined rows with their problem to a side table."""
    return replace_table(monitor_feed_validation(spark, tables_dir), f"{out_dir.rstrip('/')}/quarantine")


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings (feed, unit, reading time text) carried by two or more snapshots."""
    rows = flatten_features(_features(spark, tables_dir))
    pair = F.to_json(F.array(prop("PM2.5_1hr"), prop("PM2.5_nowcast")))
    return (rows.where(prop("monitorID").isNotNull() & prop("lastValidUTCTime").isNotNull())
            .select("feed", prop("monitorID").alias("unit_id"), prop("lastValidUTCTime").alias("reading_utc"),
                    "snapshot_id", pair.alias("value_pair"))
            .repartition(tasks_for(spark, _features(spark, tables_dir).count()), "feed", "unit_id", "reading_utc")
            .groupBy("feed", "unit_id", "reading_utc")
            .agg(F.count_distinct("snapshot_id").alias("snapshots"),
                 F.count_distinct("value_pair").alias("distinct_values"))
            .where(F.col("snapshots") >= 2))


def reported_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of every monitor feed with repeated rows left in, for reports that repeats do not change."""
    return normalize_rows(_features(spark, tables_dir), ALL_MONITORS, keep=["feed"])


def _latest_per_unit(readings: DataFrame, extra: list[str]) -> DataFrame:
    order = F.struct("utc_ts", "snapshot_id", "feature_pos")
    payload = F.struct("utc_ts", "snapshot_id", "raw_pm25", "nowcast", "aqi", *extra)
    return (readings.where(F.col("unit_id").isNotNull())
            .groupBy("feed", "unit_id")
            .agg(F.max_by(payload, order).alias("r"))
            .select("feed", "unit_id", "r.*"))


def latest_monitor_readings(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each monitor's most recent reading, with latency and status at ``as_of``."""
    latest = _latest_per_unit(reported_readings(spark, tables_dir), [])
    lat = latency_minutes("utc_ts", _as_of_lit(as_of))
    return latest.select("feed", "unit_id", "utc_ts", "snapshot_id", "raw_pm25", "nowcast", "aqi",
                         lat.alias("latency_mins"), freshness_status(lat).alias("status"))


def stale_monitors(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Monitors whose latest reading is over 250 minutes old at ``as_of``."""
    latest = _latest_per_unit(reported_readings(spark, tables_dir), ["site_name"])
    lat = latency_minutes("utc_ts", _as_of_lit(as_of))
    return (latest.select("feed", "unit_id", "utc_ts", lat.alias("latency_mins"), "site_name")
            .where(freshness_status("latency_mins") == 2))


def monitor_freshness_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: usable readings, counts by freshness status and mean latency."""
    readings = enriched_monitor_readings(_features(spark, tables_dir))
    return (readings.groupBy("feed", "snapshot_id")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("status") == 0, 1)).alias("status_0"),
                 F.count(F.when(F.col("status") == 1, 1)).alias("status_1"),
                 F.count(F.when(F.col("status") == 2, 1)).alias("status_2"),
                 F.avg(F.col("latency_mins").cast("double")).alias("mean_latency_mins")))


def all_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feed, unit_id, utc_ts, snapshot_id) of every monitor and PurpleAir reading (feed 'purple'); rows may repeat."""
    monitors = reported_readings(spark, tables_dir).select(
        "feed", "unit_id", "utc_ts", "snapshot_id")
    purple = purple_air_rows(read_table(spark, tables_dir, "purple_rows")).select(
        F.lit("purple").alias("feed"), "unit_id", "utc_ts", "snapshot_id")
    return monitors.unionByName(purple).where(F.col("unit_id").isNotNull())


def unit_daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and UTC day: distinct reported hours, as a fraction of 24."""
    hours = (all_feed_readings(spark, tables_dir)
             .select("feed", "unit_id", F.date_trunc("hour", "utc_ts").alias("hour"))
             .distinct())
    return (hours.groupBy("feed", "unit_id", F.to_date("hour").alias("reading_date"))
            .agg(F.count(F.lit(1)).cast("int").alias("hours_reported"))
            .withColumn("completeness", F.col("hours_reported") / F.lit(24.0)))


def hourly_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and reading hour: distinct units and distinct snapshots carrying it."""
    rows = all_feed_readings(spark, tables_dir).withColumn("reading_hour", F.date_trunc("hour", "utc_ts"))
    return (rows.groupBy("feed", "reading_hour")
            .agg(F.count_distinct("unit_id").alias("units"),
                 F.count_distinct("snapshot_id").alias("snapshots")))


def airnow_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per AirNow snapshot: permanent monitors, sensors, temporary units and unrouted rows."""
    rows = normalize_monitors(_features(spark, tables_dir), AIRNOW)
    dep, dev = F.col("deployment_type"), F.col("device_type")
    permanent = (dep != "Temporary") & (dev != "Sensor")
    sensor = (dep != "Temporary") & (dev == "Sensor")
    temporary = dep == "Temporary"
    unrouted = ~F.coalesce(permanent, F.lit(False)) & ~F.coalesce(sensor, F.lit(False)) \
        & ~F.coalesce(temporary, F.lit(False))
    return (rows.groupBy("snapshot_id")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(permanent, 1)).alias("permanent"),
                 F.count(F.when(sensor, 1)).alias("sensors"),
                 F.count(F.when(temporary, 1)).alias("temporary"),
                 F.count(F.when(unrouted, 1)).alias("unrouted")))


def monitor_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monitor seen: reading span, snapshots, site-name variants and largest move."""
    rows = flatten_features(_features(spark, tables_dir)).where(prop("monitorID").isNotNull())
    lat = F.get(F.col("coordinates"), 1)
    lon = F.get(F.col("coordinates"), 0)
    positioned = lat.isNotNull() & lon.isNotNull()
    shaped = rows.select(
        "feed", prop("monitorID").alias("unit_id"), "snapshot_id",
        parse_instant(prop("lastValidUTCTime")).alias("reading"),
        F.trim(prop("siteName")).alias("site"),
        F.when(positioned, lat).alias("lat"), F.when(positioned, lon).alias("lon"))
    return (shaped.groupBy("feed", "unit_id")
            .agg(F.min("reading").alias("first_reading"),
                 F.max("reading").alias("last_reading"),
                 F.count_distinct("snapshot_id").alias("snapshots"),
                 F.count_distinct("site").alias("site_names"),
                 F.greatest(F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon")).alias("max_move_deg")))


def excluded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every PurpleAir and monitor reading, and which exclusion list removes it (null: it stays).

    The ``purple_air`` list holds for PurpleAir sensors only, the ``records`` list for all units.
    """
    def readings(df: DataFrame, feed, row_no: str) -> DataFrame:
        return df.select(feed.alias("feed"), "snapshot_id", F.col(row_no).alias("row_no"), "unit_id", "utc_ts",
                         "raw_pm25", "nowcast", "aqi", "status")

    rows = (readings(purple_air_readings(spark, tables_dir), F.lit("purple_air"), "line_no")
            .union(readings(airnow_monitors(spark, tables_dir), F.lit("airnow"), "feature_pos"))
            .union(readings(clarity_sensors(spark, tables_dir), F.lit("clarity"), "feature_pos"))
            .union(readings(mobile_monitors(spark, tables_dir), F.col("feed"), "feature_pos")))
    lists = (read_table(spark, tables_dir, "exclusion_entries").groupBy("unit_id")
             .agg(F.max(F.col("list_name") == "purple_air").alias("_purple"),
                  F.max(F.col("list_name") == "records").alias("_records")))
    purple = F.col("_purple") & (F.col("feed") == "purple_air")
    excluded_by = (F.when(purple & F.col("_records"), "both").when(purple, "purple_air")
                   .when(F.col("_records"), "records"))
    return rows.join(lists, "unit_id", "left").select(*rows.columns, excluded_by.alias("excluded_by"))


def run_kept_readings(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the readings that no exclusion list removes."""
    kept = excluded_readings(spark, tables_dir).where("excluded_by is null").drop("excluded_by")
    return replace_table(kept, f"{out_dir.rstrip('/')}/kept_readings")
