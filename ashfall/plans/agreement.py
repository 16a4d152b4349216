"""How well low-cost sensors agree with the reference monitors near them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spatial import points_within
from ..sources.tables import read_table

SENSOR_TABLES = ["purple_air", "clarity_sensors", "airnow_sensors"]
MONITOR_TABLE = "permanent_monitors"


def sensor_monitor_agreement(spark: SparkSession, tables_dir: str, max_km: float = 10.0) -> DataFrame:
    """Per sensor, its PM2.5 beside that of the nearest permanent monitor at the same times.

    A sensor whose values are far off its neighbours' reads wrong.  PurpleAir counts with its corrected value.
    Monitors farther than ``max_km`` are no neighbours; equally near ones go by the smaller id.
    """
    value = F.when(F.col("history_table") == "purple_air", F.col("corrected_pm25")).otherwise(F.col("raw_pm25"))
    readings = (read_table(spark, tables_dir, "reading_history")
                .select("history_table", "unit_id", "utc_ts", "latitude", "longitude", value.alias("pm25"))
                .where(F.col("pm25").isNotNull() & ~F.isnan("pm25")))
    sensors = readings.where(F.col("history_table").isin(SENSOR_TABLES))
    monitors = (readings.where(F.col("history_table") == MONITOR_TABLE)
                .select("utc_ts", "latitude", "longitude", F.col("unit_id").alias("monitor_id"), F.col("pm25").alias("monitor_pm25")))
    # stations rarely move: their distances are worked out once for each pair of places, not for every hour
    places = ["latitude", "longitude"]
    near = points_within(sensors.select(places).distinct(), monitors.select(places).distinct(), max_km)
    beside = monitors.withColumnsRenamed({c: f"near_{c}" for c in places})
    # one monitor stays per sensor and time, and partial aggregation drops the others before the shuffle
    nearest = (sensors.join(near, places).join(beside, ["utc_ts", *[f"near_{c}" for c in places]])
               .groupBy("history_table", "unit_id", "utc_ts", "pm25")
               .agg(F.min(F.struct("distance_km", "monitor_id", "monitor_pm25")).alias("near")))
    return nearest.groupBy("history_table", "unit_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("near.monitor_id").alias("monitors"),
        F.avg("pm25").alias("mean_sensor"), F.avg("near.monitor_pm25").alias("mean_monitor"),
        F.avg(F.abs(F.col("pm25") - F.col("near.monitor_pm25"))).alias("mean_abs_difference"))
