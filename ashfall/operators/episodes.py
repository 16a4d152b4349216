"""Episodes of high values in the readings of many units."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def high_aqi_episodes(readings: DataFrame, threshold: int, max_gap: dt.timedelta) -> DataFrame:
    """The longest runs of a unit's successive readings with an ``aqi`` above ``threshold``.

    ``readings`` has one row per feed, unit_id and utc_ts; those without an aqi are passed over.  Readings more than
    ``max_gap`` apart never share an episode.  A unit is ordered in one task: it has one reading for a point in time,
    so its share is set by the time it has been running, not by how often its readings were delivered.
    """
    in_time = Window.partitionBy("feed", "unit_id").orderBy("utc_ts")
    high = F.col("aqi") > threshold
    goes_on = F.lag(high).over(in_time) & (F.lag("utc_ts").over(in_time) >= F.col("utc_ts") - F.lit(max_gap))
    runs = (readings.where("aqi is not null")
            .withColumn("_begins", (high & ~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_run", F.sum("_begins").over(in_time)).where(high))
    return (runs.groupBy("feed", "unit_id", "_run")
            .agg(F.min("utc_ts").alias("start_utc"), F.max("utc_ts").alias("end_utc"), F.count(F.lit(1)).alias("readings"),
                 F.max("aqi").alias("peak_aqi"),
                 F.max_by("utc_ts", F.struct("aqi", -F.unix_micros("utc_ts"))).alias("peak_utc"))
            .drop("_run"))
