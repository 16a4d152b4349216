"""Air quality computed from the stored readings: NowCast values, hourly surfaces for maps, and what smoke adds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import aqi_from_pm25
from ..operators.spatial import EARTH_KM, great_circle_km, points_in_shapes
from ..session import staged
from ..sources.tables import read_table
from .plumes import density_class, plumes_of, smoke_payloads

HOURS = 12
HOUR = 3_600_000_000  # microseconds
SPAN_HOURS = 14 * 24  # a unit's readings are looked at in spans of two weeks, so that no unit is one long task
GRID = 0.25
DENSITIES = ("Light", "Medium", "Dense")


def finite_or_null(c: Column) -> Column:
    return F.when(F.abs(c) < float("inf"), c)


def measured_pm25() -> Column:
    """The value that counts for a stored reading, never negative; null where there is no number."""
    value = finite_or_null(F.when(F.col("history_table") == "purple_air", F.col("corrected_pm25")).otherwise(F.col("raw_pm25")))
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def nowcast_of(hourly: Column) -> Column:
    """NowCast of the last 12 hourly values, newest first; null unless two of the newest three are known."""
    known = F.filter(hourly, lambda c: c.isNotNull())
    recent = F.filter(F.slice(hourly, 1, 3), lambda c: c.isNotNull())
    largest = F.array_max(known)
    steadiness = F.when(largest == 0, 1.0).otherwise(F.greatest(F.array_min(known) / largest, F.lit(0.5)))
    weighted = F.transform(hourly, lambda c, i: F.when(c.isNotNull(), F.struct(
        (c * F.pow(steadiness, i)).alias("value"), F.pow(steadiness, i).alias("weight"))))
    total = F.aggregate(F.filter(weighted, lambda w: w.isNotNull()), F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("weight")),
                        lambda a, w: F.struct((a["value"] + w["value"]).alias("value"), (a["weight"] + w["weight"]).alias("weight")))
    return F.when(F.size(recent) >= 2, total["value"] / total["weight"])


def nowcast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NowCast and AQI of every stored reading, from the unit's own values of the last 12 hours."""
    at = F.unix_micros("utc_ts")
    rows = (read_table(spark, tables_dir, "reading_history")
            .select("history_table", "unit_id", "utc_ts", at.alias("at"), measured_pm25().alias("value")))
    span = F.floor(F.col("at") / (SPAN_HOURS * HOUR))
    reach = F.floor((F.col("at") + (HOURS - 1) * HOUR) / (SPAN_HOURS * HOUR))
    # readings near the end of a span are also the past of the next one
    rows = rows.withColumn("own", span).withColumn("span", F.explode(F.array_distinct(F.array(span, reach))))
    before = (Window.partitionBy("history_table", "unit_id", "span").orderBy("at").rangeBetween(-(HOURS - 1) * HOUR, 0))
    past = F.collect_list(F.when(F.col("value").isNotNull(), F.struct("at", "value"))).over(before)
    hourly = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda i: F.get(
        F.filter("past", lambda p: p["at"] == F.col("at") - i * HOUR), F.lit(0))["value"])
    found = (rows.withColumn("past", past).where("span = own").withColumn("hourly", hourly)
             .withColumn("nowcast", nowcast_of(F.col("hourly"))))
    return found.select("history_table", "unit_id", "utc_ts", F.size(F.filter("hourly", lambda c: c.isNotNull())).alias("hours"),
                        "nowcast", aqi_from_pm25("nowcast").alias("aqi"))


def grid_around(max_km: float) -> Column:
    """All grid points that may lie within ``max_km`` of a row's position, as an array of structs."""
    angle = max_km / EARTH_KM * (1 + 1e-9) + 1e-12
    height = math.degrees(angle)
    lat, lon = F.col("latitude"), F.col("longitude")
    row = F.sequence(F.ceil(F.greatest(lat - height, F.lit(-90.0)) / GRID), F.floor(F.least(lat + height, F.lit(90.0)) / GRID))
    # around a pole every longitude may be near
    polar = F.abs(lat) + height >= 90
    width = F.degrees(F.asin(F.least(F.lit(math.sin(angle)) / F.cos(F.radians(lat)), F.lit(1.0)))) * (1 + 1e-9)
    turn = round(360 / GRID)
    column = (F.when(polar, F.sequence(F.lit(0).cast("long"), F.lit(turn - 1).cast("long")))
              .otherwise(F.sequence(F.ceil((lon - width) / GRID), F.floor((lon + width) / GRID))))
    return F.flatten(F.transform(row, lambda y: F.transform(column, lambda x: F.struct(
        (y * GRID).alias("grid_latitude"), ((F.pmod(x + turn // 2, F.lit(turn)) - turn // 2) * GRID).alias("grid_longitude")))))


def pm25_surface(spark: SparkSession, tables_dir: str, max_km: float = 50.0) -> DataFrame:
    """PM2.5 on a regular grid for every time: the mean of the readings near each grid point, nearer ones counting more."""
    rows = (read_table(spark, tables_dir, "reading_history")
            .select("utc_ts", "latitude", "longitude", measured_pm25().alias("value"))
            .where(F.col("value").isNotNull() & F.abs("latitude").between(0, 90) & (F.abs("longitude") < float("inf"))))
    near = rows.select("*", F.inline(grid_around(max_km)))
    km = great_circle_km("latitude", "longitude", "grid_latitude", "grid_longitude")
    near = near.withColumn("km", km).where(F.col("km") <= max_km).withColumn("weight", F.pow(F.greatest("km", F.lit(1.0)), F.lit(-2.0)))
    return (near.groupBy("utc_ts", F.col("grid_latitude").alias("latitude"), F.col("grid_longitude").alias("longitude"))
            .agg(F.count(F.lit(1)).alias("readings"), (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("pm25")))


def smoke_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much PM2.5 smoke adds: each unit's days under smoke plumes against the median of its other days.

    A day counts as smoky if a plume of that day contains the position of one of its readings.  ``density`` is the
    heaviest class among those plumes.
    """
    value = finite_or_null(F.when(F.col("history_table") == "purple_air", F.col("corrected_pm25")).otherwise(F.col("raw_pm25")))
    readings = (read_table(spark, tables_dir, "reading_history")
                .select("history_table", "unit_id", F.to_date("utc_ts").alias("day"), "latitude", "longitude", value.alias("pm25"))
                .where(F.col("pm25").isNotNull()))
    first, last = F.to_date("start_utc"), F.to_date("end_utc")
    weight = F.array_position(F.array(*map(F.lit, DENSITIES)), density_class("density"))
    smoke = (plumes_of(smoke_payloads(spark, tables_dir))
             .select("coords", "end_utc", weight.cast("int").alias("weight"), F.explode(F.when(first <= last, F.sequence(first, last))).alias("day"))
             .where(F.col("end_utc") > F.col("day").cast("timestamp"))
             .groupBy("coords", "day").agg(F.max("weight").alias("weight")))  # plumes are reported again and again

    places = readings.select("day", "latitude", "longitude").distinct()
    under = (points_in_shapes(places, smoke, on=["day"]).groupBy("day", "latitude", "longitude").agg(F.max("weight").alias("weight")))
    days = (readings.join(under, ["day", "latitude", "longitude"], "left").groupBy("history_table", "unit_id", "day")
            .agg(F.max("weight").alias("weight"), F.count(F.lit(1)).alias("readings"), F.avg("pm25").alias("mean_pm25")))
    days = staged(days, "smoky-days")
    clear = days.where("weight is null").groupBy("history_table", "unit_id").agg(F.median("mean_pm25").alias("background_pm25"))
    added = F.col("mean_pm25") - F.col("background_pm25")
    return (days.where("weight is not null").join(clear, ["history_table", "unit_id"], "left")
            .select("history_table", "unit_id", F.col("day").alias("reading_date"),
                    F.when(F.col("weight") > 0, F.element_at(F.array(*map(F.lit, DENSITIES)), F.greatest("weight", F.lit(1)))).alias("density"),
                    "readings", "mean_pm25", "background_pm25", F.when(F.abs(added) < 1e-6, 0.0).otherwise(added).alias("added_pm25")))
