"""Which monitors and detections lie inside outlooks, smoke plumes and fire perimeters.

Monitor readings are first reduced to one row per unit, time and position:
snapshots repeat the same readings again and again, and only distinct ones
count.  What a unit reports in one day from one neighbourhood then meets the
shapes as a whole: most units stand still, and the position of some wavers
with every report.  Single positions are only looked at where an outline runs
through the neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import nan_to_null
from ..operators.spatial import cells, known_position, points_in_shapes, points_near_boxes, points_within
from ..session import staged
from ..sources.tables import read_table
from .detections import fire_detects
from .monitors import reported_readings
from .outlooks import DEFAULT_AS_OF, current_revisions
from .plumes import plumes_of, smoke_payloads

PERIMETER_CELL = 0.25  # degrees; fires are far smaller than plumes and outlooks
NEIGHBOURHOOD = 0.25  # degrees
SPOT = ["feed", "unit_id", "day", "_bx", "_by"]
DEFAULT_DAY = "2025-07-20"


def unit_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed, unit, time and position over all monitor snapshots, with the largest AQI reported."""
    return (reported_readings(spark, tables_dir).where(F.col("unit_id").isNotNull())
            .groupBy("feed", "unit_id", "utc_ts", "latitude", "longitude").agg(F.max("aqi").alias("aqi"))
            .withColumn("day", F.to_date("utc_ts")))


def _places(readings: DataFrame) -> DataFrame:
    """One row per feed, unit, day and neighbourhood: what was reported there and the sides of its positions.

    ``wavers`` marks more than one position, ``lone`` the only neighbourhood of the day.
    """
    hours = readings.groupBy(*SPOT, "utc_ts").agg(
        F.max("aqi").alias("aqi"), F.min("longitude").alias("west"), F.min("latitude").alias("south"),
        F.max("longitude").alias("east"), F.max("latitude").alias("north"))
    places = hours.groupBy(*SPOT).agg(
        F.collect_list(F.struct("utc_ts", "aqi")).alias("reports"), F.min("west").alias("west"), F.min("south").alias("south"),
        F.max("east").alias("east"), F.max("north").alias("north"))
    of_day = Window.partitionBy("feed", "unit_id", "day")
    return places.withColumns({
        "longitude": F.col("west"), "latitude": F.col("south"), "lone": F.count(F.lit(1)).over(of_day) == 1,
        "wavers": (F.col("west") < F.col("east")) | (F.col("south") < F.col("north"))})


def _exposure(readings: DataFrame, shapes: DataFrame, key: list[str], holds: Column, cuts: Column) -> DataFrame:
    """Per shape (``key``), feed and unit: the distinct reading times inside and the worst AQI.

    ``shapes`` have a box, a row for each ``day``, a start and an end.  ``holds`` tells whether a shape has a position
    inside, ``cuts`` whether its outline may run through the sides of a neighbourhood.
    """
    block = cells(NEIGHBOURHOOD)
    readings = staged(readings.where(known_position()).withColumns({"_bx": block["_x"], "_by": block["_y"]}), "unit-readings")
    places = staged(_places(readings), "unit-places")
    who = [*key, "feed", "unit_id"]
    met = points_near_boxes(places, shapes, on=["day"]).where(
        (F.col("west") <= F.col("maxx")) & (F.col("east") >= F.col("minx"))
        & (F.col("south") <= F.col("maxy")) & (F.col("north") >= F.col("miny")))
    cut = F.col("wavers") & F.coalesce(cuts, F.lit(True))
    timely = F.filter("reports", lambda r: r["utc_ts"].between(F.col("start_utc"), F.col("end_utc")))

    # a unit that has one neighbourhood while the shape lasts is done; the others' times are put together
    once = F.col("lone") & (F.to_date("start_utc") == F.to_date("end_utc"))

    def whole(rows: DataFrame) -> DataFrame:
        return rows.where(~cut & holds).select(*who, timely.alias("reports")).where(F.size("reports") > 0)

    single = (met.where("wavers").where(cut).drop("latitude", "longitude", "reports")
              .join(readings.select(*SPOT, "utc_ts", "latitude", "longitude", "aqi"), SPOT)
              .where(F.col("utc_ts").between(F.col("start_utc"), F.col("end_utc")) & holds)
              .groupBy(*who, "utc_ts").agg(F.max("aqi").alias("aqi"))
              .select(*who, F.array(F.struct("utc_ts", "aqi")).alias("reports")))
    several = (whole(met.where(~once)).union(single).groupBy(*who)
               .agg(F.flatten(F.collect_list("reports")).alias("reports")))
    return whole(met.where(once)).union(several).select(
        *who, F.size(F.array_distinct("reports.utc_ts")).cast("long").alias("readings"),
        F.array_max("reports.aqi").alias("worst_aqi"))


def outlook_monitor_exposure(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active outlook, the monitors inside its box and their worst AQI on the forecast day."""
    boxes = current_revisions(spark, tables_dir, as_of).select(
        F.col("collection_id").alias("outlook_path"), F.try_to_date("forecast_date", "yyyyMMdd").alias("day"),
        F.least("west", "east").alias("minx"), F.least("south", "north").alias("miny"),
        F.greatest("west", "east").alias("maxx"), F.greatest("south", "north").alias("maxy"),
        *[F.col(c).isNotNull().alias(f"has_{c}") for c in ("west", "east", "south", "north")])
    # least and greatest pass over nulls, but a box needs all four bounds
    boxes = boxes.where("has_west and has_east and has_south and has_north").drop(
        "has_west", "has_east", "has_south", "has_north")
    boxes = boxes.withColumns({"forecast_date": F.col("day"), "start_utc": F.col("day").cast("timestamp"),
                               "end_utc": F.col("day").cast("timestamp") + F.expr("interval 86399999999 microseconds")})
    holds = F.col("longitude").between(F.col("minx"), F.col("maxx")) & F.col("latitude").between(F.col("miny"), F.col("maxy"))
    cuts = ((F.col("west") < F.col("minx")) | (F.col("east") > F.col("maxx"))
            | (F.col("south") < F.col("miny")) | (F.col("north") > F.col("maxy")))
    return (_exposure(unit_readings(spark, tables_dir), boxes, ["outlook_path", "forecast_date"], holds, cuts)
            .select("outlook_path", "feed", "unit_id", "forecast_date", "readings", "worst_aqi"))


def plume_monitor_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per smoke plume, the monitors that reported from inside it between its start and end, and their worst AQI."""
    plumes = (plumes_of(smoke_payloads(spark, tables_dir)).where("start_utc <= end_utc")
              .select("payload_id", "feature_pos", "density", "start_utc", "end_utc", G.edges("coords").alias("edges"),
                      *[c.alias(name) for name, c in G.bounds("coords").items()],
                      F.explode(F.sequence(F.to_date("start_utc"), F.to_date("end_utc"))).alias("day")))
    holds = (F.col("longitude").between(F.col("minx"), F.col("maxx")) & F.col("latitude").between(F.col("miny"), F.col("maxy"))
             & G.edges_contain("edges", "longitude", "latitude"))
    cuts = G.edges_cross_box("edges", "west", "south", "east", "north")
    key = ["payload_id", "feature_pos", "density"]
    return (_exposure(unit_readings(spark, tables_dir), plumes, key, holds, cuts)
            .select("payload_id", "feature_pos", "feed", "unit_id", "density", "readings", "worst_aqi"))


def perimeter_pieces(perimeters: DataFrame) -> DataFrame:
    """``fire_id`` and ``coords`` of every distinct piece."""
    return perimeters.select("fire_id", "geom").distinct().select("fire_id", G.multipolygon_from_geojson("geom").alias("coords"))


def detection_to_perimeter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per satellite detection, how many fires' perimeters contain it and the largest such fire.

    A position is looked up once, however many payloads report it.  The largest fire is the one with
    the most acres on any piece, ties to the smallest id.
    """
    detections = fire_detects(spark, tables_dir).select("payload_id", "latitude", "longitude")
    pieces = read_table(spark, tables_dir, "fire_perimeters").where(F.col("fire_id").isNotNull())
    fires = pieces.groupBy("fire_id").agg(F.max(nan_to_null("cumulative_acres")).alias("acres"),
                                          F.max("incident_name").alias("incident_name"))
    shapes = perimeter_pieces(pieces)
    inside = points_in_shapes(detections.select("latitude", "longitude").distinct(), shapes, size=PERIMETER_CELL)
    largest = F.struct(F.col("acres").isNull(), -F.col("acres"), F.col("fire_id"))
    found = (inside.distinct().join(fires, "fire_id").groupBy("latitude", "longitude")
             .agg(F.count(F.lit(1)).alias("fires"), F.min_by(F.struct("fire_id", "incident_name"), largest).alias("fire")))
    return (detections.join(found, ["latitude", "longitude"], "left")
            .select("payload_id", "latitude", "longitude", F.coalesce("fires", F.lit(0)).cast("long").alias("fires"),
                    "fire.fire_id", "fire.incident_name"))


def incident_situation(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, max_km: float = 50.0) -> DataFrame:
    """Every fire on one UTC day: detections inside its perimeter, plumes overhead and the worst air quality near it.

    Quiet fires have zeros.  A fire's positions are those of all its rows.
    """
    date = F.lit(day).cast("date")
    fires = read_table(spark, tables_dir, "fire_points").select("fire_id", "latitude", "longitude")
    positions = fires.distinct()

    detections = (fire_detects(spark, tables_dir).where(F.to_date("utc_ts") == date)
                  .select("latitude", "longitude", "utc_ts").distinct())
    pieces = perimeter_pieces(read_table(spark, tables_dir, "fire_perimeters").join(fires.select("fire_id"), "fire_id", "left_semi"))
    inside = (points_in_shapes(detections, pieces, size=PERIMETER_CELL).distinct()
              .groupBy("fire_id").agg(F.count(F.lit(1)).alias("detections")))

    shape = ["geom_type", "coords", "start_utc", "end_utc", "density"]
    plumes = (plumes_of(smoke_payloads(spark, tables_dir)).where("start_utc <= end_utc")
              .where((F.to_date("start_utc") <= date) & (F.to_date("end_utc") >= date))
              .groupBy(*shape).agg(F.min(F.struct("payload_id", "feature_pos")).alias("plume")))
    overhead = (points_in_shapes(positions, plumes.select("plume", "coords"))
                .select("fire_id", "plume").distinct().groupBy("fire_id").agg(F.count(F.lit(1)).alias("plumes")))

    readings = (reported_readings(spark, tables_dir).where(F.col("unit_id").isNotNull() & (F.to_date("utc_ts") == date))
                .groupBy("feed", "unit_id", "latitude", "longitude").agg(F.max("aqi").alias("aqi")))
    near = (points_within(readings, positions, max_km).groupBy("fire_id", "feed", "unit_id").agg(F.max("aqi").alias("aqi"))
            .groupBy("fire_id").agg(F.count(F.lit(1)).alias("monitors"), F.max("aqi").alias("worst_aqi")))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("detections", "plumes", "monitors")]
    return (fires.select("fire_id").distinct().join(inside, "fire_id", "left").join(overhead, "fire_id", "left")
            .join(near, "fire_id", "left").select("fire_id", *counts, "worst_aqi"))
