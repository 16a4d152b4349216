"""Satellite fire detections from raw fire payloads.

Each payload row is parsed once (``from_json`` keeps the first complete
document and ignores a trailing fragment; a cut-off document is never read
as an empty feed).  Per-payload defaults are decided on the features array
itself with ``exists`` before it is exploded, so no shuffle is needed to
learn whether any feature of the payload carries FRP, Source or Satellite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import detection_time, nan_to_null, round_half_even, text_to_double
from ..operators.clusters import box_clusters
from ..sinks.tables import replace_table
from ..sources.payloads import explode_features, with_features
from ..sources.tables import read_table

DETECTION_FEATURE = "struct<properties: map<string,string>>"
# property -> default used when no feature of the payload has the key
PAYLOAD_DEFAULTS = {"FRP": "0", "Source": "Unknown", "Satellite": "Unknown"}
DETECTION_COLUMNS = ["latitude", "longitude", "utc_ts", "frp", "source", "satellite"]


def fire_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads").where(F.col("feed") == "fire")


def _has_key(key: str) -> Column:
    return F.exists(F.col("features"), lambda f: F.map_contains_key(f["properties"], F.lit(key)))


def detection_features(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalised detection rows of every readable payload, before de-duplication."""
    parsed = with_features(payloads, DETECTION_FEATURE)
    for key in PAYLOAD_DEFAULTS:
        parsed = parsed.withColumn(f"_has_{key}", _has_key(key))
    rows = explode_features(parsed)

    def value(key: str) -> Column:
        v = rows["feature"]["properties"].getItem(key)
        if key in PAYLOAD_DEFAULTS:
            v = F.when(F.col(f"_has_{key}"), v).otherwise(F.lit(PAYLOAD_DEFAULTS[key]))
        return v

    frp = text_to_double(value("FRP"))
    frp = F.when(frp < -1, F.lit(1.0)).otherwise(frp)
    keep = keep or []
    return rows.select(
        *keep, "payload_id", "feature_pos",
        round_half_even(text_to_double(value("Lat")), 4).alias("latitude"),
        round_half_even(text_to_double(value("Lon")), 4).alias("longitude"),
        detection_time(value("YearDay"), value("Time")).alias("utc_ts"),
        round_half_even(frp, 2).alias("frp"),
        value("Source").alias("source"),
        value("Satellite").alias("satellite"))


def detection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection feature of every readable fire payload, with its feature position."""
    return detection_features(fire_payloads(spark, tables_dir))


def latest_per_position(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group`` and rounded position (nulls equal): the latest detection, null time counting as latest.

    Ties go to the later feature.  A grouped ``max_by`` aggregates map-side,
    so a payload dense in repeats collapses before the shuffle.
    """
    order = F.struct(F.col("utc_ts").isNull(), F.col("utc_ts"), F.col("feature_pos"))
    value = F.struct(*[F.col(c) for c in ("utc_ts", "frp", "source", "satellite")])
    return (rows.groupBy(*group, "latitude", "longitude")
            .agg(F.max_by(value, order).alias("d"))
            .select(*group, "latitude", "longitude", "d.*"))


def fire_detects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest detection per payload and rounded position."""
    return latest_per_position(detection_rows(spark, tables_dir), ["payload_id"]).select(
        "payload_id", *DETECTION_COLUMNS)


def latest_readable(payloads: DataFrame, key: str = "source_key") -> DataFrame:
    """The newest readable payload per ``key`` (greatest fetched_at, then payload_id)."""
    parsed = with_features(payloads.select("payload_id", key, "fetched_at", "content"), DETECTION_FEATURE)
    return (parsed.where("doc_ok")
            .groupBy(key)
            .agg(F.max_by(F.col("payload_id"), F.struct("fetched_at", "payload_id")).alias("payload_id")))


def current_detections(payloads: DataFrame) -> DataFrame:
    """Per source key, the deduplicated detections of its latest readable payload.

    A readable payload with no features empties its key; a broken one is
    skipped and never clears anything.
    """
    chosen = latest_readable(payloads)
    latest = payloads.join(chosen, ["source_key", "payload_id"], "left_semi")
    rows = detection_features(latest, keep=["source_key"])
    return latest_per_position(rows, ["source_key", "payload_id"]).select(
        "source_key", "payload_id", *DETECTION_COLUMNS)


def run_fire_detects(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Replace the current detections table from each source key's latest readable payload."""
    return replace_table(current_detections(fire_payloads(spark, tables_dir)),
                         f"{out_dir.rstrip('/')}/fire_detects")


def detections_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and satellite: distinct detections over all payloads and the strongest FRP."""
    rows = detection_rows(spark, tables_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("utc_ts").isNotNull())
    distinct = (rows.groupBy("latitude", "longitude", "utc_ts", "satellite")
                .agg(F.max("frp").alias("frp")))
    return (distinct.groupBy(F.to_date("utc_ts").alias("detect_date"), "satellite")
            .agg(F.count(F.lit(1)).alias("detections"), F.max("frp").alias("max_frp")))


def fire_events(spark: SparkSession, tables_dir: str, degrees: float = 0.02, hours: int = 24) -> DataFrame:
    """Fires as satellites saw them: detections that chains of near and timely neighbours connect.

    Two detections are linked if latitude and longitude each differ by at most ``degrees`` and times by at most
    ``hours``.  Positions are compared in steps of 0.0001 degrees, as they are stored.
    """
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("utc_ts").isNotNull()
    seen = (fire_detects(spark, tables_dir).where(known).groupBy("latitude", "longitude", "utc_ts")
            .agg(F.max(nan_to_null("frp")).alias("frp"))
            .withColumn("second", F.unix_seconds("utc_ts"))
            .withColumn("north", F.round(F.col("latitude") * 10000).cast("long"))
            .withColumn("east", F.round(F.col("longitude") * 10000).cast("long")))
    steps = round(degrees * 10000)
    events = box_clusters(seen, {"second": hours * 3600, "north": steps, "east": steps})
    first = F.min(F.struct("utc_ts", "latitude", "longitude")).alias("first")
    return (events.groupBy("cluster")
            .agg(first, F.max("utc_ts").alias("last_utc"), F.count(F.lit(1)).alias("detections"),
                 F.min("longitude").alias("minx"), F.min("latitude").alias("miny"),
                 F.max("longitude").alias("maxx"), F.max("latitude").alias("maxy"), F.max("frp").alias("max_frp"))
            .select(F.col("first.utc_ts").alias("first_utc"), "first.latitude", "first.longitude", "last_utc", "detections",
                    "minx", "miny", "maxx", "maxy", "max_frp"))


def detect_grid_build(spark: SparkSession, tables_dir: str, degrees: float = 0.05, days: int = 3) -> DataFrame:
    """The detection grid of every day, from the detections: per cell, those of that day and the ``days`` - 1 before.

    A detection counts once, however many payloads report it.  Cells without any have no row.
    """
    seen = (detection_rows(spark, tables_dir).select("latitude", "longitude", "utc_ts")
            .where("latitude is not null and longitude is not null and utc_ts is not null").distinct())
    steps = round(degrees * 10000)
    cell = {name: F.floor(F.round(F.col(c) * 10000).cast("long") / steps) for name, c in (("cell_x", "longitude"), ("cell_y", "latitude"))}
    counted = (seen.select(*[c.alias(name) for name, c in cell.items()], F.explode(F.sequence(
        F.to_date("utc_ts"), F.date_add(F.to_date("utc_ts"), days - 1))).alias("grid_date"))
        .groupBy("grid_date", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("last_72hr")))
    west, south, east, north = [F.round(c * degrees, 4) for c in (
        F.col("cell_x"), F.col("cell_y"), F.col("cell_x") + 1, F.col("cell_y") + 1)]
    return counted.withColumn("geom", G.to_geojson("Polygon", G.box_ring(west, north, east, south)))
