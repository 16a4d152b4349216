"""Smoke outlooks: the newest published revision per collection, as polygons and GeoJSON.

The newest published revision is chosen first and only then tested for
being current, so an older revision never stands in for a stale newer one,
and a newer unpublished draft is ignored.  The choice is a grouped
``max_by`` (partial aggregation, no window), so one collection with many
revisions costs no more than many collections with few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import iso_z
from ..operators.ranking import global_row_number
from ..sinks.tables import replace_table
from ..sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2025, 7, 20, 18, 0, 0)
FORECAST_ZONE = "America/Denver"
COORD_DECIMALS = 6


def _as_of_lit(as_of):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def newest_published(forecasts: DataFrame) -> DataFrame:
    """Each collection's published revision with the largest objectid, plus its revision count."""
    published = forecasts.where(F.col("publication_time").isNotNull())
    return (published.groupBy("collection_id")
            .agg(F.max_by(F.struct(*[c for c in forecasts.columns if c != "collection_id"]),
                          F.col("objectid")).alias("r"),
                 F.count(F.lit(1)).alias("revisions"))
            .select("collection_id", "r.*", "revisions"))


def is_current(forecast_date, as_of) -> "F.Column":
    """Forecast date on or after the day before ``as_of``'s calendar date in US Mountain time."""
    local_day = F.to_date(F.from_utc_timestamp(_as_of_lit(as_of), FORECAST_ZONE))
    return F.try_to_date(forecast_date, "yyyyMMdd") >= F.date_sub(local_day, 1)


def forecast_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest published revision per collection, its revision count and newer drafts."""
    forecasts = read_table(spark, tables_dir, "forecasts")
    newest = newest_published(forecasts)
    drafts = (forecasts.where(F.col("publication_time").isNull())
              .select("collection_id", F.col("objectid").alias("_draft_id")))
    later = (drafts.join(newest.select("collection_id", F.col("objectid").alias("_chosen")), "collection_id")
             .where(F.col("_draft_id") > F.col("_chosen"))
             .groupBy("collection_id").agg(F.count(F.lit(1)).alias("drafts_after")))
    return (newest.join(later, "collection_id", "left")
            .select("collection_id", "objectid", "forecast_date", "publication_time", "revisions",
                    F.coalesce("drafts_after", F.lit(0)).cast("long").alias("drafts_after")))


def current_revisions(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    newest = newest_published(read_table(spark, tables_dir, "forecasts"))
    return newest.where(is_current(F.col("forecast_date"), as_of))


def active_forecasts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Collections whose newest published revision is still current at ``as_of``."""
    return current_revisions(spark, tables_dir, as_of).select(
        "collection_id", "objectid", F.try_to_date("forecast_date", "yyyyMMdd").alias("forecast_date"),
        "display_name", "author_name")


def _outlook_rows(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    active = current_revisions(spark, tables_dir, as_of)
    coords = G.round_coords(F.array(G.box_ring("west", "north", "east", "south")), COORD_DECIMALS)
    shaped = active.select(
        F.col("collection_id").alias("outlook_path"),
        F.date_format(F.try_to_date("forecast_date", "yyyyMMdd"), "MM/dd/yyyy").alias("forecast_date_str"),
        F.col("author_name").alias("author"),
        F.col("display_name").alias("region_title"),
        F.col("creation_time").alias("create_date_utc"),
        coords.alias("_coords"))
    ring = F.col("_coords")[0][0]
    area = F.abs(ring[1][0] - ring[0][0]) * F.abs(ring[0][1] - ring[2][1])
    return shaped.select(
        "outlook_path", "forecast_date_str", "author", "region_title", "create_date_utc",
        F.when(F.col("_coords")[0].isNotNull(), area).alias("area"),
        F.when(F.col("_coords")[0].isNotNull(), G.to_geojson("Polygon", F.col("_coords")[0])).alias("geom"),
        F.col("_coords")[0].alias("_polygon"))


def outlooks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active outlooks as bounding-box polygons (GeoJSON, 6 decimals), largest area first."""
    return (_outlook_rows(spark, tables_dir, as_of).drop("_polygon")
            .orderBy(F.desc_nulls_last("area"), F.col("outlook_path")))


def outlook_feature_collection(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: the active outlooks folded into a GeoJSON FeatureCollection document.

    The fold is one global aggregate: its size is bounded by the number of
    forecast collections, not by the revision history.
    """
    rows = _outlook_rows(spark, tables_dir, as_of)
    props = F.struct(F.col("outlook_path"), F.col("forecast_date_str").alias("forecast_date"),
                     F.col("author"), F.col("region_title"), iso_z("create_date_utc").alias("create_date_utc"))
    geometry = F.when(F.col("_polygon").isNotNull(), G.to_geojson("Polygon", F.col("_polygon")))
    # unknown properties are left out, but a feature without a geometry says so
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.coalesce(geometry, F.lit("null")),
                       F.lit(',"properties":'), F.to_json(props), F.lit("}"))
    return (rows.select(feature.alias("f"))
            .agg(F.count(F.lit(1)).alias("feature_count"),
                 F.array_join(F.array_sort(F.collect_list("f")), ",").alias("_body"))
            .select("feature_count",
                    F.concat(F.lit('{"type":"FeatureCollection","features":['), F.coalesce("_body", F.lit("")),
                             F.lit("]}")).alias("feature_collection")))


def outlook_areas(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active outlooks ranked 1..n by box area, largest first, ties by outlook_path."""
    rows = _outlook_rows(spark, tables_dir, as_of).where(F.col("area").isNotNull()).select("outlook_path", "area")
    return global_row_number(rows, [F.desc("area"), F.asc("outlook_path")], "area_rank")


def run_outlooks(spark: SparkSession, tables_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> dict[str, str]:
    """Replace the outlook polygon table and publish the FeatureCollection as one UTF-8 object."""
    out = out_dir.rstrip("/")
    table = replace_table(outlooks(spark, tables_dir, as_of), f"{out}/outlooks")
    doc = replace_table(outlook_feature_collection(spark, tables_dir, as_of).select("feature_collection")
                        .coalesce(1), f"{out}/outlooks_geojson", fmt="text")
    return {"outlooks": table, "feature_collection": doc}
