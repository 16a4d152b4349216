"""Fire perimeters: per-piece shapes, dissolved fires, the per-name map table and daily growth.

Attribute work happens first and in the JVM: per-fire maxima, then the
choice of one fire per incident name.  Only the chosen fires' pieces go
through the polygon union, and only their unions are simplified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..operators.perimeters import dissolve
from ..sinks.tables import replace_table
from ..sources.tables import read_table

ATTRIBUTES = ["irwin_id", "incident_name", "incident_type", "cumulative_acres", "cumulative_ha", "last_modified"]


def _pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct perimeter rows with MultiPolygon coordinates parsed from the GeoJSON text."""
    rows = read_table(spark, tables_dir, "fire_perimeters").dropDuplicates()
    return rows.withColumn("_mp", G.multipolygon_from_geojson("geom"))


def perimeter_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each piece promoted to a MultiPolygon in EPSG:4326 with parts, rings, vertices, area and bounds."""
    rows = _pieces(spark, tables_dir)
    b = G.bounds("_mp")
    return rows.select(
        "fire_id", "irwin_id", "last_modified",
        F.when(F.col("_mp").isNotNull(), F.lit("MultiPolygon")).alias("geom_type"),
        F.lit(G.WGS84_SRID).alias("srid"),
        G.part_count("_mp").alias("parts"), G.ring_count("_mp").alias("rings"),
        G.vertex_count("_mp").alias("vertices"), G.multipolygon_area("_mp").alias("area"),
        b["minx"].alias("minx"), b["miny"].alias("miny"), b["maxx"].alias("maxx"), b["maxy"].alias("maxy"))


def _dissolved(pieces: DataFrame, simplified: bool = False) -> DataFrame:
    """fire_id + union coordinates (array form) of the given pieces, also ``simplified`` (``_simple``) if asked for."""
    union = dissolve(pieces.where(F.col("_mp").isNotNull()).select("fire_id", F.to_json("_mp").alias("coords")),
                     ["fire_id"], simplified=simplified)
    columns = {"_union": "coords"} | ({"_simple": "simplified"} if simplified else {})
    return union.select("fire_id", *[F.from_json(c, G.MULTIPOLYGON_TYPE).alias(name) for name, c in columns.items()])


def perimeter_dissolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fire: distinct pieces, area of the union of its pieces and the union's bounds."""
    pieces = _pieces(spark, tables_dir).where(F.col("fire_id").isNotNull())
    counts = pieces.groupBy("fire_id").agg(F.count(F.lit(1)).alias("pieces"))
    union = _dissolved(pieces)
    b = G.bounds("_union")
    return counts.join(union, "fire_id", "left").select(
        "fire_id", "pieces", F.coalesce(G.multipolygon_area("_union"), F.lit(0.0)).alias("union_area"),
        b["minx"].alias("minx"), b["miny"].alias("miny"), b["maxx"].alias("maxx"), b["maxy"].alias("maxy"))


def chosen_fires(pieces: DataFrame) -> DataFrame:
    """Per-fire attribute maxima, then per incident name the fire with the most acres (ties: smallest id)."""
    attrs = pieces.groupBy("fire_id").agg(*[F.max(c).alias(c) for c in ATTRIBUTES])
    order = F.struct(F.col("cumulative_acres").isNull(), -F.col("cumulative_acres"), F.col("fire_id"))
    pick = (attrs.groupBy("incident_name").agg(F.min_by("fire_id", order).alias("fire_id")))
    return attrs.join(pick.select("fire_id"), "fire_id", "left_semi")


def fire_perimeters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dissolved, simplified MultiPolygon per incident name, with the union's bounds, by fire_id."""
    pieces = _pieces(spark, tables_dir).where(F.col("fire_id").isNotNull())
    chosen = chosen_fires(pieces)
    union = _dissolved(pieces.join(chosen.select("fire_id"), "fire_id", "left_semi"), simplified=True)
    b = G.bounds("_union")
    return (chosen.join(union, "fire_id", "left")
            .select("fire_id", *ATTRIBUTES,
                    b["minx"].alias("minx"), b["miny"].alias("miny"), b["maxx"].alias("maxx"),
                    b["maxy"].alias("maxy"),
                    F.when(F.col("_union").isNotNull(), G.to_geojson("MultiPolygon", F.col("_simple"))).alias("geom"))
            .orderBy("fire_id"))


def run_fire_perimeters(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Replace the perimeter map table (a new version swapped in, never an empty interval)."""
    return replace_table(fire_perimeters(spark, tables_dir), f"{out_dir.rstrip('/')}/fire_perimeters")


def perimeter_simplify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dissolved fire simplified with tolerance 0.00001, with vertex counts and areas before and after."""
    pieces = _pieces(spark, tables_dir).where(F.col("fire_id").isNotNull())
    return _dissolved(pieces, simplified=True).select(
        "fire_id",
        G.vertex_count("_union").alias("vertices_before"), G.vertex_count("_simple").alias("vertices_after"),
        G.multipolygon_area("_union").alias("area_before"), G.multipolygon_area("_simple").alias("area_after"),
        G.to_geojson("MultiPolygon", F.col("_simple")).alias("geom"))


def fire_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fire and UTC day: largest acreage, pieces, and growth since the previous day with acreage."""
    rows = (read_table(spark, tables_dir, "fire_perimeters").dropDuplicates()
            .where(F.col("fire_id").isNotNull() & F.col("last_modified").isNotNull()))
    daily = (rows.groupBy("fire_id", F.to_date("last_modified").alias("modified_date"))
             .agg(F.max("cumulative_acres").alias("max_acres"), F.count(F.lit(1)).alias("pieces")))
    earlier = Window.partitionBy("fire_id").orderBy("modified_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("max_acres", ignorenulls=True).over(earlier)
    return daily.select("fire_id", "modified_date", "max_acres", "pieces",
                        (F.col("max_acres") - previous).alias("growth_acres"))
