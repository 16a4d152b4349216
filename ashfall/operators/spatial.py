"""Joins of points with the boxes and shapes that hold them.

Space is cut into square cells.  A box is sent to every cell that it touches
and a point to its own, so points only meet what lies near them, in an
ordinary equi-join that Spark can spread and split.  The side that is copied to
several cells becomes larger than Spark's estimate of it, so these joins ask for a
merge join and never send it whole to the driver and every executor.  Distances on the
globe use cubes in space instead, so that poles and the date line are nothing special.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G

BOX = ["minx", "miny", "maxx", "maxy"]
EARTH_KM = 6371.0


def _index(value: str, limit: float, size: float) -> Column:
    """Cell number along one axis; positions off the map fall into its outermost cells."""
    return F.floor(F.least(F.greatest(F.col(value), F.lit(-limit)), F.lit(limit)) / F.lit(size))


def known_position() -> Column:
    """True where latitude and longitude are both numbers."""
    return F.coalesce(~F.isnan("latitude") & ~F.isnan("longitude") & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull(), F.lit(False))


def cells(size: float) -> dict[str, Column]:
    """The square cell of ``size`` degrees that holds a position (latitude, longitude)."""
    return {"_x": _index("longitude", 180.0, size), "_y": _index("latitude", 90.0, size)}


def points_near_boxes(points: DataFrame, boxes: DataFrame, on: list[str] | None = None, size: float = 1.0) -> DataFrame:
    """Every pair of a point and a box that touches the point's cell; see ``points_in_boxes``."""
    usable = F.lit(True)
    for c in BOX:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    xs = F.sequence(_index("minx", 180.0, size), _index("maxx", 180.0, size))
    ys = F.sequence(_index("miny", 90.0, size), _index("maxy", 90.0, size))
    tiles = (boxes.where(usable & (F.col("minx") <= F.col("maxx")) & (F.col("miny") <= F.col("maxy")))
             .withColumn("_x", F.explode(xs)).withColumn("_y", F.explode(ys)))
    return points.where(known_position()).withColumns(cells(size)).join(tiles.hint("merge"), ["_x", "_y", *(on or [])]).drop("_x", "_y")


def points_in_boxes(points: DataFrame, boxes: DataFrame, on: list[str] | None = None, size: float = 1.0) -> DataFrame:
    """Every pair of a point (latitude, longitude) and a box (minx, miny, maxx, maxy) around it, edges included.

    ``on`` names further columns in which both sides must be equal; ``size`` is the cell width in
    degrees.  Points and boxes with a null or NaN number match nothing.
    """
    return points_near_boxes(points, boxes, on, size).where(
        F.col("longitude").between(F.col("minx"), F.col("maxx")) & F.col("latitude").between(F.col("miny"), F.col("maxy")))


def points_in_shapes(points: DataFrame, shapes: DataFrame, on: list[str] | None = None, size: float = 1.0) -> DataFrame:
    """Every pair of a point and a shape (``coords``: MultiPolygon coordinates) that contains it."""
    bounded = shapes.select("*", *[c.alias(name) for name, c in G.bounds("coords").items()], G.edges("coords").alias("_edges"))
    return (points_in_boxes(points, bounded.drop("coords"), on, size)
            .where(G.edges_contain("_edges", "longitude", "latitude")).drop("_edges", *BOX))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance on a sphere of the earth's mean radius."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = (F.pow(F.sin((b - a) / 2), 2)
            + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2))
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cube(size: float) -> list[Column]:
    """The cube of edge ``size`` km that holds a position, counted from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(F.lit(EARTH_KM / size) * x) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def points_within(left: DataFrame, right: DataFrame, max_km: float, on: list[str] | None = None) -> DataFrame:
    """Every pair of positions at most ``max_km`` apart, with ``distance_km``; all other columns of both sides stay.

    Both sides have ``latitude`` and ``longitude``; the right one's come back as ``near_latitude`` and ``near_longitude``.
    ``on`` names columns in which both must be equal.  Each row of ``right`` goes to the 27 cubes around it, so the
    smaller side belongs there.  Unknown positions match nothing.
    """
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    size = max_km * 1.000001 + 1e-6  # a straight line is no longer than the arc, give or take rounding
    names = ["_x", "_y", "_z"]
    placed = left.where(known_position() & finite).withColumns(dict(zip(names, _cube(size))))
    around = right.where(known_position() & finite).withColumns(dict(zip(names, _cube(size))))
    for c in names:
        around = around.withColumn(c, F.explode(F.array(*[F.col(c) + i for i in (-1, 0, 1)])))
    around = around.withColumnsRenamed({"latitude": "near_latitude", "longitude": "near_longitude"})
    return (placed.join(around.hint("merge"), [*names, *(on or [])]).drop(*names)
            .withColumn("distance_km", great_circle_km("latitude", "longitude", "near_latitude", "near_longitude"))
            .where(F.col("distance_km") <= max_km))
