"""Planar geometry as plain Spark expressions.

A polygonal geometry is held as MultiPolygon coordinates,
``array<array<array<array<double>>>>``: polygons, rings, vertices, ``[x, y]``.
The first ring of a polygon is its shell and the rest are holes.  Area,
bounds, vertex counts, equality and GeoJSON output are then higher-order
functions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

WGS84_SRID = 4326

RING_TYPE = "array<array<double>>"
POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


def geojson_header(text) -> Column:
    """Parse only ``type`` and the raw ``coordinates`` text of a GeoJSON geometry."""
    return F.from_json(col_of(text), "type string, coordinates string")


def multipolygon_coords(geom_type, coords_text) -> Column:
    """MultiPolygon coordinates from a Polygon or MultiPolygon type and its coordinates text."""
    t = col_of(geom_type)
    txt = col_of(coords_text)
    return (F.when(t == "Polygon", F.array(F.from_json(txt, POLYGON_TYPE)))
            .when(t == "MultiPolygon", F.from_json(txt, MULTIPOLYGON_TYPE)))


def multipolygon_from_geojson(text) -> Column:
    """GeoJSON Polygon or MultiPolygon text to MultiPolygon coordinates (null otherwise)."""
    h = geojson_header(text)
    return multipolygon_coords(h["type"], h["coordinates"])


def ring_signed_area(ring) -> Column:
    """Shoelace sum of one ring (closing edge included), positive when counter-clockwise."""
    r = col_of(ring)
    n = F.size(r)
    twice = F.aggregate(
        F.sequence(F.lit(0), n - 1), F.lit(0.0),
        lambda acc, i: acc + r[i][0] * r[F.pmod(i + 1, n)][1] - r[F.pmod(i + 1, n)][0] * r[i][1])
    return F.when(n >= 3, twice / 2.0).otherwise(F.lit(0.0))


def polygon_area(polygon) -> Column:
    """Area of one polygon: its shell minus its holes."""
    p = col_of(polygon)
    areas = F.transform(p, lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring)))
                        .otherwise(-F.abs(ring_signed_area(ring))))
    return F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)


def multipolygon_area(coords) -> Column:
    """Planar area in square coordinate units, summed over parts."""
    return F.aggregate(F.transform(col_of(coords), polygon_area), F.lit(0.0), lambda acc, a: acc + a)


def all_vertices(coords) -> Column:
    return F.flatten(F.flatten(col_of(coords)))


def vertex_count(coords) -> Column:
    return F.size(all_vertices(coords)).cast("int")


def ring_count(coords) -> Column:
    return F.aggregate(F.transform(col_of(coords), lambda p: F.size(p)), F.lit(0), lambda a, b: a + b).cast("int")


def part_count(coords) -> Column:
    return F.size(col_of(coords)).cast("int")


def bounds(coords) -> dict[str, Column]:
    """minx, miny, maxx, maxy over every vertex."""
    v = all_vertices(coords)
    xs = F.transform(v, lambda p: p[0])
    ys = F.transform(v, lambda p: p[1])
    return {"minx": F.array_min(xs), "miny": F.array_min(ys),
            "maxx": F.array_max(xs), "maxy": F.array_max(ys)}


def ring_edges(ring) -> Column:
    """The edges of a ring, closing edge included, from (ax, ay) to (bx, by); null below three vertices."""
    r = col_of(ring)
    n = F.size(r)

    def edge(v: Column, i: Column) -> Column:
        following = r[F.pmod(i + 1, n)]
        return F.named_struct(F.lit("ax"), v[0], F.lit("ay"), v[1], F.lit("bx"), following[0], F.lit("by"), following[1])

    return F.transform(F.when(n >= 3, r), edge)


def edges(coords) -> Column:
    """``ring_edges`` of every ring of a MultiPolygon: worked out once, they make ``edges_contain`` cheap for many points."""
    return F.transform(col_of(coords), lambda p: F.transform(p, ring_edges))


def edges_contain(polygons, x, y) -> Column:
    """True if some polygon, given by its ``edges``, has the point inside its shell and in none of its holes.

    Even-odd rule: a ray from the point crosses the ring an odd number of times.
    """
    x, y = col_of(x), col_of(y)

    def crossed(e: Column) -> Column:
        side = (e["bx"] - e["ax"]) * (y - e["ay"]) - (x - e["ax"]) * (e["by"] - e["ay"])
        return ((e["ay"] > y) != (e["by"] > y)) & ((side > 0) == (e["by"] > e["ay"]))

    def inside(ring: Column) -> Column:
        return F.coalesce(F.size(F.filter(ring, crossed)) % 2 == 1, F.lit(False))

    return F.exists(col_of(polygons), lambda p: inside(F.get(p, F.lit(0)))
                    & ~F.exists(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), inside))


def edges_cross_box(polygons, west, south, east, north) -> Column:
    """True if an edge (see ``edges``) touches the box; if none does, all of the box is inside or all of it is outside."""
    w, s, e, n = (col_of(c) for c in (west, south, east, north))

    def touches(edge: Column) -> Column:
        ax, ay, dx, dy = edge["ax"], edge["ay"], edge["bx"] - edge["ax"], edge["by"] - edge["ay"]
        # the box lies on one side of the line if its centre is farther off than its corners reach
        off = F.abs(dx * ((s + n) / 2 - ay) - dy * ((w + e) / 2 - ax))
        reach = F.abs(dx) * (n - s) / 2 + F.abs(dy) * (e - w) / 2
        return ((F.least(ax, edge["bx"]) <= e) & (F.greatest(ax, edge["bx"]) >= w) & (F.least(ay, edge["by"]) <= n)
                & (F.greatest(ay, edge["by"]) >= s) & (off <= reach * 1.000001 + 1e-12))

    return F.exists(F.flatten(F.flatten(col_of(polygons))), touches)


def point_geojson(longitude, latitude) -> Column:
    """GeoJSON Point text; null if a coordinate is null or NaN."""
    x, y = col_of(longitude), col_of(latitude)
    known = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    return F.when(known, to_geojson("Point", F.array(x, y)))


def round_coords(coords, places: int) -> Column:
    """Round every ordinate half away from zero to ``places`` decimals."""
    return F.transform(col_of(coords), lambda p: F.transform(
        p, lambda r: F.transform(r, lambda v: F.transform(v, lambda x: F.round(x, places)))))


def to_geojson(geom_type: str, coords) -> Column:
    """GeoJSON text of a geometry given its type name and nested coordinates."""
    return F.to_json(F.struct(F.lit(geom_type).alias("type"), col_of(coords).alias("coordinates")))


def box_ring(west, north, east, south) -> Column:
    """Polygon coordinates of a bounding box: (W N), (E N), (E S), (W S), (W N); null if a bound is null."""
    w, n, e, s = (col_of(x) for x in (west, north, east, south))
    ring = F.array(F.array(w, n), F.array(e, n), F.array(e, s), F.array(w, s), F.array(w, n))
    return F.when(w.isNotNull() & n.isNotNull() & e.isNotNull() & s.isNotNull(), F.array(ring))
