"""Clusters of points that are linked by closeness in every dimension.

Space is cut into cells as wide as the reach of a link.  Points of one cell are
then always linked, so a cell is one node however many points it holds.  Two
neighbouring cells are linked if any of their points are.  Only the dimensions in
which the cells differ can keep them apart, so each cell offers its neighbour
just the outermost points in those: one point across a face, one row of them
across an edge.  No pairs of points within a cell are ever formed.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components

#: Bits of a cell's number in each dimension; together they fill a long.
BITS = (23, 20, 20)


def _node(cell: list[Column]) -> Column:
    number = F.lit(0).cast("long")
    for index, bits in zip(cell, BITS):
        number = F.shiftleft(number, bits) + (index + F.lit(1 << bits - 1))
    return number


def box_clusters(points: DataFrame, reach: dict[str, int]) -> DataFrame:
    """Add ``cluster``, equal for points that a chain of links connects.

    ``reach`` names three whole-number columns without nulls and how far apart two linked points may be in each.
    The first may span 8 million times its reach, the others a million times.
    """
    names, widths = list(reach), list(reach.values())
    cell = [F.floor(F.col(n) / w) for n, w in zip(names, widths)]
    celled = points.withColumn("_cell", F.array(*cell))
    sides = []
    for number, offset in enumerate(o for o in product((-1, 0, 1), repeat=3) if o > (0, 0, 0)):
        apart = [i for i in range(3) if offset[i]]
        last = apart[-1]
        others = [F.col(names[i]).cast("long") if i in apart[:-1] else F.lit(0).cast("long") for i in range(2)]
        outward = (F.col(names[last]) * offset[last]).cast("long")
        for far in (False, True):  # the cell itself, and the neighbour that it meets at this offset
            base = [F.col("_cell")[i] - (offset[i] if far else 0) for i in range(3)]
            sides.append(F.struct(
                F.lit(number).alias("way"), F.lit(far).alias("far"), _node(base).alias("meets"),
                others[0].alias("u"), others[1].alias("v"), F.when(F.lit(far), -outward).otherwise(outward).alias("outward"),
                F.lit(widths[last]).cast("long").alias("reach")))
    offered = (celled.select(_node([F.col("_cell")[i] for i in range(3)]).alias("node"), F.explode(F.array(*sides)).alias("s"))
               .select("node", "s.*").groupBy("way", "far", "meets", "node", "u", "v", "reach").agg(F.max("outward").alias("outward")))
    near, far = offered.where("not far"), offered.where("far").toDF(*[f"far_{c}" for c in offered.columns])
    links = near.join(far, F.expr("way = far_way and meets = far_meets")).where(
        (F.abs(F.col("u") - F.col("far_u")) <= widths[0]) & (F.abs(F.col("v") - F.col("far_v")) <= widths[1])
        & (-F.col("far_outward") - F.col("outward") <= F.col("reach")))
    linked = components(links.select(F.col("node").alias("a"), F.col("far_node").alias("b")).distinct())
    own = points.withColumn("_node", _node(cell))
    return own.join(linked, F.expr("_node = node"), "left").select(*points.columns, F.coalesce("component", "_node").alias("cluster"))
