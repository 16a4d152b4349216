"""Sharding by k-d tree partitioning.

The documents are points in a space of metadata.  A node that must become
several shards is cut across its widest dimension at the weighted median of the
bytes, and so on until every leaf is one shard.  Shards then have nearly equal
bytes, and each holds a narrow range of every dimension.

Medians are found by histograms that Spark adds up: each pass looks closer at
the bin in which the median lies.  The driver sees bins, never documents.
Documents with the same text have the same metadata, so they share a shard,
unless a single point is too heavy for a fair cut.  Then the node is cut at that
point: only the documents exactly there are dealt to both sides, by a hash of
their row, in the share that evens out the sides.

Only built-in Spark functions run here.  Null text has no bytes; one byte a
document is added for its end.  An empty table gives no shards.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bucket_count, documents, running_total, staged

SHARDS = 8
BINS = 1024
TOLERANCE = 0.002
UNFAIR = 0.05
_SPREAD = 1 << 31


class Cut(NamedTuple):
    """The last ``value`` of ``dim`` left of a cut, and how far the left part is from its share of the bytes.

    If no cut is fair, ``heavy`` is the dimension and value that holds too many bytes, with the shares below and at it.
    """

    dim: str
    value: int
    off: float
    heavy: tuple[str, int, float, float] | None


def _histogram(points: DataFrame, dims: list[str], spans: dict[tuple[int, str], tuple[int, int]]) -> dict:
    """Bytes by node, dimension and bin; each node's dimension is binned over its own span."""
    spark = points.sparkSession
    table = spark.createDataFrame([(n, d, lo, hi) for (n, d), (lo, hi) in spans.items()],
                                  "cut_node int, dim string, lo long, hi long")
    values = points.select("node", "size", F.explode(F.create_map(*[x for d in dims for x in (F.lit(d), F.col(d))]))
                           .alias("dim", "value"))
    binned = (values.join(F.broadcast(table), (values["node"] == table["cut_node"]) & (values["dim"] == table["dim"]))
              .where("value between lo and hi")
              .select("node", table["dim"], F.expr(f"(value - lo) div greatest(1, ((hi - lo) div {BINS}) + 1)").alias("bin"), "size"))
    out: dict = {}
    for node, dim, at, size in binned.groupBy("node", "dim", "bin").agg(F.sum("size")).collect():
        out.setdefault((node, dim), {})[at] = size
    return out


def _cuts(points: DataFrame, dims: list[str], nodes: dict[int, float]) -> dict[int, Cut]:
    """The best cut of each node along a single dimension.

    ``nodes`` gives the share of bytes wanted left.  The widest dimension with a fair cut wins, or else the fairest.
    """
    stats = points.groupBy("node").agg(F.sum("size"), *[f(d) for d in dims for f in (F.min, F.max)]).collect()
    whole = {d: max(1, max(s[3 + 2 * i] for s in stats) - min(s[2 + 2 * i] for s in stats)) for i, d in enumerate(dims)}
    stats = {s[0]: s for s in stats if s[0] in nodes}
    spans = {(n, d): (s[2 + 2 * i], s[3 + 2 * i]) for n, s in stats.items() for i, d in enumerate(dims)}
    widths = {(n, d): (hi - lo) / whole[d] for (n, d), (lo, hi) in spans.items()}
    below = dict.fromkeys(spans, 0)
    best: dict[tuple[int, str], tuple[float, int]] = {}
    middle: dict[tuple[int, str], tuple[float, int, float]] = {}  # bytes at the value that the goal falls on, the value, bytes below
    while spans:
        found = _histogram(points, dims, spans)
        closer = {}
        for key, (lo, hi) in spans.items():
            total, goal = stats[key[0]][1], stats[key[0]][1] * nodes[key[0]]
            step = max(1, (hi - lo) // BINS + 1)
            left = below[key]
            for at in sorted(found.get(key, {})):
                weight = found[key][at]
                start = lo + at * step
                for value, bytes_left in ((start - 1, left), (start + step - 1, left + weight)):
                    best[key] = min(best.get(key, (9.0, 0)), (abs(bytes_left - goal) / total, value))
                if left + weight >= goal:
                    middle[key] = (weight / total, start, left / total)
                    if step > 1 and best[key][0] > TOLERANCE:
                        closer[key], below[key] = (start, min(hi, start + step - 1)), left
                    break
                left += weight
        spans = closer
    chosen = {}
    for n in nodes:
        fair = [d for d in dims if best[n, d][0] <= TOLERANCE]
        dim = max(fair, key=lambda d: widths[n, d]) if fair else min(dims, key=lambda d: best[n, d][0])
        heavy = None
        if best[n, dim][0] > TOLERANCE:
            at = min(dims, key=lambda d: middle[n, d][0])
            heavy = (at, middle[n, at][1], middle[n, at][2], middle[n, at][0])
        chosen[n] = Cut(dim, best[n, dim][1], best[n, dim][0], heavy)
    return chosen


def _right_sides(points: DataFrame, dims: list[str], nodes: dict[int, float], weights: dict[int, float],
                 fixed: int = 0) -> dict[int, tuple[Column, float]]:
    """For each node: what holds for the rows right of its cut, and how far the left part is from its share.

    Where a value is too heavy, the rows with that value are cut along the other dimensions, and those that agree
    in all of them by the hash of their row.  ``weights`` are the shares that ``points`` have of their whole nodes,
    ``fixed`` is the number of dimensions in which they agree.
    """
    last = fixed == len(dims)
    cuts = _cuts(points, ["_hash"] if last else dims, nodes)
    sides = {n: (F.col(cut.dim) > cut.value, cut.off) for n, cut in cuts.items()}
    heavy = {n: cut.heavy for n, cut in cuts.items() if cut.heavy and cut.off * weights[n] > UNFAIR}
    if heavy and not last:
        there = reduce(or_, [(F.col("node") == n) & (F.col(dim) == value) for n, (dim, value, _, _) in heavy.items()])
        goals = {n: (nodes[n] - below) / at for n, (_, _, below, at) in heavy.items()}
        inner = _right_sides(points.where(there), dims, goals, {n: weights[n] * h[3] for n, h in heavy.items()}, fixed + 1)
        for n, (right, off) in inner.items():
            dim, value, _, at = heavy[n]
            if off * at < sides[n][1]:
                sides[n] = ((F.col(dim) > value) | ((F.col(dim) == value) & right), off * at)
    return sides


def split(points: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``points``: ``row`` (unique), ``size`` and the whole-number columns ``dims``."""
    points = points.withColumn("node", F.lit(0)).withColumn("_hash", F.pmod(F.xxhash64("row"), F.lit(_SPREAD)))
    open_nodes = {0: shards} if shards > 1 and points.head(1) else {}
    while open_nodes:  # a node is named by its first shard
        halves = {n: k // 2 for n, k in open_nodes.items()}
        sides = _right_sides(points, dims, {n: halves[n] / k for n, k in open_nodes.items()}, dict.fromkeys(open_nodes, 1.0))
        moved: Column = F.col("node")
        for n, (right, _) in sides.items():
            moved = F.when((F.col("node") == n) & right, n + halves[n]).otherwise(moved)
        points = points.withColumn("node", moved)
        open_nodes = {m: k for n, total in open_nodes.items()
                      for m, k in ((n, halves[n]), (n + halves[n], total - halves[n])) if k > 1}
    return points.withColumnRenamed("node", "shard").drop("_hash")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the gapless place in the shard, of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
                  .withColumn("row", F.monotonically_increasing_id()), "shard-sizes")
    placed = split(rows, ["size", "text_crc32"], shards)
    return running_total(placed, "shard", "row", F.lit(1), "slot", bucket_count(rows.count())).drop("row")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among eight of nearly equal bytes."""
    return (shard_documents(documents(spark, tables_dir))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
