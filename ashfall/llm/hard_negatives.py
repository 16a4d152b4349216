"""Hard negatives by largest inner product, found exactly with cover trees.

Candidates get one more component that makes all of them equally long.  Then the
nearest candidates of an anchor are those with the largest inner product, and
distance bounds are bounds on inner products.

The candidates are dealt to the nearest of a few pivots, which are the top level
of one cover tree, and each pivot's share is cut into blocks.  Every block is a
cover tree of its own: a node's points lie within its covering radius, which
shrinks from level to level.  An anchor descends from the most promising nodes
on.  It skips nodes whose bounds miss all its score windows or cannot reach its
k-th best result there; the points of the leaves it reaches are scored exactly.

1. Positives: the anchor's best rows of its own label, first among its own
   pivot's rows, then wherever a better one can be.
2. Negatives: for each positive, the best rows of other labels with scores in a
   window below the positive's.

Pivots are chosen from at most ``SAMPLE`` rows; every row is indexed.  Rows with a
null id, label or vector, a component that is null or not finite, or another
length than most take no part.  Rows that share an id count as one, the smallest
by label and vector.  Scores are exact up to 2 ** 53.  Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import staged

SAMPLE = 8192
MOST_PIVOTS = 256
BLOCK = 4096
ANCHORS = 1024
LEAF = 24
BASE = 1.3  # a level's covering radius, compared with that of the next
AT_ONCE = 48
FOUND = "anchor long, key long, other long, score double"


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offset = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offset, offset))


def net(points: np.ndarray, radius: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres among ``points`` that cover them within ``radius``, each point's nearest centre, and how far it is.

    The first point is always a centre; each next one is the point farthest from those before.
    """
    centres, own = [0], np.zeros(len(points), dtype=np.int64)
    far = _distances(points, points[0])
    while far.max() > radius and len(centres) != most:
        new = int(far.argmax())
        away = _distances(points, points[new])
        nearer = away < far
        own[nearer], far[nearer] = len(centres), away[nearer]
        centres.append(new)
    return np.array(centres), own, far


class CoverTree:
    """Cover tree as arrays: a node's children, like its points, follow each other."""

    def __init__(self, points: np.ndarray):
        order, nodes = np.arange(len(points)), [[0, len(points), 0, 0]]  # begin, end, first child, end of children
        centres, radii = [points[0]], [_distances(points, points[0]).max()]
        at = 0
        while at < len(nodes):
            begin, end = nodes[at][:2]
            if end - begin > LEAF and radii[at] > 0:
                own_points = order[begin:end].copy()
                chosen, own, far = net(points[own_points], radii[at] / BASE)
                sort = np.argsort(own, kind="stable")
                order[begin:end] = own_points[sort]
                ends = np.cumsum(np.bincount(own))
                starts = np.concatenate(([0], ends[:-1]))
                nodes[at][2:] = len(nodes), len(nodes) + len(chosen)
                nodes += [[begin + a, begin + b, 0, 0] for a, b in zip(starts.tolist(), ends.tolist())]
                radii += np.maximum.reduceat(far[sort], starts).tolist()
                centres += list(points[own_points[chosen]])
            at += 1
        self.order, self.nodes = order, np.array(nodes)
        self.centres, self.radii = np.array(centres), np.array(radii)


def _bounds(anchor: np.ndarray, length: float, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product an anchor can have with points around the centres.

    ``length`` is that of all candidates after their norms were evened out, so distance and product tell the same.
    """
    square = anchor @ anchor + length ** 2
    away = np.sqrt(np.maximum(square - 2 * (centres[:, :-1] @ anchor), 0))
    slack = 1e-9 * square + 1e-9
    return (square - (away + radii) ** 2) / 2 - slack, (square - np.maximum(away - radii, 0) ** 2) / 2 + slack


def _even(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that makes them all ``length`` long."""
    return np.column_stack((vectors, np.sqrt(np.maximum(length ** 2 - (vectors * vectors).sum(axis=1), 0))))


def _best_in_windows(tree: CoverTree, vectors, ids, labels, length, anchor, anchor_id, label, same, low, high, k):
    """The ``k`` best rows in each score window, as arrays of window, id and score."""
    reached = low.copy()  # from here on a score matters to the window
    scores, members = np.empty(0), np.empty(0, dtype=np.int64)
    frontier, top = np.array([0]), np.array([np.inf])
    bottom = np.array([-np.inf])
    while len(frontier):
        wanted = ((top[:, None] >= reached) & (bottom[:, None] <= high)).any(axis=1)
        frontier, top, bottom = frontier[wanted], top[wanted], bottom[wanted]
        best = np.argsort(-top)  # the most promising nodes first
        now, later = best[:AT_ONCE], best[AT_ONCE:]
        nodes = tree.nodes[frontier[now]]
        frontier, top, bottom = frontier[later], top[later], bottom[later]
        inner = nodes[:, 3] > 0
        leaves = nodes[~inner]
        if len(leaves):
            rows = tree.order[np.concatenate([np.arange(a, b) for a, b in leaves[:, :2].tolist()])]
            rows = rows[((labels[rows] == label) == same) & (ids[rows] != anchor_id)]
            members = np.concatenate((members, rows))
            scores = np.concatenate((scores, vectors[rows] @ anchor))
            for w in range(len(low)):
                hits = scores[(scores >= low[w]) & (scores <= high[w])]
                if len(hits) >= k:
                    reached[w] = np.partition(hits, -k)[-k]
        if inner.any():
            children = np.concatenate([np.arange(a, b) for a, b in nodes[inner, 2:].tolist()])
            least, most = _bounds(anchor, length, tree.centres[children], tree.radii[children])
            frontier, top, bottom = np.concatenate((frontier, children)), np.concatenate((top, most)), np.concatenate((bottom, least))
    out = []
    for w in range(len(low)):
        hits = np.flatnonzero((scores >= reached[w]) & (scores <= high[w]))
        hits = hits[np.lexsort((ids[members[hits]], -scores[hits]))[:k]]
        out.append((np.full(len(hits), w), ids[members[hits]], scores[hits]))
    return [np.concatenate(c) for c in zip(*out)]


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _searcher(length: float, k: int, same: bool):
    """For one block and some anchors: the best rows in each anchor's windows there."""
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if len(asked) and len(block):
            vectors = _numbers(block["vector"])
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            tree = CoverTree(_even(vectors, length))
            for anchor_id, label, anchor, windows in zip(asked["id"].to_pylist(), asked["label"].to_pylist(),
                                                         _numbers(asked["vector"]), asked["windows"].to_pylist()):
                low, high = np.array([w["low"] for w in windows]), np.array([w["high"] for w in windows])
                window, other, score = _best_in_windows(tree, vectors, ids, labels, length, anchor, anchor_id, label, same, low, high, k)
                keys = np.array([w["key"] for w in windows], dtype=np.int64)
                parts.append((np.full(len(other), anchor_id), keys[window], other, score))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0)] * 4
        return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)),
                         pa.array(columns[2].astype(np.int64)), pa.array(columns[3].astype(np.float64))],
                        names=["anchor", "key", "other", "score"])

    return search


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers, as doubles) of the rows that take part."""
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(scale * x).cast("double"))
    rows = (vectors.where("id is not null and label is not null and size(vector) > 0")
            .where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)))
            .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low_percent: int = 30, high_percent: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives of ``vectors`` (id, label, vector) for every anchor and each of its ``positives`` best rows of its label.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.  Components are scaled and
    rounded down; a negative scores from ``low_percent`` to ``high_percent`` of the positive.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = staged(usable(vectors, scale), "mined-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("longest")).first()
    if not size.n:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    length = math.sqrt(size.longest)
    sample = _even(np.stack([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]), length)
    pivots = sample[net(sample, 0.0, min(MOST_PIVOTS, -(-size.n // BLOCK)))[0]]

    @F.arrow_udf("struct<pivot: int, far: double>")
    def nearest_pivot(column: pa.Array) -> pa.Array:
        points = _even(_numbers(pa.chunked_array([column])), length) if len(column) else np.empty((0, pivots.shape[1]))
        away = np.stack([_distances(points, p) for p in pivots], axis=1)
        return pa.StructArray.from_arrays([pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1) if len(away) else np.empty(0))],
                                          names=["pivot", "far"])

    rows = staged(rows.withColumn("p", nearest_pivot("vector")).select("id", "label", "vector", "p.*"), "pivot-vectors")
    shares = rows.groupBy("pivot").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("n")).orderBy("pivot").collect()
    known = [s.pivot for s in shares]
    radii, blocks = np.array([s.radius for s in shares]), [-(-s.n // BLOCK) for s in shares]
    count_of = F.create_map(*[F.lit(x) for pair in zip(known, blocks) for x in pair])
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), count_of[F.col("pivot")]).cast("int"))

    @F.arrow_udf("array<struct<pivot: int, block: int>>")
    def visits(anchors: pa.Array, windows: pa.Array) -> pa.Array:
        out = []
        for anchor, wanted in zip(anchors, windows.to_pylist()):
            least, most = _bounds(np.array(anchor.as_py()), length, pivots[known], radii)
            near = [i for i in range(len(known)) if any(most[i] >= w["low"] and least[i] <= w["high"] for w in wanted)]
            out.append([{"pivot": known[i], "block": b} for i in near for b in range(blocks[i])])
        return pa.array(out, pa.list_(pa.struct([("pivot", pa.int32()), ("block", pa.int32())])))

    def search(asked: DataFrame, k: int, same: bool) -> DataFrame:
        """``asked``: id, label, vector, windows, pivot and block."""
        turns = asked.groupBy("pivot", "block").agg(F.ceil(F.count(F.lit(1)) / ANCHORS).cast("int").alias("turns"))
        asked = asked.join(turns, ["pivot", "block"]).withColumn("turn", F.pmod(F.xxhash64("id"), "turns").cast("int")).drop("turns")
        own = (dealt.select("pivot", "block", "id", "label", "vector").join(turns, ["pivot", "block"])
               .withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)"))).drop("turns"))
        own = own.toDF(*own.columns)
        keys = ["pivot", "block", "turn"]
        return asked.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInArrow(_searcher(length, k, same), FOUND)

    def window(low: Column, high: Column, key: Column) -> Column:
        return F.struct(key.cast("long").alias("key"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "other")
    anchors = staged(rows.where(is_anchor).select("id", "label", "vector", "pivot"), "anchors")
    no_limit = F.array(window(F.lit(-math.inf), F.lit(math.inf), F.lit(0)))
    home = (anchors.withColumn("windows", no_limit)
            .withColumn("block", F.explode(F.sequence(F.lit(0), count_of[F.col("pivot")].cast("int") - 1))))
    near = staged(search(home, positives, True), "near-positives")
    floor = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == positives)
             .select(F.col("anchor").alias("id"), F.col("score").alias("floor")))
    away = (anchors.join(floor, "id", "left")
            .withColumn("windows", F.array(window(F.coalesce("floor", F.lit(-math.inf)), F.lit(math.inf), F.lit(0))))
            .withColumn("visit", F.explode(visits("vector", "windows"))).where("visit.pivot != pivot")
            .select("id", "label", "vector", "windows", "visit.*"))
    best = (near.union(search(away, positives, True)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= positives).select(F.col("anchor").alias("id"), F.col("other").alias("positive_id"), "score"))
    best = staged(best, "positives")

    # 30 * p <= 100 * n <= 90 * p, for whole numbers
    low, high = F.ceil(F.col("score") * low_percent / 100), F.floor(F.col("score") * high_percent / 100)
    windows = best.where(low <= high).groupBy("id").agg(F.collect_list(window(low, high, F.col("positive_id"))).alias("windows"))
    asked = (anchors.drop("pivot").join(windows, "id").withColumn("visit", F.explode(visits("vector", "windows")))
             .select("id", "label", "vector", "windows", "visit.*"))
    found = search(asked, negatives, False).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return (found.join(best.withColumnRenamed("score", "positive_score"), F.expr("anchor = id and key = positive_id"))
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
                    F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score")))
