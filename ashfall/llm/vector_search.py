"""Approximate nearest neighbours with randomly rotated one-bit codes.

Vectors are scaled to length one and dealt to the lists of their nearest
centres.  Within a list, a vector's offset from the centre is rotated at random
and only the signs are kept: one bit a dimension, with one correction scalar.
The bits estimate inner products without bias and with a known error bound
(Gao and Long, 2024).  A query visits its nearest lists; there, only vectors
that the bound does not rule out are compared exactly, in double precision.

Centres are fitted on at most ``SAMPLE`` vectors, chosen by a hash of their id;
every vector is indexed.  Long lists are cut into blocks, and so are the queries
that visit them, so that no task grows with the table.

Vectors that are null or zero, hold null or non-finite components, or have
another length than most take no part.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package

SAMPLE = 20_000
LISTS = 64
#: Lists visited by a query.  Vectors without clusters, the hardest case, need most of them for a recall above 0.95.
PROBES = 48
BLOCK = 4096
#: Standard errors that the true inner product may lie from the estimate.
ERRORS = 3.0
SEED = 64


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
                      & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large or small components finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_centres(rows: DataFrame, lists: int, sample: int) -> np.ndarray:
    """Centres of spherical k-means on a bounded sample."""
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if chosen.empty:
        return np.empty((0, 0))
    x = _unit(np.stack(chosen["vector"].to_numpy()))
    centres = np.unique(x, axis=0)
    centres = centres[np.random.Generator(np.random.PCG64(SEED)).permutation(len(centres))[:lists]]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        full = np.abs(sums).max(axis=1) > 1e-9
        centres[full] = _unit(sums[full])
    return centres


def _rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(SEED)).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _encoder(centres: np.ndarray):
    """A column function: vector to its list, packed sign bits, distance from the centre and correction scalar."""
    rotation = _rotation(centres.shape[1])

    @F.arrow_udf("struct<list: int, code: binary, far: double, fit: double>")
    def encode(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("list", pa.int32()), ("code", pa.binary()), ("far", pa.float64()), ("fit", pa.float64())]))
        x = _unit(_matrix(vectors))
        own = (x @ centres.T).argmax(axis=1)
        offset = (x - centres[own]) @ rotation
        far = np.sqrt((offset * offset).sum(axis=1))
        fit = np.abs(offset).sum(axis=1) / np.sqrt(offset.shape[1]) / np.maximum(far, 1e-12)
        codes = np.packbits(offset > 0, axis=1)
        return pa.StructArray.from_arrays([pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()),
                                           pa.array(far), pa.array(fit)], names=["list", "code", "far", "fit"])

    return encode


def _searcher(centres: np.ndarray, k: int, errors: float):
    """For one block of a list and some queries: the exact cosines of each query's best ``k`` vectors there."""
    rotation = _rotation(centres.shape[1])
    d = centres.shape[1]

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            x = _unit(np.stack(block["vector"].to_numpy()))
            ids, far = block["id"].to_numpy(), block["far"].to_numpy()
            fit = np.maximum(block["fit"].to_numpy(), 1e-6)
            bits = np.unpackbits(np.frombuffer(b"".join(block["code"]), dtype=np.uint8).reshape(len(block), -1), axis=1)[:, :d]
            signs = (bits * 2.0 - 1) / np.sqrt(d)
            centre = centres[int(block["list"].iloc[0])]
            asked = _unit(np.stack(queries["asked"].to_numpy()))
            # <x, q> = <centre, q> + far * <offset direction, q>; the bits estimate the last factor
            estimate = (asked @ centre)[:, None] + (asked @ rotation) @ signs.T / fit * far
            slack = far * np.sqrt(np.maximum(1 - fit * fit, 0)) / fit * errors / np.sqrt(max(1, d - 1)) + 1e-9
            for query, vector, near in zip(queries["query_id"].to_numpy(), asked, estimate):
                other = ids != query
                floor = near - slack
                if other.sum() > k:
                    kth = np.partition(floor[other], -k)[-k]
                    other &= near + slack >= kth
                at = np.flatnonzero(other)
                cosine = (x[at] * vector).sum(axis=1)
                best = np.lexsort((ids[at], -cosine))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": cosine[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            lists: int = LISTS, probes: int = PROBES, errors: float = ERRORS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine): the ``k`` nearest other vectors found for every query."""
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors, id_col, vector_col)
    centres = fit_centres(rows, lists, SAMPLE)
    if not len(centres):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coded = rows.withColumn("c", _encoder(centres)("vector")).select("id", "vector", "c.*")
    sizes = {r["list"]: r["count"] for r in coded.groupBy("list").count().collect()}
    blocks = np.array([max(1, -(-sizes.get(i, 0) // BLOCK)) for i in range(len(centres))])
    filled = np.array(sorted(sizes))

    @F.arrow_udf("array<struct<list: int, block: int>>")
    def visits(asked: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("list", pa.int32()), ("block", pa.int32())]))
        if not len(asked):
            return pa.array([], kind)
        near = filled[np.argsort(-(_unit(_matrix(asked)) @ centres[filled].T), axis=1, kind="stable")]
        out = []
        for order in near:
            # enough lists to hold k others, even if the nearest ones are short
            held = np.cumsum([sizes[i] for i in order])
            wanted = max(probes, int(np.searchsorted(held, k + 1)) + 1)
            out.append([{"list": int(i), "block": b} for i in order[:wanted] for b in range(blocks[i])])
        return pa.array(out, kind)

    per_list = F.lit(blocks.tolist())
    dealt = coded.withColumn("block", F.pmod(F.xxhash64("id"), F.element_at(per_list, F.col("list") + 1)).cast("int"))
    asked = (rows.where(is_query(F.col("id"))).withColumn("v", F.explode(visits("vector")))
             .select(F.col("id").alias("query_id"), F.col("vector").alias("asked"), "v.*"))
    # a block meets its queries in as many tasks as its queries fill blocks
    turns = asked.groupBy("list", "block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("turns"))
    asked = (asked.join(turns, ["list", "block"]).withColumn("turn", F.pmod(F.xxhash64("query_id"), F.col("turns")).cast("int")).drop("turns"))
    dealt = (dealt.join(turns, ["list", "block"]).withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)"))).drop("turns"))
    keys = ["list", "block", "turn"]
    found = (asked.groupBy(*keys).cogroup(dealt.groupBy(*keys))
             .applyInPandas(_searcher(centres, k, errors), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, lambda i: i % 50 == 0, 5)
