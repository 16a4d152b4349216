"""Ranked lexical search over a length-stratified index.

A document's length enters its score only through a whole-number normaliser m.
Documents with equal m form a stratum, and the index lists, for each stratum and
term, the documents by how often they hold the term (tf).  What a term adds to a
score then depends on tf alone and is computed once per tf, not per document.

The largest tf of each term bounds the scores of a stratum.  Every item first
visits the strata with its highest bounds, until they hold enough documents; the
rest is visited only where the bound still reaches the item's k-th best score.
The result is exact.  Strata are cut into blocks of ``BLOCK`` documents and items
into groups of ``ITEMS``, so no task grows with the corpus.

Terms are runs of ASCII letters, digits and non-ASCII characters, with only A-Z
lower-cased.  Null texts have none.  Each row of the documents is ranked on its
own, whatever its id; items of one id are searched together as one, and equal
item rows count once.  Equal scores go to the smaller ``doc_id``, null last.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .common import documents, staged

AT_ONCE = 128
BLOCK = 1024
ITEMS = 256
#: Documents that the first visits hold, as a multiple of the documents wanted.
FIRST = 20
#: Bytes of UTF-8 text that belong to terms, in lower case; all others become spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@F.arrow_udf(T.LongType())
def term_total(texts: pa.Array) -> pa.Array:
    """The number of terms in a text, repeats included."""
    return pa.array([len(t.as_buffer().to_pybytes().translate(_TERM_BYTES).split()) if t.is_valid else 0 for t in texts], pa.int64())


def _count_terms(batches):
    """A row for every distinct term of a text, with ``n``, ``term`` and ``tf``; a few texts at a time, so that little is held."""
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            some = batch.slice(start, AT_ONCE)
            found = [Counter(t.as_buffer().to_pybytes().translate(_TERM_BYTES).split()) if t.is_valid else {} for t in some["text"]]
            kinds = [len(c) for c in found]
            other = some.drop_columns(["text"]).take(pa.array(np.repeat(np.arange(len(found)), kinds)))
            yield pa.RecordBatch.from_arrays(
                [*other.columns, pa.array(np.repeat([sum(c.values()) for c in found], kinds).astype(np.int64)),
                 pa.array(list(chain.from_iterable(found)), pa.binary()).view(pa.string()),
                 pa.array(list(chain.from_iterable(c.values() for c in found)), pa.int64())],
                names=[*other.schema.names, "n", "term", "tf"])


def count_terms(texts: DataFrame) -> DataFrame:
    """The terms of every ``text``: how often each occurs (``tf``) among its ``n`` terms.  Other columns are repeated."""
    kept = [f for f in texts.schema.fields if f.name != "text"]
    return texts.mapInArrow(_count_terms, T.StructType(kept).add("n", "long").add("term", "string").add("tf", "long"))


#: What a term of an item adds to the score, for a weight of 1.
IMPACT = "(1000000000 * tf) div (1000 * tf + 12 * m)"


def build_index(docs: DataFrame, asked: DataFrame) -> tuple[DataFrame, int]:
    """The index of the terms in ``asked`` (term_no, term): m, block, term_no, tf, impact and ``docs``, an array of doc_id and row.

    Also returns the number of documents that hold any term.
    """
    total = docs.select(term_total("text").alias("n")).where("n > 0").agg(F.count("n").alias("docs"), F.sum("n").alias("terms")).first()
    rows = count_terms(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"))
    m = F.expr(f"75 + (25 * n * {total.docs}) div {total.terms or 1}")
    counted = rows.join(asked, "term").select("row", "doc_id", m.alias("m"), "term_no", "tf")
    counted = staged(counted, "term-counts")
    sizes = counted.groupBy("m").agg(F.ceil(F.approx_count_distinct("row") / BLOCK).cast("int").alias("blocks"))
    # N documents have at most sqrt(50 * N) different normalisers, since these are 100 on average
    index = (counted.join(F.broadcast(sizes), "m").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
             .groupBy("m", "block", "term_no", "tf").agg(F.collect_list(F.struct("doc_id", "row")).alias("docs")))
    return staged(index.withColumn("impact", F.expr(IMPACT)), "lexical-index"), total.docs


def _best(k: int):
    """For one block and some items: each item's ``k`` best documents there."""
    def search(index: pa.Table, items: pa.Table) -> pa.Table:
        kind = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()), ("score", pa.int64())])
        if not len(index) or not len(items):
            return kind.empty_table()
        index, items = index.combine_chunks(), items.combine_chunks()
        wanted = items["terms"].combine_chunks()
        term_no = wanted.values.field("term_no").to_numpy()
        known = np.unique(term_no)
        weights = np.zeros((len(items), len(known)))
        weights[np.repeat(np.arange(len(items)), np.diff(wanted.offsets.to_numpy())), np.searchsorted(known, term_no)] = (
            wanted.values.field("weight").to_numpy())

        index = index.filter(pc.is_in(index["term_no"], pa.array(known)))
        if not len(index):
            return kind.empty_table()
        lists = index["docs"].combine_chunks()
        flat = lists.flatten()
        rows, first, place = np.unique(flat.field("row").to_numpy(), return_index=True, return_inverse=True)
        ids = flat.field("doc_id").take(pa.array(first))
        again = pc.list_value_length(lists).to_numpy()
        impacts = np.zeros((len(known), len(rows)))
        impacts[np.repeat(np.searchsorted(known, index["term_no"].to_numpy()), again), place] = np.repeat(index["impact"].to_numpy(), again)
        scores = weights @ impacts  # whole numbers far below 2 ** 53, so exact

        order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
        scores = scores[:, order]
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, best, axis=1)
        hit = top > 0
        at = pa.array(order[best[hit]])
        return pa.table([pa.array(np.broadcast_to(items["item"].to_numpy()[:, None], hit.shape)[hit]), ids.take(at),
                         pa.array(rows).take(at), pa.array(top[hit].astype(np.int64))], schema=kind)

    return search


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents (doc_id, text) for every item (item_id, text)."""
    ship_package(docs.sparkSession)
    words = staged(count_terms(items.select("item_id", "text").distinct())
                   .groupBy("item_id", "term").agg(F.sum("tf").alias("count")), "item-terms")
    names = words.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id())
    names = staged(names, "items")
    asked = staged(words.select("term").distinct().withColumn("term_no", F.monotonically_increasing_id()), "asked-terms")
    index, total = build_index(docs, asked)

    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("df") + 1)))
    weights = index.groupBy("term_no").agg(F.sum(F.size("docs")).alias("df")).withColumn("weight", weight)
    held = staged(words.withColumnRenamed("item_id", "name").join(names, F.expr("name <=> item_id")).join(asked, "term").join(weights, "term_no")
                  .select("item", "term_no", (F.col("weight") * F.col("count")).alias("weight")), "item-weights")

    # what a stratum can give an item at most, and how many of its documents surely hold a term of it
    peaks = index.groupBy("m", "term_no").agg(F.max("impact").alias("impact"), F.sum(F.size("docs")).alias("docs"))
    bounds = (peaks.join(held.where("weight > 0"), "term_no").groupBy("item", "m")
              .agg(F.sum(F.expr("impact * weight")).alias("bound"), F.max("docs").alias("docs")))
    higher = Window.partitionBy("item").orderBy(F.desc("bound"), "m").rowsBetween(Window.unboundedPreceding, -1)
    bounds = staged(bounds.withColumn("before", F.coalesce(F.sum("docs").over(higher), F.lit(0))), "stratum-bounds")

    blocks = index.select("m", "block").distinct()
    parts = max(1, -(-names.count() // ITEMS))
    lists = (held.groupBy("item").agg(F.collect_list(F.struct("term_no", "weight")).alias("terms"))
             .withColumn("part", F.pmod(F.xxhash64("item"), F.lit(parts)).cast("int")))

    def visit(strata: DataFrame) -> DataFrame:
        visits = strata.select("item", "m").join(blocks, "m").join(lists, "item")
        parts = visits.select("m", "block", "part").distinct()
        keys = ["m", "block", "part"]
        lists_of_blocks = index.join(parts, ["m", "block"]).toDF(*index.columns, "part")  # column names of its own
        return (lists_of_blocks.groupBy(*keys).cogroup(visits.groupBy(*keys))
                .applyInArrow(_best(k), "item long, doc_id long, row long, score long"))

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    first = staged(visit(bounds.where(F.col("before") < k * FIRST)), "first-visits")
    floor = (first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
             .select("item", F.col("score").alias("floor")))
    rest = bounds.where(F.col("before") >= k * FIRST).join(floor, "item", "left").where("floor is null or bound >= floor")
    return (first.union(visit(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, tables_dir), items, 20)
