"""Mixing sources to target weights.

The words of each source form one long sequence, cut into blocks of fixed
length.  For every output shard a multinomial draw says how many blocks each
source gives; the draws share out each source's quota, so the whole mix meets
its targets.  The k-th slot of a source is mapped to a block by a pseudorandom
permutation of its block numbers, a new one each time the source starts over.
A block therefore recurs only after all others were taken, and no document is
taken more often than its source must repeat.  The texts are cut at the block
borders, and every slot gets the pieces of its block.

Draws and permutations depend on the seed alone, so reruns agree.  Null text
has no words and is never taken; sources sort by code point, null last.  Rows
with the same ``doc_id`` are mixed row by row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .common import documents, staged

BLOCK_WORDS = 128
SHARD_BLOCKS = 65536
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
RUN_SLOTS = 2048
SEED = 7
_ROUNDS = 24
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Mix(NamedTuple):
    """The mixed blocks, and what they take from every document.

    ``docs``: row, doc_id, source, size, source_size, target, taken.
    ``slots``: shard, source_no, slot, block and ``pieces``, the block's texts in order.  A piece has its place in the
    source (``begin``), the ``row`` it is from, its number of ``words``, and as ``doc`` the document with the text cut.
    """

    docs: DataFrame
    slots: DataFrame


def _word_starts(text: pa.Scalar) -> np.ndarray:
    """The byte positions at which the words of a text begin."""
    if not text.is_valid:
        return np.empty(0, dtype=np.int64)
    space = _SPACE[np.frombuffer(text.as_buffer(), dtype=np.uint8)]
    return np.flatnonzero(~space & np.concatenate(([True], space[:-1])))


def _count_words(batches):
    """Add ``size``, a row's words, and ``before``, the words of its source in earlier rows of the partition."""
    total: dict[str | None, int] = {}
    for batch in batches:
        sizes = [len(_word_starts(t)) for t in batch.column("text")]
        before = []
        for name, size in zip(batch.column("_name").to_pylist(), sizes):
            before.append(total.get(name, 0))
            total[name] = before[-1] + size
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64()), pa.array(before, pa.int64())],
                                         names=[*batch.schema.names, "_size", "_before"])


def _cutter(block_words: int):
    """A column function: text and the place of its first word to its pieces, one for each block it has a part in.

    White space stays with the word before it, so the pieces add up to the text.
    """
    @F.arrow_udf("array<struct<block: long, begin: long, words: long, text: string>>")
    def cut(texts: pa.Array, begins: pa.Array) -> pa.Array:
        ends, begin, words, parts = [0], [], [], []
        for text, first in zip(texts, begins.to_pylist()):
            starts = _word_starts(text)
            if len(starts):
                raw = text.as_buffer().to_pybytes()
                borders = [0, *range(block_words - first % block_words, len(starts), block_words), len(starts)]
                at = [0, *starts[borders[1:-1]].tolist(), len(raw)]
                begin += [first + b for b in borders[:-1]]
                words += [b - a for a, b in zip(borders, borders[1:])]
                parts += [raw[a:b] for a, b in zip(at, at[1:])]
            ends.append(len(parts))
        block = [b // block_words for b in begin]
        pieces = pa.StructArray.from_arrays(
            [pa.array(block, pa.int64()), pa.array(begin, pa.int64()), pa.array(words, pa.int64()),
             pa.array(parts, pa.binary()).view(pa.string())], names=["block", "begin", "words", "text"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return cut


def targets(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Share out the sum of ``sizes`` by weight; what is above ``most_repeats`` times a size goes to the others."""
    out = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / total > most_repeats * sizes[i]]
        if not full:
            for i in free:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = most_repeats * float(sizes[i])
        left -= sum(out[i] for i in full)
        free = [i for i in free if i not in full]
    return out


def draw_counts(quotas: list[int], shard_blocks: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws from what is left of the quotas."""
    rng = np.random.Generator(np.random.PCG64(seed))
    left = np.array(quotas, dtype=np.int64)
    shards = []
    while left.sum() > 0:
        counts = np.zeros_like(left)
        while (wanted := min(shard_blocks, left.sum()) - counts.sum()) > 0:
            rest = left - counts
            counts += np.minimum(rng.multinomial(wanted, rest / rest.sum()), rest)
        shards.append(counts)
        left -= counts
    return np.array(shards, dtype=np.int64).reshape(len(shards), len(quotas))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, chosen by ``key``.

    Each round pairs the numbers by a reflection and swaps a pair or not by a hash of it.
    """
    def swap_or_not(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), size) - x, size)
        return F.when(F.pmod(F.xxhash64(key, r, F.greatest(x, partner)), F.lit(2)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap_or_not)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> Mix:
    """Mix ``docs`` (doc_id, text, source and any others); the weights are dealt to the sources in order, again and again."""
    spark = docs.sparkSession
    ship_package(spark)
    named = docs.withColumn("_name", F.col("source").cast("string"))
    counted = T.StructType([*named.schema.fields, T.StructField("_size", T.LongType()), T.StructField("_before", T.LongType())])
    texts = staged(named.mapInArrow(_count_words, counted).withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_row", 33)), "mix-texts", "zstd")
    rows = texts.select(F.col("_row").alias("row"), "doc_id", F.col("_name").alias("name"), F.col("_size").alias("size"))
    found = rows.groupBy("name").agg(F.sum("size").alias("size")).collect()
    sources = sorted(found, key=lambda s: (s.name is None, (s.name or "").encode("utf-8", "surrogatepass")))
    sizes = [s.size for s in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    blocks = [-(-s // block_words) for s in sizes]
    quotas = [round(w * b / s) if s else 0 for w, b, s in zip(wanted, blocks, sizes)]
    table = spark.createDataFrame(
        [(i, s.name, s.size, w, b) for i, (s, w, b) in enumerate(zip(sources, wanted, blocks))],
        "source_no int, source string, source_size long, target double, blocks long")
    rows = (rows.join(table, rows["name"].eqNullSafe(table["source"]))
            .select("row", "doc_id", "source_no", "source", "size", "source_size", "target"))

    drawn = draw_counts(quotas, shard_blocks, seed)
    firsts = np.cumsum(drawn, axis=0) - drawn
    draws = spark.createDataFrame(
        [(k, i, blocks[i], int(firsts[k, i]), int(drawn[k, i])) for k, i in np.argwhere(drawn > 0).tolist()],
        "shard int, source_no int, blocks long, first long, n long")
    turn = F.floor(F.col("slot") / F.col("blocks"))
    # runs of a few thousand slots are dealt to all tasks before the slots are written out
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = (draws.withColumn("run", F.explode(F.expr(f"sequence(first, first + n - 1, {RUN_SLOTS})")))
            .withColumn("last", F.expr(f"least(run + {RUN_SLOTS}, first + n) - 1")).repartition(tasks, "source_no", "run"))
    slots = (runs.select("shard", "source_no", "blocks", F.explode(F.sequence("run", "last")).alias("slot"))
             .select("shard", "source_no", "slot", permuted(F.expr("slot % blocks"), F.col("blocks"),
                                                            F.xxhash64(F.lit(seed), "source_no", turn)).alias("block")))

    # where each partition's share of a source begins: a row for each partition and source, however many documents
    earlier = Window.partitionBy("_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (texts.groupBy("_name", "_part").agg(F.sum("_size").alias("_sum"))
              .select(F.col("_name").alias("name"), F.col("_part").alias("part"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("offset"))
              .join(F.broadcast(table.select("source_no", "source")), F.expr("name <=> source")).drop("source"))
    begun = (texts.where("_size > 0").join(F.broadcast(shares), F.expr("_name <=> name and _part = part"))
             .withColumn("_piece", F.explode(_cutter(block_words)("text", F.col("offset") + F.col("_before")))))
    doc = F.struct(*[F.col("_piece.text").alias(c) if c == "text" else F.col(c) for c in docs.columns])
    pieces = begun.select("source_no", "_piece.block", F.struct("_piece.begin", F.col("_row").alias("row"), "_piece.words",
                                                                doc.alias("doc")).alias("piece"))
    texts_of_blocks = (pieces.repartition(tasks, "source_no", "block").groupBy("source_no", "block")
                       .agg(F.array_sort(F.collect_list("piece")).alias("pieces")))
    # the planner cannot see how many slots the draws stand for and would broadcast them all
    slots = staged(slots.join(texts_of_blocks.hint("merge"), ["source_no", "block"])
                   .select("shard", "source_no", "slot", "block", "pieces"), "mixed-blocks", "zstd")
    taken = (slots.select(F.explode("pieces").alias("piece"))
             .groupBy(F.col("piece.row").alias("_row")).agg(F.sum("piece.words").alias("taken")))
    mixed = (rows.join(taken, rows["row"] == taken["_row"], "left")
             .select("row", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
    return Mix(mixed, slots)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    return mix(docs).docs.select("doc_id", "size", "source_size", "target", "taken")


def mixed_texts(spark: SparkSession, docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The pieces of all mixed blocks, as rows like ``docs``: the text is cut, the other columns are the document's."""
    return mix(docs, seed=seed).slots.select(F.explode("pieces").alias("piece")).select("piece.doc.*")
