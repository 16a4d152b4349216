"""Near-duplicate documents by SetSketch, confirmed on whole shingle sets.

A document is the set of its five-word shingles.  Its SetSketch has registers
that hold exponentially spaced, truncated minima of hashes: they can be merged,
and two registers are equal about as often as the sets are alike (Ertl, 2021).

1. Equal sets are folded into one class, so copies cost nothing from here on.
2. Registers are banded.  Classes that share a band are compared by the joint
   likelihood of their registers and set sizes; what falls clearly below the
   threshold is left out.  Each bucket hands on a spanning forest of its likely
   links, not every pair, and connected forests become candidate groups.
3. In each candidate group the full shingle sets are compared.  A document that
   is already linked to a group is not compared with it again, so that again a
   forest comes out.  Its connected components are the result.

Buckets and groups above ``BLOCK`` members are cut into blocks, and every pair
of blocks is a task of its own: none is sampled or capped, and none outgrows a
task.  With 24 bands of 6, a pair at the threshold of 0.85 is missed about once
in 100,000 times.

Words are what white space separates, with A-Z lower-cased.  Shorter texts are
one shingle; null texts and texts without words are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import components
from ..session import ship_package
from .common import documents, numbered, staged

WORDS = 5
PERCENT = 85
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, 65535  # register k holds hashes near RATE * BASE ** -k
#: Pairs whose likely similarity is this far below the threshold are left out: over four standard deviations.
MARGIN = 0.13
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(85))
_FACTORS = _rng.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), dtype=np.uint64)
    width = min(WORDS, len(hashes))
    if not width:
        return hashes
    joined = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        joined = _mixed(joined + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(joined)


def sketch(items: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set of hashes."""
    low = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    short = (items >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start:start + 2048, None] * _FACTORS + _SHIFTS
        low = np.minimum(low, part.min(axis=0))
    least = -np.log1p(-(low + 0.5) / 2.0 ** 32) / RATE  # the smallest of exponential draws, one for each item
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, TOP).astype(np.uint16)


def likely_similarity(one: np.ndarray, size: float, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The similarity that makes the registers of one sketch and of each other most likely, given the set sizes."""
    more, fewer = (one > others).sum(axis=1), (one < others).sum(axis=1)
    same = REGISTERS - more - fewer
    u, v = size / (size + sizes), sizes / (size + sizes)
    half = u * u * (same + fewer) + v * v * (same + more)
    return (half - np.sqrt(np.maximum(half * half - 4 * REGISTERS * same * (u * v) ** 2, 0))) / (2 * u * v * REGISTERS)


def _forest(ids: np.ndarray, near) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever ``near(i, rest)`` connects; each item is compared only with items not yet reached."""
    rest, links = np.arange(len(ids)), []
    while len(rest) > 1:
        root, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            hit = near(reached.pop(), rest)
            if hit.any():
                links.append((ids[rest[hit]], np.full(hit.sum(), ids[root])))
                reached.extend(rest[hit])
                rest = rest[~hit]
    return links


def _likely_links(group: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    registers = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
    sizes = group["n"].to_numpy().astype(np.float64)
    least = PERCENT / 100 - MARGIN
    return _forest(group["doc_id"].to_numpy(), lambda i, rest: likely_similarity(
        registers[i], sizes[i], registers[rest], sizes[rest]) >= least)


def _exact_links(group: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    sets = [np.frombuffer(s, dtype="<u8") for s in group["shingles"].to_pylist()]
    sizes = np.array(list(map(len, sets)))
    known, terms = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    own = [terms[a:b] for a, b in zip(begins, begins[1:])]
    marked = np.zeros(len(known), dtype=np.int32)
    flat = {"docs": np.arange(len(sets)), "terms": terms, "begins": begins[:-1]}

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(flat["docs"]):
            flat.update(docs=rest, terms=np.concatenate([own[j] for j in rest]),
                        begins=np.concatenate(([0], np.cumsum(sizes[rest])))[:-1])
        marked[own[i]] = 1
        common = np.add.reduceat(marked[flat["terms"]], flat["begins"])[np.searchsorted(flat["docs"], rest)]
        marked[own[i]] = 0
        return 100 * common >= PERCENT * (sizes[i] + sizes[rest] - common)

    return _forest(group["doc_id"].to_numpy(), near)


def _linker(link):
    """Rows sorted by ``task`` in, links out; only one task's rows are held at a time."""
    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            task = table["task"].to_numpy()
            ends = np.flatnonzero(task[1:] != task[:-1]) + 1
            yield from links(table, np.concatenate(([0], ends)))
            held = table.slice(ends[-1] if len(ends) else 0)
        if held is not None and len(held):
            yield from links(held, np.array([0, len(held)]))

    def links(table, bounds):
        found = [x for a, b in zip(bounds, bounds[1:]) if b - a > 1 for x in link(table.slice(a, b - a).combine_chunks())]
        if found:
            yield pa.record_batch([pa.array(np.concatenate([f[0] for f in found])),
                                   pa.array(np.concatenate([f[1] for f in found]))], names=["a", "b"])

    return run


def _in_blocks(members: DataFrame, group: str, link, schema: str = "a long, b long") -> DataFrame:
    """Run ``link`` on every group of ``members``; groups of several ``blocks`` as one task for each pair of blocks."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.expr("sequence(0, cast(blocks as int) - 1)"),
                        lambda j: F.xxhash64(F.col(group), F.least(own, j), F.greatest(own, j)))
    tasks = members.withColumn("task", F.explode(pairs)).drop(group, "blocks")
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_linker(link), schema)


@F.arrow_udf(T.StructType().add("n", "long").add("key", "binary").add("sketch", "binary"))
def _summary(texts: pa.Array) -> pa.Array:
    sets = [shingles(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()),
         pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
         pa.array([sketch(s).astype("<u2").tobytes() if len(s) else None for s in sets], pa.binary())],
        names=["n", "key", "sketch"])


@F.arrow_udf(T.BinaryType())
def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py()).astype("<u8").tobytes() for t in texts], pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(sketches: pa.Array) -> pa.Array:
    rows = [np.frombuffer(s.as_py(), dtype="<u2").reshape(BANDS, ROWS).astype(np.uint64) for s in sketches]
    registers = np.stack(rows) if rows else np.empty((0, BANDS, ROWS), dtype=np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
    for i in range(ROWS):
        keys = _mixed(keys + registers[:, :, i] + np.uint64(1))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS),
                                    pa.array(keys.view(np.int64).ravel()))


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node`` and ``component``: classes connected by likely links.  ``classes`` has doc_id, n and sketch."""
    banded = staged(classes.select("doc_id", F.explode(_bands("sketch")).alias("band")), "bands")
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
    buckets = (buckets.where("members > 1").groupBy("members", "who").agg(F.min("band").alias("band"))  # each set of members once
               .select("band", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    members = banded.join(buckets, "band").join(classes, "doc_id")
    return components(_in_blocks(members, "band", _likely_links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id linked with it, of every document."""
    ship_package(docs.sparkSession)
    rows = staged(docs.select("doc_id", _summary("text").alias("s")).select("doc_id", "s.*"), "shingle-sets")
    classes = staged(rows.where("n > 0 and doc_id is not null").groupBy("key")
                     .agg(F.min(F.struct("doc_id", "n", "sketch")).alias("c")).select("key", "c.*"), "shingle-classes")
    groups = staged(candidate_groups(classes.drop("key")), "candidate-groups")
    sizes = (groups.join(classes, groups["node"] == classes["doc_id"]).groupBy("component")
             .agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks")))
    members = (docs.select("doc_id", "text").join(groups, F.col("doc_id") == F.col("node"))
               .select("doc_id", "component", _shingle_bytes("text").alias("shingles")).join(sizes, "component"))
    linked = components(_in_blocks(members, "component", _exact_links))
    named = (classes.select(F.col("key").alias("_key"), F.col("doc_id").alias("first"))
             .join(linked, F.col("first") == F.col("node"), "left")
             .select("_key", F.coalesce("component", "first").alias("component")))
    return (rows.join(named, rows["key"] == named["_key"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(documents(spark, tables_dir)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_first_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id.

    Texts alone decide, so ids may be null or shared.  Rows without words are dropped only where they repeat in full.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_kept")
    kept = (groups.select(F.col("doc_id").alias("_member"), "component_id").join(rows.select("_row", "doc_id"), F.expr("_member = _row"))
            .groupBy("component_id").agg(first).select("_kept"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = kept.union(rows.where(wordless).groupBy(docs.columns).agg(F.min("_row").alias("_kept")).select("_kept"))
    return rows.join(kept, F.expr("_row = _kept"), "left_semi").select(docs.columns)
