"""Token ids as compressed files, in blocks that can each be read alone.

Documents are sorted by id, tokenized and written as a table of blocks.  A block
holds whole documents, some two million ids, and a checksum; nothing in it
depends on another block.  Its ids are coded by an adaptive range coder: the
block is cut into lanes that are coded side by side, so that every step is a few
array operations, and all lanes share one model.

The model mixes three predictions of the next id.  The last id and the last two
ids each name the id that followed them before (orders 1 and 2); how far to trust
them is learned from how often they were right when they had been right as often
before.  What is left of the probability goes to all ids by their frequency so
far (order 0).  Everything is whole-number arithmetic, so the reader repeats the
writer's steps exactly.

Null texts have no ids but the end id.  Rows sort by ``doc_id``, null first, and
rows with the same id by a hash of their text; each has its own entry.  An empty
table gives an empty one.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, ship_package
from .common import documents

BLOCK_IDS = 1 << 21
MOST_LANES, LANE_IDS = 4096, 512
END_ID = 2
WORDS_KEPT = 300_000
TEXT_AT_ONCE = 1 << 20

WHOLE = 1 << 24          # one, as a probability
FREQUENCY = 1 << 20      # the sum of all frequencies
TRUST = 8                # levels of trust in a context
SLOTS = 1 << 18          # contexts of two ids are hashed
BLOCKS = "part int, block int, doc_ids array<long>, sizes array<long>, n_ids long, checksum long, data binary"
_SEPARATORS = re.compile("[\x1c-\x1f]")
_U32 = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


class Model:
    """What is known of the next id in every lane; writer and reader each run one."""

    def __init__(self, size: int, lanes: int):
        if size > FREQUENCY // 2:
            raise ValueError(f"ids must be below {FREQUENCY // 2}")
        self.seen = np.zeros(size, dtype=np.int64)
        self.recent: list[np.ndarray] = []
        self.step = 0
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before = np.zeros(lanes, dtype=np.int64)
        # for each context the id that followed it, times TRUST, plus the trust in it
        self.followers = [np.zeros(size, dtype=np.int32), np.zeros(SLOTS, dtype=np.int32)]
        self.right = np.tile(np.array([1, 1, 6]), (2 * TRUST * TRUST, 1))  # by trust: order 2 right, order 1 right, neither
        self._count()

    def _count(self) -> None:
        """Renew the running sums of the frequencies; every id keeps a share."""
        for ids in self.recent:
            self.seen += np.bincount(ids, minlength=len(self.seen))
        self.recent = []
        sums = np.concatenate(([0], np.cumsum(self.seen)))
        self.sums = np.arange(len(sums)) + sums * (FREQUENCY - len(self.seen)) // max(1, sums[-1])
        self.sums[-1] = FREQUENCY
        self.borders = self.sums.astype(np.int32)
        shares = 1 + self.right[:, :2] * (WHOLE // 16 * 15 - 2) // self.right.sum(axis=1, keepdims=True)
        self.shares = np.cumsum(shares, axis=1).T.copy()

    def predict(self) -> None:
        """Set each lane's two guesses and the probabilities up to the end of each."""
        self.slots = [self.last, (self.last * 40503 + self.before * 2654435761 >> 7) & (SLOTS - 1)]
        known = [f.take(s) for f, s in zip(self.followers, self.slots)]
        self.guesses = [k >> 3 for k in known]
        self.levels = [k & (TRUST - 1) for k in known]
        self.state = (self.levels[1] * TRUST + self.levels[0]) * 2 + (self.guesses[0] == self.guesses[1])
        self.first, self.second = self.shares[0].take(self.state), self.shares[1].take(self.state)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the probability of each lane's id begins and ends."""
        rest = WHOLE - self.second
        begin = self.second + (rest * self.sums.take(ids) >> 20)
        end = self.second + (rest * self.sums.take(ids + 1) >> 20)
        one, two = self.guesses[0] == ids, self.guesses[1] == ids
        begin = np.where(two, 0, np.where(one, self.first, begin))
        return begin, np.where(two, self.first, np.where(one, self.second, end))

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the given places."""
        rest = WHOLE - self.second
        ids = np.where(at < self.first, self.guesses[1], self.guesses[0]).astype(np.int64)
        other = np.flatnonzero(at >= self.second)
        place = ((at[other] - self.second[other] + 1 << 20) - 1) // rest[other]
        ids[other] = np.searchsorted(self.borders, place.astype(np.int32), side="right") - 1
        return ids

    def learn(self, ids: np.ndarray) -> None:
        right = [g == ids for g in self.guesses]
        outcome = np.where(right[1], 0, np.where(right[0], 1, 2))
        self.right += np.bincount(self.state * 3 + outcome, minlength=self.right.size).reshape(self.right.shape)
        for followers, slot, guess, level, hit in zip(self.followers, self.slots, self.guesses, self.levels, right):
            kept = np.where(hit, np.minimum(level + 1, TRUST - 1), level >> 1) + guess * TRUST
            followers[slot] = np.where(hit | (level > 0), kept, ids * TRUST)
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 16 == 0:
            self._count()


def _narrow(low: np.ndarray, span: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """Narrow each lane's range to an interval; lanes in ``full`` then have 32 settled bits to hand over."""
    unit = span >> np.uint64(24)
    low = low + unit * begin.astype(np.uint64)
    span = unit * (end - begin).astype(np.uint64)
    settled = (low ^ (low + span - np.uint64(1))) >> _U32 == 0
    short = ~settled & (span <= _LOW_HALF)
    span = np.where(short, (~low + np.uint64(1)) & _LOW_HALF, span)  # up to the next border, which settles the bits
    return low, span, settled | short


def compress(ids: np.ndarray) -> bytes:
    """Code ids (whole numbers from 0): their number, the largest, the lanes' lengths in words, and the words."""
    n = len(ids)
    if not n:
        return b""
    lanes = min(MOST_LANES, -(-n // LANE_IDS))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, dtype=np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(int(table.max()) + 1, lanes)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2 ** 64 - 1, dtype=np.uint64)
    owners, words = [], []
    for row in table:
        model.predict()
        low, span, full = _narrow(low, span, *model.interval(row))
        at = np.flatnonzero(full)
        owners.append(at)
        words.append((low[at] >> _U32).astype("<u4"))
        low[at] <<= _U32
        span[at] <<= _U32
        model.learn(row)
    owners += [np.arange(lanes)] * 2
    words += [(low >> _U32).astype("<u4"), (low & _LOW_HALF).astype("<u4")]
    owner = np.concatenate(owners)
    head = np.concatenate(([n, len(model.seen), lanes], np.bincount(owner, minlength=lanes))).astype("<u4")
    return head.tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()


def decompress(data: bytes) -> np.ndarray:
    """The ids that ``compress`` was given."""
    if not data:
        return np.empty(0, dtype="<u4")
    head = np.frombuffer(data, dtype="<u4")
    n, size, lanes = map(int, head[:3])
    words = np.concatenate((head[3 + lanes:], [0, 0])).astype(np.uint64)
    at = np.cumsum(np.concatenate(([0], head[3:2 + lanes]))).astype(np.int64)
    code = words[at] << _U32 | words[at + 1]
    at += 2
    model = Model(size, lanes)
    low, span = np.zeros(lanes, dtype=np.uint64), np.full(lanes, 2 ** 64 - 1, dtype=np.uint64)
    table = np.empty((-(-n // lanes), lanes), dtype="<u4")
    for step in range(len(table)):
        model.predict()
        place = np.minimum((code - low) // (span >> np.uint64(24)), np.uint64(WHOLE - 1)).astype(np.int64)
        ids = model.find(place)
        low, span, full = _narrow(low, span, *model.interval(ids))
        more = np.flatnonzero(full)
        low[more] <<= _U32
        span[more] <<= _U32
        code[more] = code[more] << _U32 | words[at[more]]
        at[more] += 1
        table[step] = ids
        model.learn(ids)
    return np.ascontiguousarray(table.T).reshape(-1)[:n]


class WordTokenizer:
    """Tokenizes word by word with the ``tokenizers`` library and remembers the words it has met.

    For tokenizers that drop white space, ignore case, tell letters from other signs and mark word ends by ``</w>``.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_str(definition)
        pieces = self.library.get_vocab()
        self.closes = np.zeros(max(pieces.values()) + 1, dtype=bool)
        self.closes[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> list[bytes]:
        """The ids of words of Latin letters alone: each ends with the only piece that closes a word."""
        if not words:
            return []
        ids = np.array(self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> None:
        known, plain, other, built = self.known, set(), [], []
        for word in words:
            core, tail = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if core.isalpha() and max(core) < "\u0100":
                core = core.lower()
                built.append((word, core, tail))
                if core not in known:
                    plain.add(core)
            else:
                other.append(word)
        plain = list(plain)
        known.update(zip(plain, self._plain(plain)))
        other += [sign for sign in ".," if sign not in known]
        known.update(zip(other, self._encoded(other)))
        known.update([(word, known[core] + known[tail] if tail else known[core]) for word, core, tail in built])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        rows = [t.split() for t in texts]
        new = {w for row in rows for w in row}.difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known = {}
            new = {w for row in rows for w in row}
        self._learn(new)
        known = self.known
        out = [b"".join([known[w] for w in row]) for row in rows]
        # Python also splits at the four separator characters, which are no white space to the library
        odd = [i for i, t in enumerate(texts) if _SEPARATORS.search(t)]
        for i, ids in zip(odd, self._encoded([texts[i] for i in odd])):
            out[i] = ids
        return out


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _some_at_once(batches):
    """Document ids and texts in portions of about a million characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= TEXT_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _block_writer(definition, end_id: int | None, block_ids: int):
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()]
    names = ["part", "block", "doc_ids", "sizes", "n_ids", "checksum", "data"]

    def write(batches):
        part, block = TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, bytes]] = []
        size = 0

        def close():
            raw = b"".join([ids for _, ids in held])
            row = [part, block, [i for i, _ in held], [len(ids) // 4 for _, ids in held], len(raw) // 4,
                   zlib.crc32(raw), compress(np.frombuffer(raw, dtype="<u4"))]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for doc_ids, texts in _some_at_once(batches):
            for doc_id, ids in zip(doc_ids, _tokenizer(definition.value).encode(texts)):
                held.append((doc_id, ids + end))
                size += len(held[-1][1]) // 4
                if size >= block_ids:
                    yield close()
                    held, size, block = [], 0, block + 1
        if held:
            yield close()

    return write


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) below ``path``, in ascending order of ``doc_id``.

    ``end_id`` closes every document.  ``path/blocks`` holds the blocks, ``path/starts`` how many ids are before each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a few megabytes, whatever the size of the corpus
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(_block_writer(definition, end_id, block_ids), BLOCKS).write.parquet(f"{path}/blocks", compression="none")

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (blocks.join(parts, "part").select("part", "block", (F.col("offset") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start"))
     .write.parquet(f"{path}/starts"))


def _read_blocks(batches):
    for batch in batches:
        for part, block, doc_ids, sizes, checksum, data in zip(*[batch.column(c) for c in (
                "part", "block", "doc_ids", "sizes", "checksum", "data")]):
            raw = decompress(data.as_py()).tobytes()
            if zlib.crc32(raw) != checksum.as_py():
                raise ValueError(f"block {block} of part {part} is damaged")
            ends = np.concatenate(([0], np.cumsum(sizes.values.to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(sizes), pa.int32()), pa.array([block.as_py()] * len(sizes), pa.int32()),
                 doc_ids.values, pa.array(ends[:-1], pa.int64()),
                 pa.array([raw[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                names=["part", "block", "doc_id", "before", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit numbers) of every document."""
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "block", "doc_ids", "sizes", "checksum", "data")
    found = blocks.mapInArrow(_read_blocks, "part int, block int, doc_id long, before long, ids binary")
    starts = spark.read.schema("part int, block int, start long").parquet(f"{path}/starts")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents and read them back: each document's place, number of ids and their checksum."""
    path = new_work_dir(spark, "token-files")
    write_ids(documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_ids(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
