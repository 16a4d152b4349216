"""SentencePiece BPE encoding by backtracking, and decoding.

The result is the one that merging finds, but no merge queue is run over the
text.  An Aho-Corasick automaton lists the pieces that occur in a word; the
encoder takes the longest one at each place whose pair with the piece before it
is compatible, that is, whose joined text merges back into exactly these two.
Where no piece fits it steps back to a shorter piece and marks the place in a
bitfield, so that no place is tried twice.  A sequence in which every pair is
compatible is the merge result, because pieces of different rank never tie.

Two kinds of text are settled apart.  Runs of spaces merge only after all else,
with ties taken from the left, so they are merged directly, once per length.
Characters without a piece become their UTF-8 byte pieces.
Words repeat, so their ids are kept, and so are the pairs that were found to fit;
both tables have a bounded size.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .common import documents

SPACE = "▁"
WORDS_KEPT = 250_000
PAIRS_KEPT = 300_000
LONGEST_KEPT = 64
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encodes with the BPE model in ``model`` (the bytes of a SentencePiece model file)."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        own = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                              or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in own}
        self.texts = {i: piece for piece, i in self.ids.items()}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) or piece.startswith(SPACE * 2) and piece.strip(SPACE)
               for piece in self.ids):
            raise ValueError("the model has pieces that join words, which this encoder does not split")
        words = {p: s for p, s in self.scores.items() if p.strip(SPACE)}
        if len(set(words.values())) < len(words):
            raise ValueError("the model is not a BPE model: some of its pieces have equal scores")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if (piece == SPACE or piece.strip(SPACE)) and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.usable = dict(self.automaton.items())
        self.widest = max(map(len, self.usable))
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.sizes = [len(self.texts.get(i, "")) for i in range(size)]
        self.shorter = [next((self.automaton.get(piece[:n]) for n in range(len(piece) - 1, 0, -1)
                              if piece[:n] in self.automaton), -1) for piece in map(lambda i: self.texts.get(i, ""), range(size))]
        self.fitting: list[dict[int, int]] = [{} for _ in range(size)]
        self.pairs = 0
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text: best score first, ties from the left."""
        parts = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (joined := parts[left] + parts[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[joined], left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if not parts[left] or not parts[right] or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the joined text of two pieces merges back into these two."""
        a, b = self.texts[left], self.texts[right]
        return self.merge(a + b) == [a, b]

    def _fitting(self, before: int, option: int) -> int:
        """The longest piece that may follow ``before``: ``option`` or one that begins it; -1 if there is none."""
        found = option
        while found >= 0 and not self.compatible(before, found):
            found = self.shorter[found]
        if self.pairs >= PAIRS_KEPT:
            for known in self.fitting:
                known.clear()
            self.pairs = 0
        self.pairs += 1
        self.fitting[before][option] = found
        return found

    def _longest(self, text: str, at: int) -> int:
        """The longest piece that begins at a place."""
        size = self.automaton.longest_prefix(text[at:at + self.widest])
        while (found := self.usable.get(text[at:at + size])) is None:
            size -= 1
        return found

    def _backtrack(self, text: str) -> list[int]:
        """Ids of a stretch whose characters all have pieces."""
        end, sizes, fitting, longest = len(text), self.sizes, self.fitting, self._longest
        failed = None  # one bit for each place from which no way leads on; most words need none
        option = longest(text, 0)
        ids, at = [], 0
        while at < end:
            while option >= 0:
                if ids:
                    known = fitting[ids[-1]].get(option)
                    option = self._fitting(ids[-1], option) if known is None else known
                    if option < 0:
                        break
                after = at + sizes[option]
                if failed is None or not failed[after >> 3] >> (after & 7) & 1:
                    break
                option = self.shorter[option]
            if option >= 0:
                ids.append(option)
                at = after
                if at < end:
                    option = longest(text, at)
            else:
                failed = failed or bytearray(end // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                last = ids.pop()
                at -= sizes[last]
                option = self.shorter[last]
        return ids

    def _word(self, text: str) -> list[int]:
        """Ids of a word with at most one space before it."""
        if self.characters.issuperset(text):
            return self._backtrack(text)
        ids = []
        for known, stretch in groupby(text, self.characters.__contains__):
            stretch = "".join(stretch)
            ids += self._backtrack(stretch) if known else [self.bytes[b] for b in stretch.encode("utf-8", "replace")]
        return ids

    def _spaces(self, count: int) -> list[int]:
        return [self.ids[p] for p in self.merge(SPACE * count)]

    def _chunk(self, chunk: str) -> bytes:
        """The ids of some spaces and the word after them, as 32-bit numbers."""
        found = self.older_words.get(chunk)
        if found is None:
            spaces = len(chunk) - len(chunk.lstrip(SPACE))
            if spaces == len(chunk):
                ids = self._spaces(spaces)
            elif spaces < 2:
                ids = self._word(chunk)
            else:  # the last space joins the word if a piece holds both, and the other spaces if not
                ids = self._word(chunk[spaces - 1:])
                alone = ids[0] == self.ids[SPACE]
                ids = self._spaces(spaces if alone else spaces - 1) + (ids[1:] if alone else ids)
            found = array("i", ids).tobytes()
        if len(chunk) <= LONGEST_KEPT:
            if len(self.words) >= WORDS_KEPT:
                self.older_words, self.words = self.words, {}
            self.words[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as 32-bit numbers; none for null or empty text."""
        if not text:
            return b""
        chunks = _CHUNKS.findall(self.library.normalize(text))
        found = list(map(self.words.get, chunks))
        return b"".join([self._chunk(c) if f is None else f for c, f in zip(chunks, found)] if None in found else found)


@lru_cache(maxsize=4)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _id_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))


def encoder(spark: SparkSession, model_path: str, decode: bool = False):
    """A column function: text to an array of ids or, with ``decode``, to struct(token_ids, decoded).

    The model file (well under a megabyte) is read here and sent to the executors.
    """
    ship_package(spark)
    model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = _encoder(model.value)
        return _id_lists([own.encode(t.as_py()) for t in texts])

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encoded_and_decoded(texts: pa.Array) -> pa.Array:
        own = _encoder(model.value)
        rows = [own.encode(t.as_py()) for t in texts]
        back = [own.library.decode(np.frombuffer(r, dtype=np.int32).tolist()) for r in rows]
        return pa.StructArray.from_arrays([_id_lists(rows), pa.array(back, pa.string())], names=["token_ids", "decoded"])

    return encoded_and_decoded if decode else encoded


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the text that the ids stand for, of every document."""
    both = encoder(docs.sparkSession, model_path, decode=True)
    return docs.select("doc_id", both("text").alias("t")).select("doc_id", "t.*")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and digests of its ids and of the text decoded from them."""
    return (encode_documents(documents(spark, tables_dir), default_model())
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def tokenize(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with their ``token_ids`` (an older column of that name is replaced)."""
    return docs.withColumn("token_ids", encoder(spark, default_model())("text"))
