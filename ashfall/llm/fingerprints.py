"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its words, each weighted by how often it occurs.  For
each of the samples, every word draws two gamma values and an offset from its
own fixed random numbers; these turn its weight into a quantised level and a
"time", and the word with the smallest time is kept together with its level
(Ioffe, 2010).  Two texts keep the same pair with a probability equal to their
generalised Jaccard similarity, so the share of equal samples estimates it.

The random numbers are computed from the word's 64-bit hash and the sample's
number, so every word has its own, however large the vocabulary is.  Null
counts as empty; a text without words has a fingerprint of zeros, which is like
that of other such texts only.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

SAMPLES = 128
SEED = 20110
_BLOCK = 128  # words handled at once, so that their numbers stay in the processor's cache

_rng = np.random.Generator(np.random.PCG64(SEED))
_FACTORS = _rng.integers(0, 1 << 63, (3, SAMPLES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 64, (3, SAMPLES), dtype=np.uint64)


def _numbers(hashes: np.ndarray, which: int) -> np.ndarray:
    """A random whole number below 2 ** 64 for each word and sample."""
    numbers = hashes[:, None] * _FACTORS[which]
    numbers += _SHIFTS[which]
    return numbers


def _uniform(numbers: np.ndarray) -> np.ndarray:
    return ((numbers >> np.uint64(32)).astype(np.uint32).astype(np.float32) + np.float32(0.5)) * np.float32(0.5 ** 32)


def _first_times(numbers: np.ndarray) -> np.ndarray:
    """Times at weight 1: exponential draws, which grow with the numbers."""
    return -np.log1p(-np.minimum(_uniform(numbers), np.float32(1 - 2 ** -24)))


def _times(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The time of each word and sample at the level that the word's weight reaches.

    At weight 1 the level is 0 and the time an exponential draw a.  With another one, b, c = a + b is of
    gamma(2, 1) and u = a / c is uniform; with a uniform v, r = -ln(u v) is of gamma(2, 1) and ln v / ln(u v)
    is the offset.  Each further level multiplies the time by exp(-r).
    """
    first = _first_times(_numbers(hashes, 0))
    log_v = np.log(_uniform(_numbers(hashes, 2)))
    r = np.log1p(-np.log(_uniform(_numbers(hashes, 1))) / first) - log_v
    level = np.floor((np.log(weights).astype(np.float32)[:, None] - log_v) / r)
    return first * np.exp(-r * level)


def signature(text: str | None) -> np.ndarray:
    """For each sample, the smallest time as 32 bits.

    A time is fixed by its word and level, so two texts have equal times where they keep the same pair.
    """
    words = Counter((text or "").encode("utf-8", "surrogatepass").split())
    if not words:
        return np.zeros(SAMPLES, dtype=np.uint32)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=">u8").astype(np.uint64)
    weights = np.fromiter(words.values(), dtype=np.float64, count=len(words))
    once, often, weights = hashes[weights == 1], hashes[weights > 1], weights[weights > 1]
    lowest = np.full(SAMPLES, (1 << 64) - 1, dtype=np.uint64)
    for i in range(0, len(once), _BLOCK):
        np.minimum(lowest, _numbers(once[i:i + _BLOCK], 0).min(axis=0), out=lowest)
    least = _first_times(lowest) if len(once) else np.full(SAMPLES, np.inf, dtype=np.float32)
    for i in range(0, len(often), _BLOCK):
        np.minimum(least, _times(often[i:i + _BLOCK], weights[i:i + _BLOCK]).min(axis=0), out=least)
    return least.view(np.uint32)


@F.arrow_udf(T.BinaryType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([signature(t.as_py()).astype("<u4").tobytes() for t in texts], pa.binary())


@F.arrow_udf(T.DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    out = [None if a.as_py() is None or b.as_py() is None else
           float((np.frombuffer(a.as_py(), dtype="<u4") == np.frombuffer(b.as_py(), dtype="<u4")).mean())
           for a, b in zip(left, right)]
    return pa.array(out, pa.float64())


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints; null if either is null."""
    return _likeness(left, right)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column, as binary; an existing column ``name`` is replaced."""
    ship_package(docs.sparkSession)
    return docs.withColumn(name, _fingerprint(text))
