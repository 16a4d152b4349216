"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of transformed statistics (character classes,
repetition, word and line shape).  Each class gets its own mean and covariance,
shrunk towards the pooled covariance and its diagonal so that it can always be
factored.  A document's score is the posterior of class 1, from the difference
of the two log densities; the inverse Cholesky factors are computed once and
travel with the scoring function.

All labelled rows are used: the sums that the means and covariances need add up
in Spark, and only those sums reach the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .common import documents, held_out, staged

SHRINK_TO_POOLED = 0.1
SHRINK_TO_DIAGONAL = 0.05
GOOD_FROM = 0.3

FEATURES = ("chars", "upper", "digits", "symbols", "non_ascii", "entropy", "compression", "word_length",
            "distinct_words", "top_word", "repeated_neighbours", "symbol_words", "symbol_endings", "line_length",
            "repeated_lines")
_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _HIGH, _SYMBOL = range(7)


def _byte_classes() -> np.ndarray:
    table = np.full(256, _SYMBOL, dtype=np.int64)
    table[65:91], table[97:123], table[48:58], table[128:] = _UPPER, _LOWER, _DIGIT, _HIGH
    table[[9, 10, 11, 12, 13, 32]] = _SPACE
    table[[33, 39, 44, 46, 63]] = _STOP  # ! ' , . ?
    return table


_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text, in the order of ``FEATURES``; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(len(FEATURES))
    if not data:
        return out
    per_byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    kinds = np.bincount(_CLASSES, weights=per_byte, minlength=7)
    size = len(data)
    share = per_byte[per_byte > 0] / size
    words = text.split()
    counts = Counter(words)
    lines = text.split("\n")
    n = max(1, len(words))
    letters = max(1.0, kinds[_UPPER] + kinds[_LOWER])
    endings = sum(not w[-1].isalnum() and w[-1] not in ".,?!'" for w in words)
    doubled = sum(a == b for a, b in zip(words, words[1:]))
    out[:] = (
        np.log(size), np.log(kinds[_UPPER] / letters + 0.01), np.log(kinds[_DIGIT] / size + 0.01),
        np.log(kinds[_SYMBOL] / size + 0.01), kinds[_HIGH] / size, -(share * np.log(share)).sum(),
        np.log(len(zlib.compress(data, 1)) / size), np.log(size / n), np.log(len(counts) / n ** 0.8),
        np.log(max(counts.values(), default=0) / n + 0.01), np.log(doubled / n + 0.01),
        np.log(sum(c for w, c in counts.items() if not any(map(str.isalnum, w))) / n + 0.01),
        np.log(endings / n + 0.01), np.log(size / len(lines)), np.log(1.01 - len(set(lines)) / len(lines)),
    )
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(t.as_py()) for t in texts]
    flat = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)), pa.array(flat))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document, staged because learning and scoring both read them."""
    ship_package(docs.sparkSession)
    return staged(docs.select("doc_id", _statistics("text").alias("features")), "text-statistics")


class Discriminant(NamedTuple):
    """Per class: mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [off - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                for mean, factor, off in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _moments(batches):
    for batch in batches:
        x, label = _matrix(batch.column("features")), batch.column("label").to_numpy(zero_copy_only=False)
        x = np.hstack((np.ones((len(x), 1)), x))
        for k in (0, 1):
            own = x[label == k]
            total = (own.T @ own).ravel()
            yield pa.record_batch([pa.array(np.full(len(total), k, dtype=np.int32)),
                                   pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                  names=["label", "cell", "total"])


def learn_discriminant(labelled: DataFrame) -> Discriminant | None:
    """Fit on ``features`` and ``label`` (0 or 1); None unless both classes have rows."""
    d = len(FEATURES)
    sums = np.zeros((2, (d + 1) ** 2))
    cells = (labelled.select("features", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
             .mapInArrow(_moments, "label int, cell int, total double").groupBy("label", "cell").agg(F.sum("total")))
    for label, cell, total in cells.collect():
        sums[label, cell] = total
    sums = sums.reshape(2, d + 1, d + 1)
    counts = sums[:, 0, 0]
    if (counts == 0).any():
        return None
    means = sums[:, 0, 1:] / counts[:, None]
    covariances = np.stack([sums[k, 1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)])
    pooled = np.tensordot(counts / counts.sum(), covariances, axes=1)
    factors, offsets = [], []
    for k in (0, 1):
        own = (1 - SHRINK_TO_POOLED) * covariances[k] + SHRINK_TO_POOLED * pooled
        spread = np.diag(np.diag(own) + 1e-6)
        lower = np.linalg.cholesky((1 - SHRINK_TO_DIAGONAL) * own + SHRINK_TO_DIAGONAL * spread + 1e-9 * np.eye(d))
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.stack(factors), np.array(offsets))


def scorer(model: Discriminant | None):
    """A column function: features to the posterior of class 1; 0.5 throughout without a model."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(features), 0.5))
        return pa.array(model.posterior(_matrix(features)))

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of the documents that are not held out."""
    features = with_statistics(documents(spark, tables_dir))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    labelled = (features.where(~held_out())
                .join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    score = scorer(learn_discriminant(labelled))
    return (features.select("doc_id", held_out().alias("held_out"), score("features").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
