"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent n-grams of one to three
letters, most frequent first.  A document gets such a list too, and is given
the language whose profile puts the same n-grams in the nearest places: each
n-gram costs the difference of its two ranks, or the profile length where the
profile lacks it (Cavnar and Trenkle, 1994).

Text is lower-cased; whatever is not a letter only marks word ends.  Texts
that are null or have no letter are ``und`` with score 0.  Ties go to the
language that sorts first.  Texts of any length are read whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import documents, held_out

PROFILE_LENGTH = 300
UNKNOWN = "und"
_EDGE = 1          # stands for a word end in n-gram codes; no letter has this code point
_CHUNK = 1 << 20   # code points counted at once while learning


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with one edge mark around each word; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.empty(0, dtype=np.int64)
    codes = np.where(is_letter, codes, _EDGE).astype(np.int64)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    return np.concatenate(([_EDGE], codes[keep], [_EDGE]))


def _grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters, as numbers of 21 bits a letter, and their counts."""
    two = (codes[:-1] << 21) | codes[1:]
    three = ((two[:-1] << 21) | codes[2:])[codes[1:-1] != _EDGE]
    return np.unique(np.concatenate((codes[codes != _EDGE], two, three)), return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:length]]


def _count_batches(batches):
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}
        done = []

        def flush(lang):
            grams, counts = _grams(np.concatenate(by_lang.pop(lang)))
            done.append(pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                         pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"]))
            size[lang] = 0

        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            codes = _letter_codes(text.as_py())
            if len(codes):
                by_lang.setdefault(lang, []).append(codes)
                size[lang] = size.get(lang, 0) + len(codes)
                if size[lang] > _CHUNK:
                    flush(lang)
        for lang in list(by_lang):
            flush(lang)
        yield from done


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """The profile of every language in ``labelled`` (columns ``text`` and ``lang``; rows with nulls are skipped).

    All rows are counted; what reaches the driver is ``length`` numbers a language.
    """
    ship_package(labelled.sparkSession)
    counts = (labelled.select("lang", "text").where("lang is not null and text is not null")
              .mapInArrow(_count_batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identifier(spark: SparkSession, profiles: dict[str, list[int]], length: int = PROFILE_LENGTH):
    """A column function: text to struct(lang, score); score 1 is an identical profile, 0 one without a common n-gram."""
    ship_package(spark)
    langs = sorted(profiles)
    known = np.unique(np.array([g for lang in langs for g in profiles[lang]], dtype=np.int64))
    ranks = np.full((len(known), len(langs)), -1, dtype=np.int32)
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(known, np.array(profiles[lang], dtype=np.int64)), i] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        codes = _letter_codes(text) if text and langs else ()
        if not len(codes):
            return UNKNOWN, 0.0
        top = _top(*_grams(codes), length)
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        own = np.where((known[at] == top)[:, None], ranks[at], -1)
        cost = np.where(own < 0, length, np.abs(own - np.arange(len(top), dtype=np.int32)[:, None])).sum(axis=0)
        best = int(cost.argmin())
        return langs[best], float(1 - cost[best] / (length * len(top)))

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [judge(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return identify


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, tables_dir)
    identify = identifier(spark, learn_profiles(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; the rest (null texts, no letters) are dropped.

    Profiles are learned from the documents' own ``lang`` labels.  Without any label nothing can be
    judged, and every document stays.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    identify = identifier(spark, profiles)
    return docs.where(identify("text")["lang"] != UNKNOWN)
