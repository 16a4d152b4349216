"""URL filter: listed rules first, then naive Bayes on the words of host and path.

Rules name a host, with all its subdomains, and the beginning of a path; the
longest that fits decides.  Other URLs are judged by their words.  Names are
often written without gaps ("cheappills"), so each run of letters is split into
its likeliest words by a unigram model (Viterbi).  The model's words come from a
public BPE vocabulary, weighted by rank, and are counted in the URLs themselves.

No labels are needed: URLs with one of the ``SEEDS`` among their words teach the
multinomial naive Bayes classifier what unwanted URLs look like, the others what
wanted ones do.  It can then also tell them by words that are not listed.  A word
speaks against a URL only on evidence: it is listed, or several unwanted URLs have
it and it is clearly more frequent there.  Rare and common words alone block nothing.

Null URLs, and those without ``://``, have an empty host and path and are
allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

import base64
import math
import os
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

ALLOW, BLOCK = "allow", "block"
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))
#: Words that mark gambling, adult, pharmacy, spam, piracy and advertising sites.
SEEDS = ("adult", "ads", "adware", "bet", "bets", "betting", "casino", "cialis", "escort", "gambling", "jackpot", "lottery",
         "malware", "nude", "phishing", "pills", "poker", "porn", "roulette", "sex", "slots", "spam", "torrent", "tracker",
         "viagra", "warez", "xxx")
LONGEST_WORD = 20
#: Log probability of a letter that belongs to no word.
STRAY = -14.0
#: How many counted words the vocabulary's own order is worth.
PRIOR = 1000.0
#: How many words of each kind of URL are taken for granted, spread like all words.
SMOOTHING = 200.0
#: Unwanted URLs that must have an unlisted word, and how many times likelier it must be there, before it counts against others.
EVIDENCE_URLS, EVIDENCE_TIMES = 3, 2.0
_LETTERS = re.compile("[a-z]+")


def parts(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def vocabulary(path: str) -> dict[str, float]:
    """Lower-case words of a ranked BPE vocabulary (a token in base64 and its rank on each line), with Zipf weights."""
    words = {}
    for line in Path(path).read_bytes().splitlines():
        token, rank = line.split()
        text = base64.b64decode(token)
        if text[:1] == b" " and _LETTERS.fullmatch(word := text[1:].decode("latin-1")) and len(word) > 1:
            words[word] = 1 / (int(rank) + 10)
    for seed in SEEDS:
        words.setdefault(seed, min(words.values()))
    total = sum(words.values())
    return {w: x / total for w, x in words.items()}


def split_words(letters: str, model: dict[str, float]) -> list[str]:
    """The likeliest division of a run of letters into words of ``model`` (log probabilities); stray letters are left out."""
    best = [0.0] + [-math.inf] * len(letters)
    back = [0] * (len(letters) + 1)
    for end in range(1, len(letters) + 1):
        best[end], back[end] = best[end - 1] + STRAY, 0
        for begin in range(max(0, end - LONGEST_WORD), end):
            score = model.get(letters[begin:end])
            if score is not None and best[begin] + score > best[end]:
                best[end], back[end] = best[begin] + score, end - begin
    words, end = [], len(letters)
    while end:
        if back[end]:
            words.append(letters[end - back[end]:end])
        end -= back[end] or 1
    return words[::-1]


def learn_words(urls: DataFrame, words: dict[str, float]) -> dict[str, float]:
    """Log probabilities of the vocabulary's words, counted where URLs (host, path) write them with gaps."""
    spark = urls.sparkSession
    known = spark.createDataFrame([(w,) for w in words], "word string")
    runs = urls.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit("[a-z]+"), F.lit(0))).alias("word"))
    counts = dict(runs.groupBy("word").count().join(known, "word").collect())  # no more rows than the vocabulary has
    total = sum(counts.values()) + PRIOR
    return {w: math.log((counts.get(w, 0) + PRIOR * share) / total) for w, share in words.items()}


def segmenter(spark: SparkSession, model: dict[str, float]):
    """A column function: text to the words in it."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        split = lru_cache(maxsize=100_000)(lambda letters: split_words(letters, sent.value))
        return pa.array([[w for run in _LETTERS.findall((t.as_py() or "").lower()) for w in split(run)] for t in texts],
                        pa.list_(pa.string()))

    return words


def learn_odds(urls: DataFrame, seeds=SEEDS) -> DataFrame:
    """``word`` and ``odds``: how much each word speaks for an unwanted URL.

    ``urls`` has the column ``words``.  There are no more rows than the vocabulary has words.  Both kinds of URL
    count as equally likely beforehand, so that rare kinds are found in small tables too.  Both are smoothed
    towards the words of all URLs: without unwanted URLs every word has odds of 0.
    """
    listed = F.array(*map(F.lit, seeds))
    judged = urls.select("words", F.arrays_overlap("words", listed).cast("int").alias("bad"))
    counts = (judged.select(F.explode("words").alias("word"), "bad")
              .groupBy("word").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")))
    sums = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    expected = SMOOTHING * F.col("n") / max(1, sums["all"])
    odds = (F.log((F.col("bad") + expected) / (sums["bad"] + SMOOTHING))
            - F.log((F.col("n") - F.col("bad") + expected) / (sums["all"] - sums["bad"] + SMOOTHING)))
    known = F.array_contains(listed, F.col("word")) | (F.col("bad") >= EVIDENCE_URLS) & (odds >= math.log(EVIDENCE_TIMES))
    return counts.select("word", F.when(known, odds).otherwise(F.least(odds, F.lit(0.0))).alias("odds"))


def judge(pages: DataFrame, vocabulary_path: str, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the ``words`` and ``odds`` behind it, of every page."""
    spark = pages.sparkSession
    host, path = parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = segmenter(spark, learn_words(urls, vocabulary(vocabulary_path)))
    urls = urls.withColumn("words", words(F.concat_ws("/", "host", "path")))
    odds = spark.sparkContext.broadcast(dict(learn_odds(urls).collect()))

    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        return pa.array([sum((odds.value.get(w, 0.0) for w in x.as_py()), start=0.0) for x in lists], pa.float64())

    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("odds", score("words"))
    judged = F.when(F.col("odds") > 0, BLOCK).otherwise(ALLOW)
    return urls.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "words", "odds")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    return judge(pages, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
