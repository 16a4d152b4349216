"""Hard negatives, lexical search and token files against plain loops over small tables."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ashfall.llm import hard_negatives, lexical_search, token_files

VECTORS = "id long, label int, vector array<float>"


def best_negatives(rows):
    """All scores of all pairs, sorted."""
    out = set()
    for i, label, anchor in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), j, other) for j, other, v in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(-n, j) for n, j, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(i, positive, k + 1, j, -p, n) for k, (n, j) in enumerate(window[:10])}
    return out


def test_hard_negatives_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)  # several pivots and blocks here
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [centres[i % 6] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.3 for i in range(400)]
    vectors += [vectors[0]] * 200  # one very common vector
    rows = [(i, int(rng.integers(4)), [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    odd = [(None, 1, rows[0][2]), (9000, None, rows[0][2]), (9010, 1, None), (9020, 1, [float("nan")] * 8), (9030, 1, [1.0] * 7),
           (9040, 1, [None] * 8), (9050, 1, []), rows[5]]
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("score", F.lit(1)).repartition(5)
    found = hard_negatives.mine(table, F.expr("id % 10 = 0")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == best_negatives(whole)


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.expr("true")).count() == 0


def ranked(docs, items, k):
    """The score of every document for every item."""
    def count(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))

    docs = [(i, c) for i, text in docs if (c := count(text))]
    total, df = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 75 + 25 * c.total() * len(docs) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, n in count(text).items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k])]
    return out


def test_lexical_search_scores_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 16)
    monkeypatch.setattr(lexical_search, "FIRST", 2)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "A_b", "don't", "語"]
    text = lambda n: " ".join(rng.choice(words[:rng.choice([5, 65])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 3, 20, 200]))) for i in range(300)]
    docs += [(1000 + i, docs[0][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, " .,"), (None, "w1 w2"), (7, "w3 w3")]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "?"), (10, "w1 W1 w1 été"), (None, "w2")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("term", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = [tuple(r) for r in lexical_search.search(table, asked, 5).collect()]
    assert sorted(found, key=str) == sorted(ranked(docs, items, 5), key=str)
    assert lexical_search.search(table.limit(0), asked, 5).count() == 0
    assert lexical_search.search(table, asked.limit(0), 5).count() == 0


@pytest.mark.parametrize("top", [1, 3, 500, 60_000])
def test_coded_ids_come_back(top):
    rng = np.random.default_rng(top)
    for n in [0, 1, 2, 700, 9000]:
        ids = np.minimum(rng.geometric(0.01, n), top).astype("<u4")
        assert (token_files.decompress(token_files.compress(ids)) == ids).all()


def test_token_files_hold_the_ids_of_the_library(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    signs = [*"abcXYZ019 .,'!-_\n\t\x00\x1c\x1f\x85 İΣ́ẞ 　語\U0001f600", "'s ", "<|endoftext|>", " word, "]
    docs = [(i, "".join(rng.choice(signs) for _ in range(rng.randrange(80)))) for i in range(500)]
    docs += [(-5, None), (500, ""), (501, "long " * 50_000)]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("part", F.lit("x"))
    token_files.write_ids(table, f"{scratch_dir}/ids", path, block_ids=3000)
    found = token_files.read_ids(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    start = 0
    for (doc_id, text), row in zip(sorted(docs, key=lambda d: d[0]), found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_damaged_blocks_are_noticed(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_ids(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), f"{scratch_dir}/ids", path)
    block = spark.read.parquet(f"{scratch_dir}/ids/blocks").first()
    assert block.checksum == zlib.crc32(token_files.decompress(bytes(block.data)).tobytes())
    damaged = spark.read.parquet(f"{scratch_dir}/ids/blocks").withColumn("checksum", F.col("checksum") + 1)  # made up
    damaged.write.parquet(f"{scratch_dir}/bad/blocks")
    spark.read.parquet(f"{scratch_dir}/ids/starts").write.parquet(f"{scratch_dir}/bad/starts")
    with pytest.raises(Exception, match="damaged"):
        token_files.read_ids(spark, f"{scratch_dir}/bad").collect()


def test_no_documents_make_empty_token_files(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/ids", path)
    assert token_files.read_ids(spark, f"{scratch_dir}/ids").count() == 0
