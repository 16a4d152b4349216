"""Operators on whole corpora: near-duplicates, mixing, shards, vector search, and the pipeline."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ashfall.llm import mixing, near_duplicates, secret_scan, shards, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def make(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, t, "en", source(i), 0) for i, t in enumerate(texts)], DOCS)


def exact_groups(texts):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # groups here span several blocks
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "ONE", "a b c", "a b  c"]
    for _ in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 80, 300]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    found = near_duplicates.near_duplicates(make(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == exact_groups(texts)


def test_one_document_of_each_group_stays(spark):
    table = make(spark, ["a b c d e f", "A b c d e f", None, "z"])
    kept = near_duplicates.keep_first_copies(spark, table.union(table))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3] and kept.columns == table.columns


def test_documents_without_an_id_of_their_own_stay_and_are_masked(spark):
    key = "password = abcdefgh12"  # made up
    texts = [(None, "one text"), (None, f"two {key}"), (None, None), (None, None), (5, "three"), (5, f"a fourth one {key}"), (5, "three")]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts], DOCS)
    kept = near_duplicates.keep_first_copies(spark, table)
    masked = secret_scan.mask_secrets(spark, kept)
    assert sorted((r.doc_id or 0, r.text or "") for r in masked.collect()) == [
        (0, ""), (0, "one text"), (0, "two [secret]"), (5, "a fourth one [secret]"), (5, "three")]


def test_mix_meets_its_targets_without_over_repeating(spark):
    rng = random.Random(2)
    texts = ["w " * rng.randrange(1, 400) for _ in range(600)] + [None, ""]
    mixed = mixing.mix(make(spark, texts, lambda i: ["a", "b", "c", None][i % 4] if i % 3 else "a"), block_words=32, shard_blocks=100)
    rows = mixed.docs.collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert len(rows) == len(texts)
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) < 0.03 * wanted
    assert sum(target.values()) == sum(r.size for r in rows)
    per_shard = mixed.slots.groupBy("shard").count().orderBy("shard").collect()
    assert {r["count"] for r in per_shard[:-1]} == {100}
    again = mixing.mix(make(spark, texts, lambda i: ["a", "b", "c", None][i % 4] if i % 3 else "a"), block_words=32, shard_blocks=100)
    assert {r.doc_id: r.taken for r in again.docs.collect()} == {r.doc_id: r.taken for r in rows}


def test_mixed_blocks_hold_the_texts(spark):
    texts = [" ".join(f"d{i}é{k}" for k in range(n)) + " \n" for i, n in enumerate([700, 3, 40, 1, 95, 16, 260])] + [None, " "]
    docs = make(spark, texts, lambda i: "ab"[i % 2])
    mixed = mixing.mix(docs, weights=(1, 1), block_words=16, shard_blocks=10)
    taken, blocks, cut = Counter(), {}, {}
    for s in mixed.slots.collect():
        blocks[s.source_no, s.block] = sum(p.words for p in s.pieces)
        for p in s.pieces:
            assert p.words == len(p.doc.text.split()) and p.begin // 16 == s.block
            taken[p.doc.doc_id] += p.words
            cut[p.doc.doc_id, p.begin] = p.doc.text
    assert {r.doc_id: r.taken for r in mixed.docs.collect()} == {i: taken[i] for i in range(len(texts))}
    assert sum(n != 16 for n in blocks.values()) <= 2  # only the last block of a source is shorter
    for i in (1, 3, 5):  # the smaller source is repeated, so all of it is taken
        assert "".join(cut[k] for k in sorted(cut) if k[0] == i) == texts[i]
    rows = mixing.mixed_texts(spark, docs)
    assert rows.columns == docs.columns
    words = Counter()
    for r in rows.collect():
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - t) < 0.1 * t for s, t in {r.source: r.target for r in mixed.docs.collect()}.items())


def test_targets_above_the_repeat_limit_are_shared_out():
    assert mixing.targets([10, 100, 0], [5, 1, 9], 3) == [30, 80, 0]
    assert mixing.targets([], [], 3) == []


def test_index_permutation_hits_every_index_once(spark):
    for size in (1, 2, 97):
        hit = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(4)).alias("p")).collect()
        assert sorted(r.p for r in hit) == list(range(size))


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = ["x" * rng.randrange(1, 900) + str(i % 700) for i in range(2000)] + ["copy"] * 50 + [None, ""]
    rows = shards.shard_documents(make(spark, texts)).collect()
    sizes, slots, copies = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        copies[texts[r.doc_id] or ""].add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in copies.values())


def test_one_huge_group_of_copies_is_spread(spark):
    sizes = Counter()
    for r in shards.shard_documents(make(spark, ["same text"] * 1000)).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) < 1.5 * min(sizes.values())


def test_only_the_heavy_group_is_dealt_out(spark):
    texts = ["m" * 300] * 500 + [f"{i % 400:03d}" + "x" * (i % 400) for i in range(1600)]
    sizes, groups = Counter(), defaultdict(set)
    for r in shards.shard_documents(make(spark, texts)).collect():
        sizes[r.shard] += r.size
        groups[texts[r.doc_id]].add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.2 * min(sizes.values())
    assert [t for t, found in groups.items() if len(found) > 1] == ["m" * 300]


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((3000, 24)) + 2 * rng.standard_normal((12, 24))[rng.integers(0, 12, 3000)]
    x[100:140] = x[100]  # equal vectors: the smaller id comes first
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest(table, lambda i: i % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len({v for v, _ in found[q]} & set(np.argsort(-near, kind="stable")[:5].tolist()))
        assert all(abs(near[v] - s) < 1e-12 for v, s in found[q])
    assert set(found) == set(range(0, 3000, 50)) and hits / (5 * 60) >= 0.9
    assert [v for v, _ in found[100]] == [101, 102, 103, 104, 105]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in vector_search.nearest(table, lambda i: i == 0, 5).collect()] == [(0, 1)]
    assert vector_search.nearest(table.where("vec_id > 5"), lambda i: i == 0, 5).count() == 0


def test_empty_corpora(spark):
    none = make(spark, [])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix(none).docs.count() == 0
    assert shards.shard_documents(none).count() == 0


def test_pipeline_keeps_the_columns_and_ends_in_tokens(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    assert out.where("size(token_ids) = 0").count() == 0 and out.count() > 100
