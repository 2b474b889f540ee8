"""Exact and near duplicates against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from staffscope.llm import digest_index, ngram_join, shared_buckets, vector_forest
from staffscope.session import run_folder


def test_digest_index_over_two_batches(spark):
    schema = "doc_id long, text string, keep_id string"
    first = spark.createDataFrame([(1, "A b", "x"), (2, "a B", "x"), (3, None, "x"), (4, "", "x"), (5, "Ä", "x"), (6, "ä", "x")], schema)
    index = digest_index.DigestIndex(spark, run_folder(spark, "test_index"), 4)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in digest_index.deduplicate(first, index).collect()}
    assert found == {1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True)}
    # A later batch, through an index opened anew on the same folder, drops what is there already.
    again = digest_index.DigestIndex(spark, index.path, 4)
    second = spark.createDataFrame([(7, "a b", "x"), (8, "new", "x")], schema)
    assert {r["doc_id"]: r["keep_id"] for r in digest_index.deduplicate(second, again).collect()} == {7: 2, 8: 8}
    assert digest_index.deduplicate(first.limit(0), again).count() == 0
    # Looking texts up moves the batch's digests, not the index.
    groups = spark.createDataFrame([(bytearray(b"x"),)], "digest binary")
    plan = again.find(groups)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def expected(keys, linked):
    """Links and smallest reachable key by brute force."""
    links, low = {k: 0 for k in keys}, {k: k for k in keys}
    pairs = [(a, b) for a in keys for b in keys if a != b and linked(a, b)]
    for a, _ in pairs:
        links[a] += 1
    for _ in keys:
        for a, b in pairs:
            low[a] = min(low[a], low[b])
    return {k: (links[k], low[k]) for k in keys}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared_buckets, "TILE", 7)
    monkeypatch.setattr(ngram_join, "SMALL", 5)
    rng = random.Random(2)
    texts = {0: "", 1: None, 2: "Too short", 3: "too SHORT!", 4: "!?"}
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    for key in range(5, 60):
        words = list(base) if key % 3 else [f"v{rng.randrange(900)}" for _ in range(60)]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
        texts[key] = " ".join(words)
    sets = {k: set(ngram_join.ngram_set(t or "", 5).tolist()) for k, t in texts.items()}
    truth = expected(list(texts), lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = ngram_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_links"], r["component_id"]) for r in found} == truth
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF", 20)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = [(k, (centres[k % 40] + rng.standard_normal(16) * 0.15).tolist(), k % 2) for k in range(200)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] + [1.0] * 15, 1), (203, rows[0][1], None), (204, rows[0][1], 0), (205, [None] + [1.0] * 15, 1), (206, [], 1)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows + odd[4:5]}
    label = {k: part for k, _, part in rows + odd}
    truth = expected([k for k, _, _ in rows + odd], lambda a, b: a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.93)
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_forest.near_vectors(vectors).collect()}
    missed = sum(max(0, truth[k][0] - found[k][0]) for k in truth)
    assert all(found[k][0] <= truth[k][0] for k in truth) and missed <= 0.1 * sum(n for n, _ in truth.values())
    assert vector_forest.near_vectors(vectors.limit(0)).count() == 0


def test_deep_trees_hold_few_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF", 10)
    rng = np.random.default_rng(5)
    units = rng.standard_normal((4000, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    items = spark.createDataFrame([(k, 1, u.tolist()) for k, u in enumerate(units)], "item long, label int, unit array<double>")
    assert vector_forest.leaves(items).count() < 2.7 * vector_forest.TREES * len(units)
