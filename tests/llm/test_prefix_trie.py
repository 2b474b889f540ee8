"""The trie of conversations, compared with one built turn by turn from all of them; all turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from staffscope.llm import prefix_trie
from staffscope.llm.jobs import trie_report

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows: list[tuple], ids: set[int]) -> set[tuple]:
    paths = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    found = set()
    for node, inside in members.items():
        depth = len(node)
        below = [n for n in members if n[:depth] == node]
        children = [n for n in below if len(n) == depth + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in inside if len(paths[c]) == depth)
        parent = members[node[:-1]][0] if depth else None
        found.add((inside[0], depth, parent, len(inside), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found


def made_up_turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(-5, 400), 90):
        for turn in range(rng.choice([1, 2, 3, 5, 12])):
            rows.append((conv_id, turn or None, rng.choice(["user", "user", None]), rng.choice(["é", "ab", ""]) if turn < 4 else rng.choice("xyz")))
    rows += [(500 + k, turn, "user", "copy") for k in range(40) for turn in range(6)]
    rows += rng.sample(rows, 9)  # repeated rows
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size", [2_048, 3])
def test_equals_the_plain_trie(spark, size):
    rows = made_up_turns(size)
    ids = {r[0] for r in rows} | {1000, -9}
    turns = spark.createDataFrame([(*r, 7) for r in rows] + [(None, 1, "user", "no conversation", 7)], f"{SCHEMA}, node int")
    found = [tuple(r) for r in trie_report(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long"), size).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows, ids)


def test_shards_are_cut_at_their_size():
    shard = [prefix_trie.Path(c, [b"a"] * 3, [1] * 3) for c in range(5)]
    assert [(r[3], r[6], r[8]) for r in prefix_trie.shard_nodes(shard)] == [(0, 5, []), (1, 5, []), (2, 5, []), (3, 5, [0, 1, 2, 3, 4])]


def test_no_conversations(spark):
    assert trie_report(spark.createDataFrame([], SCHEMA)).collect() == []
