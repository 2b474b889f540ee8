"""A trie of conversation openings, to serve or train on shared turns only once.

Conversations are cut into shards by id. In a shard, every (position, turn) has a bitset of the conversations that hold
it. From the root down, a node's bitset and the bitsets of the next position give its children, their sizes and the
conversations that end there. A node's key is a digest of its turns, so shards agree on it and their nodes are summed
by key; a common opening costs one row for each shard.

Sums over subtrees need neither one task for each subtree nor one pass for each level. A node belongs to its smallest
conversation, so each conversation owns the end of its own path, its chain. What lies below a node is the rest of its
owner's chain, and the whole chains of its other members. In a shard the members of a node sit side by side, so their
chains are added up as the difference of two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.llm.running_digests import joined_digests
from staffscope.sources.tables import materialize

#: A shard is full at so many conversations or turns; a conversation is never cut.
SHARD_CONVERSATIONS, SHARD_TURNS = 2_048, 100_000
#: Nodes that leave a task at a time.
NODES = 10_000
ROOT = bytes(16)
LOCAL = "shard bigint, node binary, parent binary, depth bigint, chars bigint, conv_id bigint, n_convs bigint, seat int, ended array<bigint>"
LOCAL_ARROW = pa.schema(
    [("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()),
     ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("seat", pa.int32()), ("ended", pa.list_(pa.int64()))]
)


class Path(NamedTuple):
    """A conversation: its id, and digest and length of each turn."""

    conv_id: int
    turns: list[bytes]
    chars: list[int]


class Trie(NamedTuple):
    """`nodes` has a row for each node by its key `node`; `ends` the ids of conversations that end at a node, by shard in ascending order."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(shard: list[Path]) -> Iterator[tuple]:
    """The nodes of some conversations in ascending order of id, as rows of `LOCAL`.

    Members of a node have neighbouring seats, from `seat` on: those that end there, then those of each child.
    """
    ends: dict[int, int] = {}
    for k, path in enumerate(shard):
        ends[len(path.turns)] = ends.get(len(path.turns), 0) | 1 << k
    shared = sorted(len(path.turns) for path in shard)[-2] if len(shard) > 1 else 0  # beyond it one conversation is alone
    postings: dict[tuple[int, bytes], int] = {}
    for k, path in enumerate(shard):
        for at in enumerate(path.turns[:shared]):
            postings[at] = postings.get(at, 0) | 1 << k

    def lowest(bits: int) -> int:
        return (bits & -bits).bit_length() - 1

    open_nodes = [((1 << len(shard)) - 1, 0, ROOT, None, 0)]
    while open_nodes:
        bits, depth, node, parent, seat = open_nodes.pop()
        ending, first = bits & ends.get(depth, 0), shard[lowest(bits)]
        rest, ended = bits ^ ending, []
        while ending:
            ended.append(shard[lowest(ending)].conv_id)
            ending &= ending - 1
        yield shard[0].conv_id, node, parent, depth, first.chars[depth - 1] if depth else 0, first.conv_id, bits.bit_count(), seat, ended
        seat += len(ended)
        while rest:
            turn = shard[lowest(rest)].turns[depth]
            child = rest & postings[depth, turn] if rest & (rest - 1) else rest
            open_nodes.append((child, depth + 1, blake2b(node + turn, digest_size=16).digest(), node, seat))
            seat += child.bit_count()
            rest ^= child


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[Path]]:
    """Cut rows (conv_id, digest, chars), sorted by conversation, into shards. A row without digest only names a conversation."""
    shard, turns = [], 0
    for batch in batches:
        for conv_id, digest, chars in zip(*(column.to_pylist() for column in batch.columns)):
            if not shard or shard[-1].conv_id != conv_id:
                if len(shard) >= size or turns >= SHARD_TURNS:
                    yield shard
                    shard, turns = [], 0
                shard.append(Path(conv_id, [], []))
            if digest is not None:
                shard[-1].turns.append(digest)
                shard[-1].chars.append(chars)
                turns += 1
    if shard:
        yield shard


def _local_nodes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(map(shard_nodes, _shards(batches, size)))
    while some := list(islice(rows, NODES)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), LOCAL_ARROW)], schema=LOCAL_ARROW)


def _members_sum(name: str) -> Column:
    """Sum over a local node's members, from the shard's running sums."""
    before = F.when(F.col("seat") > 0, F.element_at("sums", F.col("seat"))[name]).otherwise(F.lit(0))
    return F.element_at("sums", (F.col("seat") + F.col("n_convs")).cast("int"))[name] - before


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD_CONVERSATIONS) -> Trie:
    """The trie of the conversations in `turns` (conv_id, turn, role, text), and of those that only `conversations` (conv_id) names.

    Turns are taken in the order of `turn`, null first; those with equal `turn` in the order of a digest, repeated rows
    one after the other. Null roles and texts equal empty ones. Rows without conv_id are left out, other columns are not
    read. Without conversations there is no node. Columns of `nodes`: node, conv_id (its smallest member), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_chars: what storing each shared turn once saves below it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), digest.alias("digest"), F.length(text).cast("bigint").alias("chars"), "turn")
    if conversations is not None:
        names = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(names, allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    local = materialize(rows.select("conv_id", "digest", "chars").mapInArrow(partial(_local_nodes, size=shard_size), LOCAL), "trie_shards")

    nodes = local.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("parent", "depth", "chars", "conv_id")), F.sum("n_convs").alias("n_convs"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("chars"),
    })
    nodes = materialize(nodes, "trie_nodes")

    own = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    chains = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    seats = local.select("shard", F.posexplode("ended").alias("k", "conv_id"), "seat").withColumn("seat", F.col("seat") + F.col("k"))
    upto = Window.partitionBy("shard").orderBy("seat")
    seats = seats.join(chains, "conv_id", "left").select("shard", "seat", *(F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c) for c in ("leaves", "saved")))
    sums = seats.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("seat", "leaves", "saved"))).alias("sums"))
    below = local.select("shard", "node", "seat", "n_convs").join(sums, "shard")
    below = below.select("node", _members_sum("leaves").alias("all_leaves"), _members_sum("saved").alias("all_saved"))
    below = below.groupBy("node").agg(F.sum("all_leaves").alias("all_leaves"), F.sum("all_saved").alias("all_saved"))

    rest = {f"{c}_{part}": F.sum(c).over(w) for c in ("leaves", "saved") for part, w in (("rest", own), ("chain", Window.partitionBy("conv_id")))}
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumns(rest).join(below, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("all_leaves") - F.col("leaves_chain") + F.col("leaves_rest")).alias("n_leaves"),
        (F.col("all_saved") - F.col("saved_chain") + F.col("saved_rest")).alias("saved_chars"),
    )
    return Trie(nodes, local.where(F.size("ended") > 0).select("node", "shard", "ended"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node, read shard after shard: `node` and `sha256`."""
    rows = ends.repartition("node").sortWithinPartitions("node", "shard")
    return joined_digests(rows.select("node", F.array_join("ended", ",").alias("ids")), ",")
