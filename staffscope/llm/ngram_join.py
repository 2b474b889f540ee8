"""Near-duplicate documents: chosen-path join on the Jaccard similarity of word n-grams.

Documents with the same set of n-grams form a class, and one of them stands for it. Its set
is represented by `HASHES` min-hash values. A run splits the classes by one such value,
that is by a sampled n-gram that they share; a bucket that stays large is split again by
two more values, chosen by the bucket itself. Small buckets are compared pair by pair, and
runs are repeated with other values until two documents at the threshold have met with the
target probability. Pairs that the min-hash values leave open are decided on the full sets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.shared_buckets import bucket_links, components
from staffscope.llm.tokens import BATCH, texts_of
from staffscope.sources.tables import materialize

#: Min-hash values of a document.
HASHES = 64
#: Largest bucket that is not split, and how often a bucket is split at most.
SMALL, SPLITS = 250, 8
#: A part of a bucket with a larger share of it than this holds near copies of each other, which no split parts.
STUCK = 0.7
#: How far the estimate from min-hash values may lie below the threshold: four standard deviations.
MARGIN = 4 * math.sqrt(0.16 / HASHES)
#: N-grams of two lists of sets that are compared at a time, and words whose hashes a worker remembers.
STRETCH, REMEMBERED = 16_384, 150_000
WORD = re.compile(r"\w+")
#: Odd numbers: multiplying by one puts the n-grams in a random order.
FACTORS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _word_hashes() -> dict[str, int]:
    return {}


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted 63-bit hashes of the text's distinct n-grams of lower-case words; a shorter text is one n-gram."""
    words = WORD.findall(text.lower())
    if not words:
        return np.array([], np.uint64)
    known = _word_hashes()
    if len(known) > REMEMBERED:
        known.clear()
    for word in (w for w in set(words) if w not in known):
        known[word] = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(n, len(codes))
    total = np.zeros(len(codes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : len(codes) - n + 1 + k]
    total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(1))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """`HASHES` min-hash values of a set, as 32-bit numbers."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):
        low = np.minimum(low, (FACTORS[:, None] * grams[None, at : at + 4096]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability `recall`, even if its buckets were split twice."""
    meet = threshold * (1 - (1 - threshold) ** 2) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _signatures(rows: DataFrame, n: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                sets = [ngram_set(text, n) for text in texts_of(batch.column(1))]
                digests = pa.array([blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary())
                values = np.concatenate([min_hashes(x) for x in sets])
                yield pa.RecordBatch.from_arrays([batch.column(0), digests, pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, HASHES, dtype=np.int32)), pa.array(values))], ["key", "digest", "hashes"])

    return rows.mapInArrow(sign, "key long, digest binary, hashes array<int>")


def _buckets(classes: DataFrame, runs: int) -> DataFrame:
    """bucket, item: the buckets in which the classes are compared."""
    root = F.transform(F.sequence(F.lit(1), F.lit(runs)), lambda r: F.xxhash64(r, F.element_at("hashes", r)))
    level = classes.select("item", "hashes", F.lit(None).cast("long").alias("parent"), F.explode(root).alias("bucket"))
    done = None
    for split in range(SPLITS + 1):
        sizes = level.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        level = materialize(level.join(sizes, "bucket"), "ngram_join")
        stuck = F.coalesce(F.col("size") > STUCK * F.col("parent"), F.lit(False))
        final = (F.col("size") <= SMALL) | stuck | F.lit(split == SPLITS)
        small, large = level.where(final).select("bucket", "item"), level.where(~final)
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            break
        # The bucket itself picks the two values by which its members are split further.
        picks = [F.pmod(F.xxhash64("bucket", F.lit(k)), F.lit(HASHES // 2)).cast("int") + 1 + k * (HASHES // 2) for k in (0, 1)]
        children = F.array(*(F.xxhash64("bucket", F.lit(k), F.element_at("hashes", pick)) for k, pick in enumerate(picks)))
        level = large.select("item", "hashes", F.col("size").alias("parent"), F.explode(children).alias("bucket"))
    return done.distinct()


def _estimate(threshold: float):
    def linked(a: list, b: list) -> np.ndarray:
        left, right = np.stack(a), np.stack(b)
        same = np.zeros((len(a), len(b)), np.int16)
        for k in range(HASHES):
            same += left[:, k, None] == right[None, :, k]
        return same >= (threshold - MARGIN) * HASHES

    return linked


def _exact(threshold: float):
    def linked(a: list, b: list) -> np.ndarray:
        sizes = [np.array([len(x) for x in side]) for side in (a, b)]
        # The n-grams are spread evenly over their range, so each stretch of it holds a small part of every set.
        stretches = int(sum(map(np.sum, sizes))) // STRETCH + 1
        borders = np.linspace(0, 2**63, stretches + 1)[1:-1].astype(np.int64)
        cuts = [[np.concatenate([[0], np.searchsorted(x, borders), [len(x)]]) for x in side] for side in (a, b)]
        shared = np.zeros((len(a), len(b)), np.float64)
        for k in range(stretches):
            parts = [[x[cut[k] : cut[k + 1]] for x, cut in zip(side, found)] for side, found in zip((a, b), cuts)]
            left, right = (np.concatenate(side) for side in parts)
            known = np.intersect1d(left, right)
            marks = []
            for side, grams in zip(parts, (left, right)):
                owner = np.repeat(np.arange(len(side)), list(map(len, side)))
                at = np.minimum(np.searchsorted(known, grams), max(0, len(known) - 1))
                both = known[at] == grams if len(known) else np.zeros(len(grams), bool)
                mark = np.zeros((len(side), len(known)), np.float32)
                mark[owner[both], at[both]] = 1
                marks.append(mark)
            shared += marks[0] @ marks[1].T
        return shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-9

    return linked


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Return `key`, n_links, component_id and kept, a row for each row of `docs`.

    Two rows link if the Jaccard similarity of their sets of n-grams of lower-case words is `threshold` or more. A text
    shorter than n words is one n-gram, so short texts link if their words are equal; texts without words (null, empty)
    link with nothing. n_links counts the other rows linked directly, component_id is the smallest key reachable by
    links, itself included, and kept marks that row. Keys must be whole numbers; rows with a null key get no links and
    are kept, rows with equal keys share a component. Other columns of `docs` are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = materialize(_signatures(rows, n), "ngram_join")
    classes = signed.where("digest is not null and key is not null").groupBy("digest").agg(F.min("key").alias("item"), F.count(F.lit(1)).alias("weight"), F.any_value("hashes").alias("hashes"))
    classes = materialize(classes, "ngram_join")
    buckets = materialize(_buckets(classes, runs_for(threshold, recall)), "ngram_join")
    close = bucket_links(buckets, classes.select("item", "weight", F.col("hashes").alias("payload")), _estimate(threshold), by_bucket=True)
    close = materialize(close.select("bucket", "item").distinct(), "ngram_join")
    sets = _sets(rows.join(close.select(F.col("item").alias("key")).distinct(), "key", "left_semi"), n)
    items = classes.select("item", "weight", "digest").join(sets, ["item", "digest"]).drop("digest").dropDuplicates(["item"])
    links = materialize(bucket_links(close, items, _exact(threshold)), "ngram_join")
    per_class = links.groupBy("item").agg(F.sum("links").alias("links")).join(components(links), "item", "left")
    per_class = classes.select("digest", "item", "weight").join(per_class, "item", "left")
    per_class = per_class.select("digest", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "item").alias("component_id"))
    found = signed.select("key", F.when(F.col("key").isNotNull(), F.col("digest")).alias("digest")).join(per_class, "digest", "left")
    component = F.coalesce("component_id", "key")
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def _sets(rows: DataFrame, n: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                sets = [ngram_set(text, n) for text in texts_of(batch.column(1))]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                digests = pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), digests, grams], ["item", "digest", "payload"])

    return rows.mapInArrow(build, "item long, digest binary, payload array<long>")
