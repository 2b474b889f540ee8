"""Near-duplicate vectors: a forest of random-projection trees, exact cosines within leaves.

Every tree splits the vectors of a label again and again at random planes through the
origin. A vector close to a plane goes to both sides, so close vectors seldom part, and
what one tree parts another keeps together. The zone around the planes narrows from level
to level, so a vector has a bounded number of copies however deep the trees grow. A node's plane follows from its number alone:
no tree has to be built, sent around or kept. Leaves that are still large are split
further in the next pass; what cannot be split (near copies of each other) is compared
tile by tile. Only pairs whose exact cosine reaches the threshold link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.shared_buckets import bucket_links, components
from staffscope.sources.tables import materialize

#: Trees, the distance from a plane within which a vector goes to both sides (in widths of the
#: projections, 1 / sqrt(dimensions)), and the vectors that a leaf should hold at most.
TREES, SPILL, LEAF = 12, 0.25, 400
#: That distance shrinks by this factor from level to level. About a fifth of the vectors go to both sides at the
#: first level, so a tree holds fewer than exp(0.2 / (1 - 0.8)) = 2.7 copies of each on average, at any depth.
NARROWING = 0.8
#: Splits of a pass, and how many passes follow for leaves that stay large.
DEPTH, PASSES = 5, 4


def _plane(node: int, dimensions: int) -> np.ndarray:
    plane = np.random.default_rng(node & (2**63 - 1)).standard_normal(dimensions)
    return plane / np.linalg.norm(plane)


def _mixed(nodes: np.ndarray, side: int) -> np.ndarray:
    """Numbers of the child nodes."""
    mixed = (nodes.view(np.uint64) + np.uint64(side + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _descend(rows: DataFrame, top: int, depth: int) -> DataFrame:
    """Send each row (bucket, item, unit) from level `top` down `depth` levels; a row comes out in every leaf that it reaches."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sizes = batch["unit"].map(len).to_numpy()
            for size in np.unique(sizes):
                part = batch[sizes == size]
                units, nodes, at = np.stack(part["unit"].tolist()), part["bucket"].to_numpy(np.int64), np.arange(len(part))
                for level in range(top, top + depth):
                    far = np.empty(len(nodes))
                    order = np.argsort(nodes, kind="stable")
                    for group in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
                        far[group] = units[at[group]] @ _plane(int(nodes[group[0]]), size)
                    spill = SPILL * NARROWING**level / math.sqrt(size)
                    left, right = far < spill, far > -spill
                    nodes, at = np.concatenate([_mixed(nodes[left], 0), _mixed(nodes[right], 1)]), np.concatenate([at[left], at[right]])
                yield pd.DataFrame({"bucket": nodes, "item": part["item"].to_numpy()[at]})

    return rows.select("bucket", "item", "unit").mapInPandas(split, "bucket long, item long")


def leaves(items: DataFrame) -> DataFrame:
    """bucket, item: the leaves of all trees."""
    roots = F.explode(F.transform(F.sequence(F.lit(1), F.lit(TREES)), lambda tree: F.xxhash64(tree, "label", F.size("unit")))).alias("bucket")
    level, done = items.select("item", "unit", roots), None
    for last in range(PASSES + 1):
        sizes = level.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        level = materialize(level.join(sizes, "bucket"), "vector_forest")
        found = level.where((F.col("size") <= LEAF) | F.lit(last == PASSES)).select("bucket", "item")
        done = found if done is None else done.unionByName(found)
        deeper = level.where(F.col("size") > LEAF)
        if last == PASSES or deeper.isEmpty():
            return done.distinct()
        level = _descend(deeper, last * DEPTH, DEPTH).join(items.select("item", "unit"), "item")


def _cosine(threshold: float):
    def linked(a: list, b: list) -> np.ndarray:
        return np.stack(a) @ np.stack(b).T >= threshold

    return linked


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is worked out once for each row, not once for each component."""
    return F.transform(F.array(value), then)[0]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93) -> DataFrame:
    """Return `key`, n_links, component_id and kept, a row for each row of `vectors`.

    Two vectors link if their labels are equal and not null, their lengths are equal and their cosine, in double
    precision, is `threshold` or more. A vector that is null, empty or zero, or that holds a null, NaN or infinite component,
    links with nothing. n_links counts the other vectors linked directly, component_id is the smallest key reachable by
    links, itself included, and kept marks that row. Equal vectors are compared once, however many there are. Rows with
    a null key get no links and are kept; rows with equal keys share a component. Other columns are not read.
    """
    doubles = F.col(vector).cast("array<double>")
    good = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    top = F.array_max(F.transform(doubles, lambda x: F.abs(x)))
    # Scaled by its largest component first, so that no square overflows or vanishes.
    scaled = _given(top, lambda t: F.transform(doubles, lambda x: x / t))
    unit = _given(scaled, lambda v: _given(F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)), lambda norm: F.transform(v, lambda x: x / norm)))
    usable = good & F.col(label).isNotNull() & F.col(key).isNotNull() & (top > 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.when(usable, F.struct(F.col(label).alias("label"), unit.alias("unit"))).alias("same"))
    rows = materialize(rows.withColumn("digest", F.when(F.col("same").isNotNull(), F.sha2(F.to_json("same"), 256))), "vector_forest")
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("key").alias("item"), F.count(F.lit(1)).alias("weight"), F.any_value("same").alias("same"))
    # Rows with equal keys but different vectors can lead several classes; one of them stands for the key.
    classes = materialize(classes.select("digest", "item", "weight", "same.*").dropDuplicates(["item"]), "vector_forest")
    links = materialize(bucket_links(leaves(classes), classes.select("item", "weight", F.col("unit").alias("payload")), _cosine(threshold)), "vector_forest")
    per_class = links.groupBy("item").agg(F.sum("links").alias("links")).join(components(links), "item", "left")
    per_class = classes.select("digest", "item", "weight").join(per_class, "item", "left").select("digest", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "item").alias("component_id"))
    found = rows.select("key", "digest").join(per_class, "digest", "left")
    component = F.coalesce("component_id", "key")
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
