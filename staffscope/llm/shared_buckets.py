"""Find links between items that share a bucket, each link once, without listing pairs.

Candidate search puts every item in several buckets. Two items are compared in the first
bucket that they share, so counts need no list of pairs to remove repeats from. A large
bucket is cut into tiles that are compared two by two in separate tasks: every pair is
still compared, and no task holds more than two tiles. What leaves a task is one row per
item: how many links it has, and a linked item with a smaller id to walk to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.sources.tables import materialize

#: Items of a tile.
TILE = 500

#: From the payloads of two lists of items to the matrix of which pairs link.
Linked = Callable[[list, list], np.ndarray]


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of consecutive rows with equal `keys`, across the borders of batches."""
    open_rows: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[keys].to_numpy()
        edges = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if len(values) and open_rows and (open_rows[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(open_rows)
            open_rows = []
        starts = [0, *edges, len(batch)]
        for lo, hi in zip(starts[:-2], starts[1:-1]):
            yield pd.concat([*open_rows, batch.iloc[lo:hi]]) if open_rows else batch.iloc[lo:hi]
            open_rows = []
        if len(batch):
            open_rows.append(batch.iloc[starts[-2] :])
    if open_rows:
        yield pd.concat(open_rows)


def with_sizes(members: DataFrame) -> DataFrame:
    """Add `size`, the items of the row's bucket, and drop buckets of one. `members` has bucket and item."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def _met_before(bucket: int, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which pairs share a bucket with a smaller number."""
    earlier = [[x[x < bucket] for x in side] for side in (a, b)]
    known = np.unique(np.concatenate([*earlier[0], *earlier[1], np.array([], np.int64)]))
    marks = []
    for side in earlier:
        mark = np.zeros((len(side), len(known)), np.float32)
        for row, found in enumerate(side):
            mark[row, np.searchsorted(known, found)] = 1
        marks.append(mark)
    return marks[0] @ marks[1].T > 0


def bucket_links(members: DataFrame, items: DataFrame, linked: Linked, by_bucket: bool = False) -> DataFrame:
    """Return item, links and towards for each item, bucket and tile in which the item has a link.

    `members` has bucket and item (longs, no row twice), `items` has item, weight and payload, a row per item. links
    sums the weights of the linked items; towards is the smallest item of the linked group that the item belongs to.
    With `by_bucket`, the bucket is returned as well.
    """
    members = materialize(with_sizes(members), "shared_buckets")
    lists = members.groupBy("item").agg(F.array_sort(F.collect_set("bucket")).alias("buckets"))
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    rows = members.join(lists.join(items, "item"), "item").withColumn("tiles", tiles).withColumn("tile", F.expr("cast(pmod(xxhash64(item), tiles) as int)"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    rows = rows.select("*", other).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    keys = ["bucket", "low", "high"]
    rows = rows.select(*keys, "tile", "item", "weight", "buckets", "payload").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for group in groups(batches, keys):
            bucket, low, high = group[keys].iloc[0]
            first, second = group[group["tile"] == low], group[group["tile"] == high]
            if len(group) < 2 or first.empty or second.empty:
                continue
            link = linked(first["payload"].tolist(), second["payload"].tolist())
            if low == high:
                np.fill_diagonal(link, False)
            if not link.any():
                continue
            link &= ~_met_before(bucket, first["buckets"].tolist(), second["buckets"].tolist())
            found = _summed(first, second, link, low == high)
            out.append(found.assign(bucket=bucket))
            size += len(found)
            if size > 10_000:
                yield pd.concat(out)
                out, size = [], 0
        if out:
            yield pd.concat(out)

    found = rows.mapInPandas(compare, "item long, links long, towards long, bucket long")
    return found if by_bucket else found.drop("bucket")


def _summed(first: pd.DataFrame, second: pd.DataFrame, link: np.ndarray, same: bool) -> pd.DataFrame:
    a, b = first["item"].to_numpy(), second["item"].to_numpy()
    parts = [(a, link @ second["weight"].to_numpy())]
    if not same:
        parts.append((b, first["weight"].to_numpy() @ link))
    items, links = (np.concatenate(x) for x in zip(*parts))
    kept = links > 0
    # Walk to smaller ids until nothing changes: the smallest item of each linked group.
    towards_a, towards_b = a.copy(), b.copy()
    while True:
        top = np.iinfo(np.int64).max
        new_a = np.minimum(towards_a, np.where(link, towards_b[None, :], top).min(axis=1, initial=top))
        new_b = np.minimum(towards_b, np.where(link, new_a[:, None], top).min(axis=0, initial=top))
        if same:
            new_a = new_b = np.minimum(new_a, new_b)
        if (new_a == towards_a).all() and (new_b == towards_b).all():
            break
        towards_a, towards_b = new_a, new_b
    towards = towards_a if same else np.concatenate([towards_a, towards_b])
    return pd.DataFrame({"item": items[kept], "links": links[kept].astype(np.int64), "towards": towards[kept]})


def components(edges: DataFrame) -> DataFrame:
    """Return item and component, the smallest item reachable, for the items of `edges` (item, towards).

    Every round takes over the smallest label among the neighbours and then the label's own label, so the number of
    rounds grows with the logarithm of the longest path. Each round is stored, and only its number of changes is
    read by the driver.
    """
    both = edges.where("item != towards").select("item", "towards").distinct()
    both = materialize(both.unionByName(both.select(F.col("towards").alias("item"), F.col("item").alias("towards"))), "components")
    labels = materialize(both.groupBy("item").agg(F.least("item", F.min("towards")).alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("item", "towards"), "towards").groupBy("item").agg(F.min("component").alias("near"))
        lower = labels.join(near, "item").select("item", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("item").alias("next"), F.col("component").alias("beyond"))
        moved = lower.join(jump, "next").select("item", F.col("component").alias("old"), F.least("next", "beyond").alias("component"))
        moved = materialize(moved, "components")
        labels = moved.drop("old")
        if moved.where("old != component").isEmpty():
            return labels
