"""Gap-free integer surrogate keys, numbered in parallel.

Rows are range-partitioned on their natural key into a fixed number of
slices, sorted inside each slice and stored once.  One small aggregate counts each slice; a running total over those
counts (one row per slice, so its size is bounded by the slice count) gives
each slice its first number; inside a slice, ``row_number`` ordered by the
key numbers the rows.  The result is exactly ``start .. start+n-1`` in key
order, with no single-task global sort, and deterministic for unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.sources.tables import materialize


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def assign_keys(df: DataFrame, order_by: list[str], name: str, start: int = 1, buckets: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows of ``df`` from ``start`` without gaps, in ``order_by`` order.

    ``order_by`` is the natural key, ascending with NULLs first; ``name``
    becomes the first column.  Equal keys get distinct numbers in no
    particular order.
    """
    out = ordered_keys(df, [F.col(c).asc_nulls_first() for c in order_by], name, start, buckets)
    return out.select(name, *df.columns)


def next_key(existing: DataFrame, name: str) -> int:
    """First free number after the keys already in ``existing``."""
    top = existing.agg(F.max(name)).first()[0]
    return int(top or 0) + 1


def append_with_keys(existing: DataFrame, batch: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Number ``batch`` so that it continues the sequence of ``existing`` without gaps."""
    return assign_keys(batch, order_by, name, start=next_key(existing, name))


def ordered_keys(df: DataFrame, order_by: list, name: str, start: int = 1, buckets: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows of ``df`` in the order ``order_by`` (columns, may be descending).

    Rows are range-partitioned on the sort key and sorted inside each slice,
    so slice ``p`` holds the ``p``-th stretch of the order and a row's
    position in its slice is its rank there.  The slices are written once to
    the shared folder: range bounds come from a sample, so counting and
    numbering must read the same slices, and the write also cuts the lineage.  Slice sizes give each slice its first
    number through a table with one row per slice, broadcast to the tasks.
    No global single-task sort and no second shuffle.  Ties in ``order_by``
    are numbered in no fixed order.
    """
    parts = df.repartitionByRange(_buckets(df, buckets), *order_by).sortWithinPartitions(*order_by)
    return numbered(materialize(with_positions(parts), "key_slices"), name, start)


def with_positions(df: DataFrame) -> DataFrame:
    """Add each row's slice (its task) and its position there; store the result before numbering it."""
    slice_id = F.spark_partition_id()
    return df.withColumn("_slice", slice_id).withColumn("_pos", F.monotonically_increasing_id() - slice_id.cast("long") * (1 << 33))


def numbered(stored: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number the stored rows of ``with_positions`` without gaps, slice after slice."""
    counts = stored.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long")
    return stored.join(F.broadcast(offsets), "_slice").withColumn(name, number).drop("_slice", "_pos", "_offset")
