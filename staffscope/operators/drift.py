"""How far each column's values moved from one extract run to the next, to catch a broken export before it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.operators.roster import KEY, ROW_COLUMNS, TS
from staffscope.sources.tables import INTEGER_COLUMNS, TEXT_COLUMNS, materialize

#: Running totals go block by block, each of 2 to this power neighbouring numbers, so no task sorts a whole column.
BLOCK_BITS = 16


def _cells() -> Column:
    """A row's values, one entry for each column, in `number` or in `text`."""
    numbers = [(c, F.col(c), F.lit(None)) for c in INTEGER_COLUMNS if c != KEY]
    texts = [(c, F.lit(None), F.col(c)) for c in TEXT_COLUMNS]
    return F.array(*(
        F.struct(F.lit(name).alias("column_name"), number.cast("int").alias("number"), text.cast("string").alias("text"))
        for name, number, text in numbers + texts
    ))


def extract_drift(extract: DataFrame) -> DataFrame:
    """run_date, column_name, null_share and shift, a row for each run date and column.

    `shift` lies between 0 (equal shares) and 1. For numbers it is the greatest difference between the shares of values
    at or below any number, for texts half the sum of the differences in share. It is NULL for the first run and where
    either run has only NULLs. Exact copies of a row count once. Rows are read once, into counts for each value; all else works on
    these. Run dates, one a day at most, are read to the driver.
    """
    days = sorted(r[0] for r in extract.where(F.col(TS).isNotNull()).select(F.to_date(TS)).distinct().collect())
    if not days:
        return extract.sparkSession.createDataFrame([], "run_date date, column_name string, null_share double, shift double")
    rows = extract.where(F.col(TS).isNotNull()).select(*ROW_COLUMNS).distinct().select(F.to_date(TS).alias("day"), F.inline(_cells()))
    counts = rows.groupBy("day", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    # Each count belongs to its own run and, as what was there before, to the next one.
    none, following = F.lit(0).cast("bigint"), F.array_min(F.filter(F.array(*map(F.lit, days)), lambda d: d > F.col("day")))
    sides = F.array(
        F.struct(F.col("day").alias("run_date"), F.col("n").alias("now"), none.alias("before")),
        F.struct(following.alias("run_date"), none.alias("now"), F.col("n").alias("before")),
    )
    run = ["run_date", "column_name"]
    both = counts.select("column_name", "number", "text", F.inline(sides)).where("run_date is not null")
    values = materialize(both.groupBy(*run, "number", "text").agg(F.sum("now").alias("now"), F.sum("before").alias("before")), "value_counts")

    given = F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
    totals = values.groupBy(*run).agg(
        F.sum("now").alias("rows"), F.coalesce(F.sum(F.when(given, F.col("now"))), none).alias("all_now"), F.coalesce(F.sum(F.when(given, F.col("before"))), none).alias("all_before")
    )

    def difference() -> Column:
        return F.abs(F.try_divide(F.col("now").cast("double"), F.col("all_now")) - F.try_divide(F.col("before").cast("double"), F.col("all_before")))

    numbers = values.where("number is not null").withColumn("block", F.shiftright("number", BLOCK_BITS))
    earlier = Window.partitionBy(*run).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbers.groupBy(*run, "block").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    blocks = blocks.select(*run, "block", *(F.coalesce(F.sum(c).over(earlier), none).alias(f"{c}_below") for c in ("now", "before")))
    inside = Window.partitionBy(*run, "block").orderBy("number")
    running = numbers.select(*run, "block", *(F.sum(c).over(inside).alias(c) for c in ("now", "before"))).join(blocks, [*run, "block"])
    running = running.select(*run, *((F.col(c) + F.col(f"{c}_below")).alias(c) for c in ("now", "before")))
    moved = running.join(totals, run).groupBy(*run).agg(F.max(difference()).alias("shift"))
    reworded = values.where("text is not null").join(totals, run).groupBy(*run).agg((F.sum(difference()) / 2).alias("shift"))
    reworded = reworded.withColumn("shift", F.when(F.col("shift") > 1, 1.0).otherwise(F.col("shift")))  # rounding
    null_share = ((F.col("rows") - F.col("all_now")) / F.col("rows")).alias("null_share")
    return totals.join(moved.unionByName(reworded), run, "left").select(*run, null_share, "shift")
