"""Descriptive statistics, distributions, correlations and linear trends.

Design for large inputs:

* Many columns at once: values are turned into ``(variable, value)`` rows
  with ``inline`` and aggregated with one ``groupBy``; partial aggregation
  keeps the shuffle to one row per task and group (or per distinct value).
* Order statistics (medians, quartiles, hinges, whiskers) come from per-value
  counts, ``groupBy(group, value).count()``, and a distributed prefix sum over
  them (``running_counts``); any rank is then located exactly with an
  ordinary aggregate.  No task holds a whole group's values.
* Joins of values with a table of groups broadcast the groups.  The files
  behind the values are much smaller than their rows, so Spark would
  otherwise take the values for the small side and send them to the driver.
* Correlations use Spark ML's distributed Gramian over an assembled vector
  column; only the small variable-by-variable matrix reaches the driver.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation


from staffscope.functions.tdist import t_quantile
from staffscope.sources.tables import materialize


def long_values(df: DataFrame, cols: list[str], keep: list[str] | None = None, value_type: str = "long") -> DataFrame:
    """One row per (input row, column): ``variable``, ``value`` and the ``keep`` columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*(keep or []), F.inline(pairs))


def value_counts(long: DataFrame, group: list[str]) -> DataFrame:
    """Rows ``c`` per ``value`` of each group, NULL a value too, stored once for everything that is worked out from them.

    The counts are range-partitioned on (group, value); ``_slice`` is the number of a row's stretch of that order.
    """
    counts = long.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("c"))
    slices = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    return materialize(counts.repartitionByRange(slices, *group, "value").withColumn("_slice", F.spark_partition_id()), "value_counts")


def running_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """``value_counts`` output without NULL values, with ``_cum``, the running count in value order.

    The running count is a distributed prefix sum: each slice sums its
    own rows, and a small table of slice totals per group (at most slices x
    groups rows) gives each slice its offset.  No task ever holds a whole
    group, however many distinct values it has.
    """
    parts = counts.where(F.col("value").isNotNull())
    local = Window.partitionBy("_slice", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = parts.withColumn("_run", F.sum("c").over(local))
    totals = parts.groupBy("_slice", *group).agg(F.sum("c").alias("_t"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *group, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return running.join(F.broadcast(offsets), ["_slice", *group]).withColumn("_cum", F.col("_off") + F.col("_run")).drop(
        "_slice", "_run", "_off"
    )


def exact_quantiles(counts: DataFrame, group: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position 1 + p(n - 1) of the non-NULL values.

    Returns the ``group`` columns, ``n`` and one double column per entry of
    ``probs``.  Built on ``value_counts`` and ``running_counts``; the final
    step is an ordinary aggregate with partial aggregation.
    """
    sizes = counts.where(F.col("value").isNotNull()).groupBy(*group).agg(F.sum("c").alias("n"))
    ranked = running_counts(counts, group).join(F.broadcast(sizes), group)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(1.0) + (F.col("n") - 1) * p
        aggs += [
            F.min(F.when(F.col("_cum") >= F.floor(pos), F.col("value"))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") >= F.ceil(pos), F.col("value"))).alias(f"_{name}_hi"),
        ]
    g = ranked.groupBy(*group).agg(*aggs)
    out = []
    for name, p in probs.items():
        pos = F.lit(1.0) + (F.col("n") - 1) * p
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(name))
    return g.select(*group, "n", *out)


def basic_statistics(counts: DataFrame, group: list[str]) -> DataFrame:
    """n, missing, mean, min and max per group of ``value_counts`` output."""
    present = F.when(F.col("value").isNotNull(), F.col("c"))
    n = F.coalesce(F.sum(present), F.lit(0))
    return counts.groupBy(*group).agg(
        n.alias("n"),
        (F.sum("c") - n).alias("missing"),
        F.try_divide(F.sum(F.col("value").cast("decimal(19,0)") * present).cast("double"), n.cast("double")).alias("mean"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    )


def column_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Seven rows per column: min, q1, median, mean, q3, max (over non-NULL values) and missing."""
    counts = value_counts(long_values(df, cols), ["variable"])
    basic = basic_statistics(counts, ["variable"]).withColumn("missing", F.col("missing").cast("double")).drop("n")
    q = exact_quantiles(counts, ["variable"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    g = basic.join(q.drop("n"), "variable", "left")
    stats = F.array(
        *[
            F.struct(F.lit(name).alias("statistic"), F.col(name).alias("value"))
            for name in ["min", "q1", "median", "mean", "q3", "max", "missing"]
        ]
    )
    return g.select("variable", F.inline(stats))


def describe_numeric(df: DataFrame, cols: list[str], population: str = "population") -> DataFrame:
    """Per population and column: n, mean, median, sample sd, min, max (doubles; NULL when n = 0)."""
    group = [population, "variable"]
    counts = value_counts(long_values(df, cols, [population]), group)
    basic = basic_statistics(counts, group)
    square = F.col("c") * F.pow(F.col("value") - F.col("mean"), F.lit(2.0))
    spread = counts.join(F.broadcast(basic.select(*group, "n", "mean")), group).groupBy(*group).agg(F.when(F.first("n") > 1, F.sqrt(F.sum(square) / (F.first("n") - 1))).alias("sd"))
    med = exact_quantiles(counts, group, {"median": 0.5}).drop("n")
    return basic.join(spread, group).join(med, group, "left").select(*group, "n", "mean", "median", "sd", "min", "max")


def histogram(df: DataFrame, cols: list[str], bins: int = 15) -> DataFrame:
    """Round-width, right-closed bins per column, empty bins included.

    Width: c = range / bins, b = 10^floor(log10 c); w = b, 2b, 5b or 10b as
    c / b is at most 1.4, 2.8, 7 or above.  The thresholds are compared
    exactly as ``range <= bins * 1.4 * b`` and so on, in decimals.
    """
    counts = long_values(df, cols).where(F.col("value").isNotNull()).groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    d = "decimal(38,12)"
    ext = counts.groupBy("variable").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    rng = (F.col("vmax") - F.col("vmin")).cast(d)
    e = F.floor(F.log10(rng.cast("double") / bins))
    b = F.pow(F.lit(10.0), e).cast(d)
    w = (
        F.when(rng <= b * F.lit(bins * 1.4), b)
        .when(rng <= b * F.lit(bins * 2.8), b * 2)
        .when(rng <= b * F.lit(bins * 7), b * 5)
        .otherwise(b * 10)
    )
    params = ext.select("variable", "vmin", "vmax", F.when(F.col("vmax") > F.col("vmin"), w).alias("w"))
    params = params.select(
        "*",
        F.floor(F.col("vmin").cast(d) / F.col("w")).alias("_k0"),
        F.ceil(F.col("vmax").cast(d) / F.col("w")).alias("_k1"),
    ).withColumn("nbins", F.coalesce((F.col("_k1") - F.col("_k0")).cast("int"), F.lit(1)))
    edges = params.select(
        "variable",
        F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"),
        "w", "_k0", "vmin",
    ).select(
        "variable",
        "bin",
        F.coalesce(((F.col("_k0") + F.col("bin") - 1) * F.col("w")).cast("double"), F.col("vmin").cast("double")).alias("lo"),
        F.coalesce(((F.col("_k0") + F.col("bin")) * F.col("w")).cast("double"), F.col("vmin").cast("double")).alias("hi"),
    )
    placed = counts.join(F.broadcast(params.select("variable", "w", "_k0")), "variable").select(
        "variable",
        F.coalesce(
            F.greatest(F.ceil(F.col("value").cast(d) / F.col("w") - F.col("_k0")), F.lit(1)).cast("int"), F.lit(1)
        ).alias("bin"),
        "n",
    )
    per_bin = placed.groupBy("variable", "bin").agg(F.sum("n").alias("n"))
    return edges.join(per_bin, ["variable", "bin"], "left").select(
        "variable", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


GROUP_KEYS = ["variable", "grouping", "group_value"]


def _value_at(rank: Column) -> Column:
    """Least value whose running count reaches ``rank`` (within the group aggregate)."""
    return F.min(F.when(F.col("_cum") >= rank, F.col("value")))


def quartiles(vc: DataFrame) -> DataFrame:
    """Box-plot quartiles per group for the ``hinges`` and ``linear`` methods, from ``value_counts`` by ``GROUP_KEYS``."""
    sizes = vc.where(F.col("value").isNotNull()).groupBy(*GROUP_KEYS).agg(F.sum("c").alias("_n"))
    ranked = running_counts(vc, GROUP_KEYS).join(F.broadcast(sizes), GROUP_KEYS)
    n = F.col("_n")
    h = F.floor((n + 3) / 2) / 2
    ranks = {
        "h_lo": F.floor(h), "h_hi": F.ceil(h),
        "h3_lo": F.floor(n + 1 - h), "h3_hi": F.ceil(n + 1 - h),
    }
    for name, p in (("l1", 0.25), ("l2", 0.5), ("l3", 0.75)):
        pos = 1 + (n - 1) * p
        ranks[f"{name}_lo"] = F.floor(pos)
        ranks[f"{name}_hi"] = F.ceil(pos)
    aggs = [F.first("_n").alias("n"), (F.sum(F.col("value") * F.col("c")) / F.first("_n")).alias("mean")]
    aggs += [_value_at(r).alias(k) for k, r in ranks.items()]
    g = ranked.groupBy(*GROUP_KEYS).agg(*aggs)

    def interp(name: str, p: float) -> Column:
        pos = 1 + (F.col("n") - 1) * p
        frac = pos - F.floor(pos)
        return F.col(f"{name}_lo") + (F.col(f"{name}_hi") - F.col(f"{name}_lo")) * frac

    median = (F.col("l2_lo") + F.col("l2_hi")) / 2
    methods = F.array(
        F.struct(
            F.lit("hinges").alias("method"),
            ((F.col("h_lo") + F.col("h_hi")) / 2).alias("q1"),
            median.alias("median"),
            ((F.col("h3_lo") + F.col("h3_hi")) / 2).alias("q3"),
        ),
        F.struct(
            F.lit("linear").alias("method"),
            interp("l1", 0.25).alias("q1"),
            median.alias("median"),
            interp("l3", 0.75).alias("q3"),
        ),
    )
    return g.select(*GROUP_KEYS, "n", "mean", F.inline(methods))


def boxplot_stats(long: DataFrame) -> DataFrame:
    """Quartiles, fences, whiskers, mean and outlier count per group and method."""
    vc = value_counts(long, GROUP_KEYS)
    q = quartiles(vc).select(
        "*",
        (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("fence_lo"),
        (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("fence_hi"),
    )
    joined = vc.where(F.col("value").isNotNull()).join(F.broadcast(q.select(*GROUP_KEYS, "method", "fence_lo", "fence_hi")), GROUP_KEYS)
    v = F.col("value")
    inside = (v >= F.col("fence_lo")) & (v <= F.col("fence_hi"))
    w = joined.groupBy(*GROUP_KEYS, "method").agg(
        F.min(F.when(inside, v)).cast("double").alias("whisker_lo"),
        F.max(F.when(inside, v)).cast("double").alias("whisker_hi"),
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).cast("long").alias("n_outliers"),
    )
    out = q.join(w, [*GROUP_KEYS, "method"])
    return out.select(
        *GROUP_KEYS, "method", "n", "whisker_lo",
        F.col("q1").cast("double").alias("q1"), F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"), "whisker_hi", F.col("mean").cast("double").alias("mean"), "n_outliers",
    )


def boxplot_outliers(long: DataFrame, key: str, boxes: DataFrame | None = None) -> DataFrame:
    """Rows strictly outside their group's fences, per method. ``boxes`` are the ``boxplot_stats`` of the same rows, if stored."""
    q = (quartiles(value_counts(long, GROUP_KEYS)) if boxes is None else boxes).select(
        *GROUP_KEYS,
        "method",
        (F.col("q1") - (F.col("q3") - F.col("q1")) * 1.5).alias("fence_lo"),
        (F.col("q3") + (F.col("q3") - F.col("q1")) * 1.5).alias("fence_hi"),
    )
    rows = long.where(F.col("value").isNotNull()).join(F.broadcast(q), GROUP_KEYS)
    v = F.col("value")
    return rows.where((v < F.col("fence_lo")) | (v > F.col("fence_hi"))).select(
        *GROUP_KEYS, "method", key, v.cast("double").alias("value")
    )


def correlation_matrix(df: DataFrame, variables: dict[str, list[str]], population: str = "population") -> DataFrame:
    """Pearson r for every ordered pair of each population's variables, diagonal included.

    ``variables`` maps a population name to its variables; rows with a NULL
    among the population's variables are dropped first.  r is NULL when a
    variable is constant or fewer than two rows remain.

    The matrix is computed by Spark ML's ``Correlation`` over an assembled
    vector column: one distributed pass accumulates the Gramian of the
    centred rows, and only the k-by-k matrix (k = number of variables) comes
    back, whatever the number of rows.  A light aggregate gives n and the
    variances that identify constant variables.
    """
    spark = df.sparkSession
    out = []
    for pop, cols in variables.items():
        rows = df.where(F.col(population) == pop).dropna(subset=cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
        rows = rows.persist()
        try:
            stats = rows.agg(F.count(F.lit(1)).alias("_n"), *[F.var_samp(c).alias(c) for c in cols]).first()
            n = stats["_n"]
            varying = {c: stats[c] is not None and stats[c] > 0 for c in cols}
            matrix = None
            if n >= 2 and any(varying.values()):
                vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(rows).select("_v")
                matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
        finally:
            rows.unpersist()
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                r = None
                if matrix is not None and varying[a] and varying[b]:
                    v = float(matrix[i, j])
                    r = 1.0 if i == j else (None if math.isnan(v) else max(-1.0, min(1.0, v)))
                out.append((pop, a, b, r))
    return spark.createDataFrame(out, "population string, var1 string, var2 string, r double")


def top_pairs(matrix: DataFrame, populations: list[str], k: int = 10) -> DataFrame:
    """The k pairs (var1 < var2) with the largest |r| per population; ties by names."""
    m = matrix.where(F.col("population").isin(populations) & (F.col("var1") < F.col("var2")) & F.col("r").isNotNull())
    m = m.withColumn("abs_r", F.abs("r"))
    w = Window.partitionBy("population").orderBy(F.col("abs_r").desc(), "var1", "var2")
    return m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "population", "rank", "var1", "var2", "r", "abs_r"
    )


def correlations_with(matrix: DataFrame, population: str, var: str, exclude: list[str], descending: bool) -> DataFrame:
    m = matrix.where((F.col("population") == population) & (F.col("var1") == var) & ~F.col("var2").isin(exclude))
    order = F.col("r").desc_nulls_last() if descending else F.col("r").asc_nulls_last()
    w = Window.orderBy(order, F.col("variable"))
    return m.select(F.col("var2").alias("variable"), "r").withColumn("rank", F.row_number().over(w).cast("int"))


def linear_fit(long_pairs: DataFrame) -> DataFrame:
    """Least-squares fit per (x, y): n, slope, intercept, r2 and the sums the band needs.

    ``long_pairs`` has ``x``, ``y`` (names) and ``xv``, ``yv`` (values, non-NULL).
    """
    xv, yv = F.col("xv").cast("double"), F.col("yv").cast("double")
    g = long_pairs.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xv).alias("xbar"),
        F.avg(yv).alias("ybar"),
        F.var_pop(xv).alias("vx"),
        F.var_pop(yv).alias("vy"),
        F.covar_pop(xv, yv).alias("cxy"),
        F.min(xv).alias("xmin"),
        F.max(xv).alias("xmax"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return g.select(
        "*",
        slope.alias("slope"),
        (F.col("ybar") - slope * F.col("xbar")).alias("intercept"),
        F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def _t975_values(df: pd.Series) -> pd.Series:
    """0.975 quantile of Student's t for each degrees-of-freedom value (NULL below 1)."""
    return df.map(lambda v: t_quantile(0.975, float(v)) if pd.notna(v) and v >= 1 else None).astype("float64")


def _t975(df_col: Column) -> Column:
    return pandas_udf(_t975_values, "double")(df_col)


def trend_band(fit: DataFrame, points: int = 80) -> DataFrame:
    """Fitted values with the 95% confidence band of the mean on an even grid of x."""
    n = F.col("n")
    sxx = F.col("vx") * n
    syy = F.col("vy") * n
    sxy = F.col("cxy") * n
    ok = (n >= 3) & (sxx > 0)
    s2 = F.when(ok, (syy - sxy * sxy / sxx) / (n - 2))
    grid = fit.select(
        "*",
        F.greatest(s2, F.lit(0.0)).alias("s2"),
        _t975(F.when(ok, (n - 2).cast("double"))).alias("t"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    )
    x = F.col("xmin") + (F.col("point") - 1) * (F.col("xmax") - F.col("xmin")) / (points - 1)
    grid = grid.withColumn("xg", x)
    fitted = F.when(ok, F.col("intercept") + F.col("slope") * F.col("xg"))
    se = F.when(ok, F.sqrt(F.col("s2")) * F.sqrt(1 / n + (F.col("xg") - F.col("xbar")) ** 2 / sxx))
    return grid.select(
        F.col("x").alias("x_var"), F.col("y").alias("y_var"), F.col("point").cast("int").alias("point"),
        F.col("xg").alias("x"), fitted.alias("fit"), se.alias("se"),
        (fitted - F.col("t") * se).alias("lo"), (fitted + F.col("t") * se).alias("hi"),
    )


def approx_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 per group (rank error at most n / accuracy); exact n."""
    g = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))



