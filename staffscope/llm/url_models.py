"""Judge URLs by rules and, where no rule fits, by two character language models.

One variable-order Markov model learns the URLs that the rules allow, another those that
they block. Each predicts a character from as many of the characters before it as it has
seen together, smoothed with the shorter contexts (Witten-Bell). The judgement is the
difference of the two log-likelihoods per character against a threshold, which is
calibrated on rule-judged URLs that the models have not seen.

Written out, a URL's log-likelihood is a sum over all its character n-grams: every n-gram
adds what its own order changes in the prediction, and every context adds the weight of
falling back. So both models together are one table of n-gram weights, and scoring is a
join with it and one sum. The table has at most `len(ALPHABET) ** order` rows of each
length, whatever the input, which is what allows broadcasting it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffscope.sources.tables import materialize

#: The characters that the models tell apart: digits count as 0, all other characters as ~, $ ends a URL.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_~$"
#: Characters of the longest n-gram; at most 33 ** 3 + 33 ** 2 + 33 weights.
ORDER = 3
#: One URL in so many calibrates the threshold and trains nothing.
HELD_OUT = 5


class Rule(NamedTuple):
    """`verdict` (allow or block) for `host` and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(_after(url), "/", 1)).otherwise("")
    host = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; else empty."""
    rest = F.substring_index(F.substring_index(_after(url), "?", 1), "#", 1)
    path = F.when((F.instr(url, "://") > 0) & (F.instr(rest, "/") > 0), F.substring(rest, F.instr(rest, "/"), F.length(rest)))
    return F.coalesce(path, F.lit(""))


def _after(url: Column) -> Column:
    return F.substring(url, F.instr(url, "://") + 3, F.length(url))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `rule` (its host and path) and `ruled` (its verdict) of the longest rule that fits; null where none does."""
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))

    def first(value) -> Column:
        return F.coalesce(*(F.when(_fits(r, F.col("host"), F.col("path")), value(r)) for r in longest), F.lit(None).cast("string"))

    return urls.withColumns({"rule": first(lambda r: r.host + r.path), "ruled": first(lambda r: r.verdict)})


def _grams(urls: DataFrame) -> DataFrame:
    """Add `gram`: a row for each n-gram of each URL's host and path, ends of the URL included."""
    plain = F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0")
    text = F.concat(F.regexp_replace(plain, r"[^a-z0/._-]", "~"), F.lit("$"))
    sizes = range(1, ORDER + 1)
    cut = F.transform(F.sequence(F.lit(1), F.length("text")), lambda at: F.array(*(F.substring(F.col("text"), at, F.lit(n)) for n in sizes)))
    grams = urls.withColumn("text", text).withColumn("cut", F.explode(cut)).withColumns({"size": F.length("text")})
    return grams.select(*urls.columns, "size", F.explode(F.array_distinct("cut")).alias("gram"))


def _weights(counts: DataFrame) -> DataFrame:
    """gram, weight: what each n-gram adds to the difference of the two log-likelihoods.

    `counts` has verdict, gram and n. Witten-Bell: with N characters seen after a context, T of them different,
    p(c | context) = (n(context c) + T p(c | shorter context)) / (N + T).
    """
    base = F.lit(1.0 / len(ALPHABET))
    context = counts.groupBy("verdict", F.expr("substring(gram, 1, length(gram) - 1)").alias("context")).agg(F.sum("n").alias("all"), F.count(F.lit(1)).cast("double").alias("kinds"))
    grams = counts.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)")).join(context, ["verdict", "context"])
    grams = grams.withColumn("seen", F.col("n") / (F.col("all") + F.col("kinds"))).withColumn("back", F.col("kinds") / (F.col("all") + F.col("kinds")))
    level = grams.where(F.length("gram") == 1).withColumn("shorter", base).withColumn("p", F.col("seen") + F.col("back") * base)
    levels = level
    for n in range(2, ORDER + 1):
        shorter = level.select("verdict", F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
        level = grams.where(F.length("gram") == n).withColumn("suffix", F.expr("substring(gram, 2)")).join(shorter, ["verdict", "suffix"]).drop("suffix").withColumn("p", F.col("seen") + F.col("back") * F.col("shorter"))
        levels = levels.unionByName(level.select(levels.columns))
    own = levels.select("verdict", "gram", (F.log("p") - F.log("shorter") - F.log("back")).alias("weight"))
    falls = context.where("context != ''").select("verdict", F.col("context").alias("gram"), F.log(F.col("kinds") / (F.col("all") + F.col("kinds"))).alias("weight"))
    sign = F.when(F.col("verdict") == "allow", 1.0).otherwise(-1.0)
    return own.unionByName(falls).groupBy("gram").agg(F.sum(sign * F.col("weight")).alias("weight"))


def _score(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `score`: the difference of the log-likelihoods per character."""
    kept = [c for c in urls.columns if c != "row"]
    parts = _grams(urls).join(F.broadcast(weights), "gram", "left")
    total = F.sum(F.coalesce("weight", F.lit(0.0))) / F.first("size")
    return parts.groupBy("row").agg(*(F.first(c).alias(c) for c in kept), total.alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that separates allowed from blocked URLs best, as the mean of both hit rates; 0 without examples."""
    bins = scored.groupBy(F.round(F.greatest(F.lit(-9.0), F.least(F.lit(9.0), "score")), 2).alias("score")).agg(*(F.count_if(F.col("ruled") == v).alias(v) for v in ("allow", "block")))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up = Window.orderBy("score").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Halfway to the next lower score, so that a gap between both kinds is shared out evenly.
    between = (F.col("score") + F.coalesce(F.lag("score").over(Window.orderBy("score")), F.col("score"))) / 2
    rates = bins.select(between.alias("score"), (F.sum("allow").over(up) / F.sum("allow").over(everything) - F.sum("block").over(up) / F.sum("block").over(everything)).alias("gain"))
    best = rates.where("gain is not null").orderBy(F.desc("gain"), "score").first()  # at most 1,801 bins
    return best["score"] if best else 0.0


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Return `key`, host, path, rule, verdict (allow or block) and score, a row for each row of `pages`.

    The verdict is that of the longest rule that fits; for other URLs it is allow if their score reaches the calibrated
    threshold. score is null where a rule fits. A null URL, or one without ://, has an empty host and path and is judged
    as such. If no rule fits any URL there is nothing to learn from: all scores are 0, and all URLs are allowed. Equal
    or null keys stay separate rows; other columns of `pages` are not read.
    """
    urls = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = with_rule(urls, rules).withColumn("row", F.monotonically_increasing_id())
    ruled = urls.where("ruled is not null").withColumn("held_out", F.crc32(F.concat("host", "path")) % HELD_OUT == 0)
    counts = _grams(ruled.where("not held_out")).groupBy(F.col("ruled").alias("verdict"), "gram").agg(F.count(F.lit(1)).alias("n"))
    weights = materialize(_weights(materialize(counts, "url_models")), "url_models")
    threshold = _threshold(_score(ruled.where("held_out"), weights))
    judged = _score(urls.where("ruled is null"), weights)
    verdict = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    columns = [F.col("key").alias(key), "host", "path", "rule"]
    by_rule = urls.where("ruled is not null").select(*columns, F.col("ruled").alias("verdict"), F.lit(None).cast("double").alias("score"))
    return by_rule.unionByName(judged.select(*columns, verdict.alias("verdict"), "score"))
