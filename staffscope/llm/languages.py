"""Language identification by Bayesian fusion of text, declared language, address suffix and host.

The text's likelihood comes from character trigrams, one model per language, learned from
all documents that declare one. Declarations are often wrong, so they are evidence of their
own, weighed by how often they agree with the text. What remains is the prior: the share of
each language on the host, smoothed towards that of the address suffix (such as de), which
is smoothed towards that of the whole corpus. All shares are grouped sums over all documents.

Texts in any other language, and letters without sense, compete as a class of their own. Nothing
is known of them but that they fit no model: their trigrams are taken to be halfway, in likelihood,
between those of a model's own language and those of the other known languages under that model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tokens import texts_of
from staffscope.sources.tables import materialize

#: Trigrams are counted in so many slots, whatever the input.
SLOTS = 1 << 16
#: Trigrams are not independent: a text counts as at most so many independent ones.
EVIDENCE = 60
#: Documents that a prior weighs against those of its host or suffix.
STRENGTH = 20.0
#: Probability below which a document has no clear language.
CLEAR = 0.5
#: Log-probability of every trigram in a language of which there are no texts, below that of any other.
UNKNOWN = -50.0


def trigram_slots(text: str) -> np.ndarray:
    """The slots of the trigrams (of UTF-8 bytes) of a text in lower case, without digits and signs."""
    codes = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    letters = (codes >= 128) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letters, codes, 32)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))] if len(codes) else codes
    codes = codes.astype(np.uint32)
    return ((codes[:-2] * 65_599 + codes[1:-1] * 257 + codes[2:]) * np.uint32(2_654_435_761)) >> np.uint32(16)


def trigram_counts(docs: DataFrame, languages: list[str], text: str, declared: str) -> DataFrame:
    """language, slot, n over all documents that declare one of the languages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), SLOTS), np.int64)
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                sums[languages.index(name)] += np.bincount(trigram_slots(value), minlength=SLOTS)
        found = sums.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[1].astype(np.int32)), pa.array(sums[found])], ["language", "slot", "n"])

    rows = docs.where(F.col(declared).isin(languages)).select(F.col(declared), F.col(text))
    return rows.mapInArrow(count, "language int, slot int, n long").groupBy("language", "slot").agg(F.sum("n").alias("n"))


def text_model(docs: DataFrame, languages: list[str], text: str, declared: str) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each slot in each language, a table of fixed size, and the `foreign_levels` of the languages."""
    found = trigram_counts(docs, languages, text, declared).toPandas()  # at most SLOTS rows for each language
    counts = np.zeros((SLOTS, len(languages)))
    counts[found["slot"], found["language"]] = found["n"]
    model = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0))
    model[:, counts.sum(axis=0) == 0] = UNKNOWN
    return model.astype(np.float32), foreign_levels(counts, model)


def foreign_levels(counts: np.ndarray, model: np.ndarray) -> np.ndarray:
    """For each language, the log-probability of a trigram from which on a text is rather in it than in an unknown one.

    It lies halfway between the mean of the language's own texts and that of the other languages' texts, or of random
    trigrams if there is no other language.
    """
    known = counts.sum(axis=0) > 0
    means = (counts / np.maximum(counts.sum(axis=0), 1)).T @ model  # texts of the row's language under the column's model
    others = known[:, None] & ~np.eye(len(known), dtype=bool)
    foreign = np.where(others.any(axis=0), (means * others).sum(axis=0) / np.maximum(others.sum(axis=0), 1), model.mean(axis=0))
    return np.where(known, (means.diagonal() + foreign) / 2, 0.0)


def text_evidence(model: np.ndarray, levels: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to the log-likelihood of each language and, last, of any other; null without letters."""

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            slots = trigram_slots(text or "")
            if not any(map(str.isalpha, text or "")):
                out.append(None)
            elif not len(slots):
                out.append(np.zeros(model.shape[1] + 1))
            else:
                means = model[slots].mean(axis=0, dtype=np.float64)
                out.append(np.append(means, levels[means.argmax()]) * min(len(slots), EVIDENCE))
        return pd.Series(out)

    return evidence


def page_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Raw web pages as `identify` takes them: the page's columns with `text`, `lang` as the markup declares it, and `source`, the host.

    Scripts, styles, comments and tags are no text. Columns of the page with these names are replaced. A page without
    markup, declaration or host has nulls there.
    """
    markup = F.col(html)
    plain = F.regexp_replace(F.regexp_replace(markup, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>|&\w+;", " ")
    lang = F.lower(F.regexp_extract(markup, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#:]+)", 1))
    return pages.withColumns({"text": plain, "lang": F.nullif(lang, F.lit("")), "source": F.nullif(host, F.lit(""))})


def identify(docs: DataFrame, languages: list[str], text: str = "text", declared: str = "lang", host: str = "source") -> DataFrame:
    """Return doc (all columns of the row), language, probability and clear, a row for each row of `docs`.

    language is the likeliest of `languages`; clear tells whether its probability is at least `CLEAR` and the text has
    letters. A text in another language, or of random letters, has a low probability and is not clear. A text without letters (null and empty ones too) has a null language and probability and is not clear. A
    null or unknown declaration says nothing, and a null host has the prior of the whole corpus. The row's own columns
    stay inside `doc`, so their names cannot clash.
    """
    count = len(languages) + 1  # the last class is any other language
    evidence = text_evidence(*text_model(docs, languages, text, declared))
    rows = docs.select(F.struct("*").alias("doc"), evidence(F.col(text)).alias("evidence"), F.col(declared).alias("declared"), F.lower(F.col(host)).alias("host"))
    rows = materialize(rows, "languages")  # both the shares and the result need the evidence
    suffix = F.when(F.instr("host", ".") > 0, F.substring_index("host", ".", -1)).otherwise("")
    rows = rows.withColumn("suffix", F.coalesce(suffix, F.lit(""))).withColumn("best", F.array_position("evidence", F.array_max("evidence")) - 1)
    said = F.when(F.col("declared").isin(languages), F.array_position(F.lit(languages), F.col("declared")) - 1)
    sums = rows.where("evidence is not null").groupBy("host", "suffix", said.alias("said")).agg(*(F.count_if(F.col("best") == k).alias(f"n{k}") for k in range(count)))
    sums = materialize(sums, "languages")
    agreed = sums.where("said is not null").agg(*(F.sum(F.when(F.col("said") == s, F.col(f"n{k}"))).alias(f"n{s}_{k}") for s in range(len(languages)) for k in range(count))).first()
    table = np.array([[float(agreed[f"n{s}_{k}"] or 0) for k in range(count)] for s in range(len(languages))]) + 1.0
    # Evidence of a declaration: how often documents in each language declare it.
    declares = F.lit(np.log(table / table.sum(axis=0)).tolist())
    whole = sums.agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(count))).first()
    everywhere = np.array([float(whole[k] or 0) for k in range(count)]) + 1.0
    everywhere = F.lit((everywhere / everywhere.sum()).tolist())
    by_suffix = _smoothed(sums.groupBy("suffix"), everywhere, count).withColumnRenamed("share", "parent")
    by_host = sums.where("host is not null").groupBy("host", "suffix").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(count))).join(by_suffix, "suffix")
    by_host = materialize(by_host.select("host", _share(F.col("parent"), count).alias("prior")), "languages")
    fused = rows.join(by_host, "host", "left").withColumns({"prior": F.coalesce("prior", everywhere), "says": F.when(said.isNotNull(), F.get(declares, said.cast("int")))})
    logs = F.array(*(F.col("evidence")[k] + F.log(F.col("prior")[k]) + F.coalesce(F.col("says")[k], F.lit(0.0)) for k in range(count)))
    fused = fused.withColumn("logs", F.when(F.col("evidence").isNotNull(), logs)).withColumn("top", F.array_max(F.slice("logs", 1, len(languages))))
    probability = 1 / F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    language = F.get(F.lit(languages), (F.array_position("logs", F.col("top")) - 1).cast("int"))
    return fused.select("doc", language.alias("language"), probability.alias("probability"), F.coalesce(probability >= CLEAR, F.lit(False)).alias("clear"))


def _share(parent: Column, count: int) -> Column:
    total = sum(F.col(f"n{k}") for k in range(count)) + STRENGTH
    return F.array(*((F.col(f"n{k}") + STRENGTH * parent[k]) / total for k in range(count)))


def _smoothed(groups, parent: Column, count: int) -> DataFrame:
    return groups.agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(count))).withColumn("share", _share(parent, count)).drop(*(f"n{k}" for k in range(count)))
