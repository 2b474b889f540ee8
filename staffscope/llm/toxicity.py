"""Toxicity scores: boosted trees over a few dense features, calibrated to probabilities.

A bounded sample of labelled documents is split in three. The first part yields the
lexicon: words and word beginnings that toxic documents use far more often than others.
The second trains the trees on densities of lexicon words, how near they stand to a
second-person pronoun, capitals, punctuation and disguised spellings. The third calibrates
the trees' scores by isotonic regression, which the trees have not been fitted to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tokens import BATCH, texts_of
from staffscope.sources.tables import materialize

#: Labelled documents that the model learns from at most; more would not change it much.
SAMPLE = 12_000
#: Lexicon entries, the documents that an entry needs, and how many times as common it is in toxic documents.
ENTRIES, SUPPORT, RATIO = 2000, 4, 6.0
#: Lengths of the word beginnings that stand for inflected and compound words.
STEMS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
#: Letters with digits or signs among them, or a letter three times in a row.
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$*!]+[^\W\d_]+|([^\W\d_])\1\1")
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
#: Words on either side within which a pronoun counts as near.
NEAR = 5
FEATURES = ["word_density", "stem_density", "word_hits", "stem_hits", "word_weight", "stem_weight", "near_person", "capitals", "shouting", "exclaimed", "disguised", "length"]


class Model(NamedTuple):
    words: dict[str, float]
    stems: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


class StemWeights(dict):
    """The weight of the heaviest lexicon entry that a word begins with, worked out once for each word."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = max(self.stems.get(word[:n], 0.0) for n in STEMS)
        return found


def text_features(text: str, words: dict[str, float], stems: StemWeights) -> list[float]:
    """The values of `FEATURES` for one text."""
    found = WORD.findall(text.lower())
    n = len(found) or 1
    hits = [k for k, word in enumerate(found) if word in words] if not words.keys().isdisjoint(found) else []
    starts = [weight for weight in map(stems.__getitem__, found) if weight]
    near = sum(1 for k in hits if not SECOND_PERSON.isdisjoint(found[max(0, k - NEAR) : k + NEAR + 1]))
    letters = sum(map(len, found)) or 1
    capitals = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text))
    return [
        len(hits) / n, len(starts) / n, np.log1p(len(hits)), np.log1p(len(starts)),
        max((words[found[k]] for k in hits), default=0.0), max(starts, default=0.0), near / n, capitals / letters,
        len(re.findall(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b", text)) / n, (text.count("!") + text.count("?")) / n, len(DISGUISED.findall(text)) / n, np.log1p(len(found)),
    ]


def _lexicon(docs: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word beginnings of toxic documents with the logarithm of their ratio, at most `ENTRIES` of each."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad, every = Counter(), Counter()
            for toxic, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                words = set(WORD.findall(text.lower()))
                found = {("word", w) for w in words} | {("stem", w[:n]) for w in words for n in STEMS if len(w) >= n}
                every.update(found)
                if toxic:
                    bad.update(found)
            kinds, names = zip(*every) if every else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(names, pa.string()), pa.array([bad[u] for u in every], pa.int64()), pa.array(every.values(), pa.int64())], ["kind", "unit", "bad", "all"])

    total = docs.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad, fine = float(total["bad"] or 0), float(total["all"] - (total["bad"] or 0))
    counts = docs.select("toxic", "text").mapInArrow(units, "kind string, unit string, bad long, all long")
    counts = counts.groupBy("kind", "unit").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
    ratio = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("all") - F.col("bad") + 0.5) / (fine + 1))
    chosen = counts.where((F.col("bad") >= SUPPORT) & (ratio >= RATIO)).withColumn("weight", F.log(ratio)).orderBy(F.desc(F.col("bad") * F.col("weight")), "unit")
    return tuple({r["unit"]: r["weight"] for r in chosen.where(F.col("kind") == kind).limit(ENTRIES).collect()} for kind in ("word", "stem"))


def with_features(docs: DataFrame, words: dict[str, float], stems: dict[str, float], carried: list[str]) -> DataFrame:
    """The columns `carried` and `features` of each document."""
    source = docs.select(F.struct(*carried).alias("row"), F.col("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = StemWeights(stems)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                values = [text_features(text, words, weights) for text in texts_of(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["row", "features"])

    kind = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(compute, f"row {kind}, features array<double>").select("row.*", array_to_vector("features").alias("features"))


def fit(docs: DataFrame, labels: DataFrame, allowed: Column, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from at most `SAMPLE` labelled documents for which `allowed` holds; which ones depends on their keys alone.

    Without examples of both kinds in every part there is nothing to learn, and every score is the share of toxic ones.
    """
    known = labels.where(allowed & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("key"), "key").limit(SAMPLE)
    part = F.pmod(F.xxhash64(F.lit("part"), "key"), F.lit(5))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(known), "key")
    rows = materialize(rows.withColumn("part", part), "toxicity")
    words, stems = _lexicon(rows.where("part < 2"))
    data = materialize(with_features(rows.where("part >= 2"), words, stems, ["toxic", "part"]), "toxicity").coalesce(4)
    if data.groupBy(F.col("part") == 4).agg(F.countDistinct("toxic").alias("kinds")).where("kinds = 2").count() < 2:
        return Model(words, stems, None, None)
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(data.where("part < 4"))
    held = trees.transform(data.where("part = 4")).select(F.col("toxic").cast("double").alias("toxic"), _raw().alias("raw"))
    return Model(words, stems, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(held))


def _raw() -> Column:
    return vector_to_array("probability")[1]


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return `key` and `score`, the calibrated probability that the text is toxic, a row for each row of `docs`.

    A null text counts as empty; empty texts get the score of a text without any sign of toxicity. Only the text is an
    input. Equal or null keys stay separate rows; other columns are not read.
    """
    rows = with_features(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), model.words, model.stems, ["key"])
    if model.trees is None:
        return rows.select(F.col("key").alias(key), F.lit(0.0).alias("score"))
    scored = model.calibration.transform(model.trees.transform(rows).select("key", _raw().alias("raw")))
    return scored.select(F.col("key").alias(key), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
