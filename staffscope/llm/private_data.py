"""Personal data in texts: fixed patterns, and terms that give a person away.

Patterns find e-mail and IP addresses, card and phone numbers. Each value found is a
protected entity. Words that keep company with an entity reveal it even where its value is
removed: a term's disclosure is the pointwise mutual information of term and entity over
all different texts, as a share of the entity's own information. It is 1 if the term occurs only
with the entity and 0 if both are independent. Terms above the threshold are personal data
too, wherever they occur, and are removed like the rest.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tokens import BATCH, texts_of
from staffscope.sources.tables import materialize

LOCAL = r"A-Za-z0-9._%+-"
#: A match can only start where its run of characters does, or where the match before ended.
EMAIL = re.compile(rf"[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_START = re.compile(rf"(?<![{LOCAL}])[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
#: Words on either side of an entity that count as its company, different contexts in which a
#: term must occur with it, and the disclosure from which a term is personal data.
NEAR, CONTEXTS, DISCLOSURE = 5, 3, 0.75
KINDS = ["email", "ip", "card", "phone", "term"]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at = 0
    while found := (at and EMAIL.match(text, at)) or EMAIL_START.search(text, at):
        yield Span("email", *found.span())
        at = found.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card numbers and phone numbers, by kind and start."""
    spans = list(_emails(text)) if "@" in text else []
    if "." in text:
        spans += [Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *m.span()))
    if "+" in text:
        spans += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def term_spans(text: str, terms: set[str]) -> list[Span]:
    return [Span("term", *m.span()) for m in TERM.finditer(text) if m[0].lower() in terms] if terms else []


def entity(span: Span, text: str) -> str:
    """What a span names, however it is written: addresses in lower case, of other numbers the digits."""
    value = text[span.start : span.end]
    return f"{span.kind}:{value.lower() if span.kind in ('email', 'ip') else _digits(value)}"


def company(text: str) -> Iterator[tuple[str, list[str]]]:
    """Each entity of the text with the `NEAR` whole words on either side of it, in lower case."""
    if not (spans := pattern_spans(text)):
        return
    words = list(TERM.finditer(text))
    for span in spans:
        before = bisect_right(words, span.start, key=lambda w: w.end())
        after = bisect_left(words, span.end, key=lambda w: w.start())
        yield entity(span, text), [w[0].lower() for w in words[max(0, before - NEAR) : before] + words[after : after + NEAR]]


def _company(docs: DataFrame, text: str) -> DataFrame:
    """copy, entity, term, context: the words around every entity, a row each, and the number of the text."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows = [
                (copy, name, word, " ".join(words))
                for copy, value in zip(whole.column(0).to_pylist(), texts_of(whole.column(1))) for name, words in company(value) for word in set(words)
            ]
            copies, *columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64()), *(pa.array(x, pa.string()) for x in columns)], ["copy", "entity", "term", "context"])

    return docs.select(_copy(text), text).mapInArrow(near, "copy long, entity string, term string, context string")


def _copy(text: str) -> Column:
    """A number that equal texts (but for case) share."""
    return F.xxhash64(F.lower(F.col(text))).alias("copy")


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return term and disclosure: the terms that reveal an entity, a row each."""
    return _disclosure(docs, text)[0]


def _disclosure(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """The terms that reveal an entity with their disclosure, and in which texts (copy, term) candidates for them occur.

    A term must occur with the entity in `CONTEXTS` different contexts, so copies of one document prove nothing. How often
    a term occurs at all is counted over all texts, equal ones (but for case) once, so copies hide nothing either.
    """
    total = F.lit(float(max(2, docs.select(_copy(text)).distinct().count())))
    # Contexts of one text can outnumber the texts of a term; a share above 1 means always.
    information = F.log(total * F.col("both") / (F.greatest("of_term", "both") * F.col("of_entity"))) / F.log(F.greatest(total / F.col("of_entity"), F.lit(1.0001)))
    near = _company(docs, text).withColumn("context", F.xxhash64("context")).groupBy("entity", "term", "context").agg(F.min("copy").alias("copy"))
    near = materialize(near, "private_data")
    pairs = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= CONTEXTS)
    entities = near.select("entity", "context").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("of_entity"))
    # Disclosure falls with the texts of a term. Where those near entities are too many already, the others need no count.
    some = near.select("term", "copy").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    pairs = pairs.join(entities, "entity").join(some, "term").where(information >= DISCLOSURE).drop("of_term")
    pairs = materialize(pairs, "private_data")
    words = F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}]+"))
    found = docs.select(_copy(text), F.explode(words).alias("term")).join(pairs.select("term").distinct(), "term").distinct()
    found = materialize(found, "private_data")
    of_term = found.groupBy("term").agg(F.count(F.lit(1)).alias("of_term"))
    terms = pairs.join(of_term, "term").groupBy("term").agg(F.max(information).alias("disclosure")).where(F.col("disclosure") >= DISCLOSURE)
    return materialize(terms, "private_data"), found


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return doc (all columns of the row), spans (array of kind, start, end) and clean, a row for each row of `docs`.

    start and end count characters, end excluded. The spans come by kind, then by start; those of different kinds may
    overlap. clean is the text with the name of its kind in brackets in place of every span (the first one where they
    overlap). A null text has no spans and stays null. The row's own columns stay inside `doc`, so names cannot clash.
    """
    terms, places = _disclosure(docs, text)
    hits = places.join(terms, "term").groupBy("copy").agg(F.collect_set("term").alias("terms"))
    rows = docs.select(F.struct("*").alias("doc"), _copy(text)).join(materialize(hits, "private_data"), "copy", "left").select("doc", "terms")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                spans, clean = [], []
                for value, terms in zip(batch.column(0).field(text).to_pylist(), batch.column(1).to_pylist()):
                    found = pattern_spans(value or "") + term_spans(value or "", set(terms or ()))
                    spans.append([s._asdict() for s in found])
                    clean.append(value if value is None else sanitised(value, found))
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(clean, pa.string())], ["doc", "spans", "clean"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc {kind}, spans array<struct<kind:string,start:int,end:int>>, clean string")


def sanitised(text: str, spans: list[Span]) -> str:
    """The text with a placeholder for every span."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
