"""Encode and decode texts with a public BPE tokenizer file.

Both kinds of tokenizer used here never join characters across the start of a
white-space run, so a text's tokens are the tokens of its words (each with the
white space before it) one after the other. Words repeat, so each Python worker
encodes a distinct word once and remembers its token ids.

A text longer than `piece_chars` is encoded by tree concatenation: Spark deals its
pieces out to many tasks, and neighbouring results are then joined in pairs. A
join encodes a window around the cut again and widens it until the window agrees
with both sides, so the result equals that of encoding the text in one go, even
where the text has no white space at all.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unicode white space as the tokenizers' patterns see it (Python's \s has four more characters).
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Distinct words that a worker remembers.
REMEMBERED = 400_000
#: Rows of an output batch.
BATCH = 1000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's JSON file; the driver reads it and sends it along, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        for at in range(0, len(words), 5_000):
            some = words[at : at + 5_000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                yield word, array("I", found.ids).tobytes()

    def _look_up(self, texts: Iterable[str]) -> tuple[list[list[str]], dict[str, bytes]]:
        """The words of each text, and the ids of all of them."""
        split = [WORDS.findall(text) for text in texts]
        words = set().union(*split)
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {word: self.known[word] for word in words if word in self.known}  # the common words stay
        self.known.update(self._learn(new))
        return split, self.known

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        split, known = self._look_up(texts)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def word_counts(self, texts: Iterable[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the length in characters and in tokens of each of its words."""
        split, known = self._look_up(texts)
        return [(np.fromiter(map(len, words), np.int64, len(words)), np.fromiter(map(len, map(known.__getitem__, words)), np.int64, len(words)) // 4) for words in split]


@lru_cache(maxsize=4)
def encoder(spec: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker, kept between tasks."""
    return WordEncoder(spec)


def texts_of(column: pa.Array) -> list[str]:
    return ["" if text is None else text for text in column.to_pylist()]


def id_lists(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), "<i4")))


class Encoded(NamedTuple):
    """A text with its tokens and the characters that each one covers."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_piece(spec: str, text: str) -> Encoded:
    found = encoder(spec).tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
    return Encoded(text, np.array(found.ids, dtype=np.int64), spans[:, 0], spans[:, 1])


def _whole(tokens: Encoded) -> np.ndarray:
    """Which tokens begin and end between characters (a character of several bytes may be cut into tokens)."""
    after = np.append(tokens.starts[1:], len(tokens.text)) >= tokens.ends
    before = np.append(0, tokens.ends[:-1]) <= tokens.starts
    return after & before


def _shared(side: Encoded, shift: int, window: Encoded, lo: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the tokens that are the same and cover the same characters."""
    at = {(s + shift, e + shift, i): k for k, (s, e, i, w) in enumerate(zip(side.starts.tolist(), side.ends.tolist(), side.ids.tolist(), _whole(side))) if w}
    pairs = [(at[key], k) for k, (s, e, i, w) in enumerate(zip(window.starts.tolist(), window.ends.tolist(), window.ids.tolist(), _whole(window))) if w and (key := (s + lo, e + lo, i)) in at]
    return np.array([p[0] for p in pairs], dtype=np.int64), np.array([p[1] for p in pairs], dtype=np.int64)


def _slice(tokens: Encoded, lo: int, hi: int) -> Encoded:
    """The tokens that lie within the characters lo to hi, with their index shift in `text`."""
    a, b = np.searchsorted(tokens.starts, lo), np.searchsorted(tokens.ends, hi, side="right")
    return Encoded(tokens.text, tokens.ids[a:b], tokens.starts[a:b], tokens.ends[a:b])


def shared_end(left: Encoded, window: Encoded, lo: int) -> tuple[int, int] | None:
    """Positions in `left` and in `window`, which starts at character `lo`, of the last token that they share."""
    a, b = _shared(_slice(left, lo, len(left.text)), 0, window, lo)
    return (int(np.searchsorted(left.starts, lo) + a[-1]), int(b[-1])) if len(a) else None


def join(spec: str, left: Encoded, right: Encoded, width: int = 64) -> Encoded:
    """Tokens of `left.text + right.text`: encode growing windows around the cut until both sides agree."""
    text, cut = left.text + right.text, len(left.text)
    while True:
        lo, hi = max(0, cut - width), min(len(text), cut + width)
        window = encode_piece(spec, text[lo:hi])
        a, wa = _shared(_slice(left, lo, cut), 0, window, lo)
        b, wb = _shared(_slice(right, 0, hi - cut), cut, window, lo)
        keep_left = np.searchsorted(left.starts, lo) + a[-1] + 1 if len(a) else 0
        keep_right = b[0] if len(b) else len(right.ids)
        first, last = wa[-1] + 1 if len(a) else 0, wb[0] if len(b) else len(window.ids)
        if (len(a) or lo == 0) and (len(b) or hi == len(text)):
            middle = slice(first, last)
            return Encoded(
                text,
                np.concatenate([left.ids[:keep_left], window.ids[middle], right.ids[keep_right:]]),
                np.concatenate([left.starts[:keep_left], window.starts[middle] + lo, right.starts[keep_right:] + cut]),
                np.concatenate([left.ends[:keep_left], window.ends[middle] + lo, right.ends[keep_right:] + cut]),
            )
        width *= 2


def concatenate(spec: str, pieces: list[Encoded]) -> Encoded:
    """Join neighbours in pairs, level by level, until one result is left."""
    while len(pieces) > 1:
        pieces = [join(spec, *pieces[k : k + 2]) if k + 1 < len(pieces) else pieces[k] for k in range(0, len(pieces), 2)]
    return pieces[0]


def encode_texts(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text", piece_chars: int = 65_536) -> DataFrame:
    """Return `key` and `ids` (array of int), a row for each row of `docs`.

    A null text counts as empty and has no ids. Rows with equal or null keys are kept apart. Other columns are
    not read, so their names cannot clash. Special tokens written in a text are recognised, none are added.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {kind}, ids array<int>"

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                found = encoder(spec).encode(texts_of(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(found)], ["key", "ids"])

    def piece(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [encode_piece(spec, t) for t in batch["text"]]
            yield batch.assign(ids=[d.ids for d in done], starts=[d.starts for d in done], ends=[d.ends for d in done])

    def whole(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("part")
        parts = [Encoded(*row) for row in pieces[["text", "ids", "starts", "ends"]].itertuples(index=False)]
        return pd.DataFrame({"key": pieces["key"].iloc[:1], "ids": [concatenate(spec, parts).ids]})

    long_rows = rows.where(F.length("text") > piece_chars).withColumn("row", F.monotonically_increasing_id())
    cuts = F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int")), lambda i: F.substring(F.col("text"), i * piece_chars + 1, F.lit(piece_chars)))
    pieces = long_rows.select("key", "row", F.posexplode(cuts).alias("part", "text")).repartition("row", "part")
    columns = f"key {kind}, row long, part int, text string"
    joined = pieces.mapInPandas(piece, f"{columns}, ids array<long>, starts array<long>, ends array<long>").groupBy("row").applyInPandas(whole, schema)
    return rows.where(F.length("text") <= piece_chars).mapInArrow(short, schema).unionByName(joined).withColumnRenamed("key", key)


def decode_tokens(tokens: DataFrame, spec: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Return `key`, `ids` and `decoded`, the text that the tokenizer gives back for the ids, special tokens included.

    Null ids count as an empty list and decode to an empty text.
    """
    rows = tokens.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(spec).tokenizer
        names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())] if tokenizer.decoder is None else []
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                lists = [x.values.to_numpy(zero_copy_only=False).tolist() for x in batch.column(1)]
                # Without a decoder, a tokenizer writes its tokens with a space between them.
                texts = [" ".join(map(names.__getitem__, x)) for x in lists] if names else tokenizer.decode_batch(lists, skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    kind = tokens.schema[key].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def ids_text(ids: str = "ids") -> Column:
    """The ids in decimal, joined by one space."""
    return F.array_join(F.col(ids).cast("array<string>"), " ")
