"""Exact token counts of a text's prefixes, worked out once and then only looked up.

The table has a count for every prefix of a text, that is at each of its characters.
The tokens of a text are those of its words in turn, so the count at a character is the
count up to the end of the word before plus the tokens of the word up to there. Words in
turn consist of parts that no token spans, such as a name and the comma after it. Each
Python worker encodes a distinct prefix of a part once and remembers its count.

In a long part, each count builds on those before it: only a window up to the character
is encoded, back to a token that a shorter prefix has as well. Length limits, truncation
points and budget questions are then lookups in the table; no text is encoded again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tokens import REMEMBERED, WHITE, WORDS, Encoded, encode_piece, encoder, join, shared_end, texts_of

#: Parts with more characters than this, white space before them included, are counted window by window.
LONG_WORD = 32
#: Characters by which the encoded part of a long word grows.
STEP = 64
#: Rows of an output batch; each character of their texts has a count.
BATCH = 200
#: Prefixes that are encoded in one go.
TOGETHER = 500
#: Parts whose prefixes are looked up in one go.
PARTS = 10_000
#: White space as the tokenizers see it.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c))
#: ASCII symbols but the apostrophe, which the tokenizers keep with some letters after it.
SYMBOLS = r"!-&(-/:-@\[-`{-~"
#: Letters that never change with their neighbours, so that a run of them is one word to the tokenizers.
LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
#: Places that no token spans: between letters, digits and symbols.
CUTS = re.compile(rf"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[^\W_])(?=[{SYMBOLS}])|(?<=[{SYMBOLS}])(?=[^\W_])")


def _tokens_up_to(spec: str, word: str, end: int, done: Encoded) -> int:
    """Tokens of `word[:end]`, given those of the shorter prefix `done`."""
    cut, width = len(done.text), STEP
    while (lo := max(0, cut - width)) > 0:
        window = encode_piece(spec, word[lo:end])
        if (agreed := shared_end(done, window, lo)) is not None:
            return agreed[0] + len(window.ids) - agreed[1]
        width *= 2
    return len(encode_piece(spec, word[:end]).ids)


def counts_inside(spec: str, word: str, start: int = 0) -> list[int]:
    """Tokens of each prefix of `word` that is longer than `start` and shorter than the word."""
    done, counts = encode_piece(spec, word[:start]), []
    for at in range(start, len(word), STEP):
        counts += [_tokens_up_to(spec, word, end, done) for end in range(at + 1, min(at + STEP, len(word) - 1) + 1)]
        done = join(spec, done, encode_piece(spec, word[at : at + STEP]))
    return counts


def _spelling(spec: str) -> dict[int, str]:
    """How the tokenizer's model spells each of `LETTERS`; empty if case or white space before a word change its tokens."""
    tokenizer, added = encoder(spec).tokenizer, json.loads(spec).get("added_tokens") or []
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer or any(token["content"].strip().isalpha() for token in added):
        return {}

    def spelled(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    found = {ord(letter): "".join(spelled(letter)) for letter in LETTERS}
    same = spelled("\n" + LETTERS) == spelled(LETTERS.lower()) == ["".join(found.values())]
    return found if same else {}


def _sums_before(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _continued(counts: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Running counts over neighbours, given those within each one and their lengths in characters."""
    return counts + np.repeat(_sums_before(counts[np.cumsum(chars) - 1]), chars).astype(np.int32)


def _lengths(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


class PrefixCounter:
    """Tokens of every prefix of a text, as 32-bit integers. Those of words and their parts are remembered as bytes."""

    def __init__(self, spec: str):
        self.spec = spec
        special = [re.escape(token["content"]) for token in json.loads(spec).get("added_tokens") or []]
        self.special = re.compile("|".join(special) or "(?!)", re.IGNORECASE)
        self.spelling = _spelling(spec)
        self.plain = re.compile(f"[{WHITE}]*[{LETTERS}]+" if self.spelling else "(?!)")
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # words from before the last overflow: those that come again move back
        self.parts: dict[str, bytes] = {}
        self.prefixes: dict[str, int] = {}

    def _tokens(self, texts: list[str], apart: str | None) -> Iterator[int]:
        """Tokens of each text, none of which is blank. White space, there or put `apart`, lets many be encoded in one go.

        Without `apart`, the texts consist of `LETTERS`: the model takes each as it is, with no search for words.
        """
        if apart is None:
            yield from map(len, map(encoder(self.spec).tokenizer.model.tokenize, [text.translate(self.spelling) for text in texts]))
            return
        for at in range(0, len(texts), TOGETHER):
            some = texts[at : at + TOGETHER]
            found = encoder(self.spec).tokenizer.encode(apart + apart.join(some), add_special_tokens=False)
            ends = np.cumsum(_lengths(some) + len(apart))
            starts = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
            yield from (np.searchsorted(starts, ends) - np.searchsorted(starts, ends - _lengths(some))).tolist()

    def _learn_prefixes(self, prefixes: set[str]) -> None:
        plain = list(filter(self.plain.fullmatch, prefixes))
        prefixes = prefixes.difference(plain)
        blank = {prefix for prefix in prefixes if not prefix.strip(BLANKS)}
        after_white = [prefix for prefix in prefixes - blank if prefix[0] in BLANKS]
        others = [prefix for prefix in prefixes - blank if prefix[0] not in BLANKS]
        self.prefixes.update(zip(plain, self._tokens(plain, None)))
        self.prefixes.update(zip(after_white, self._tokens(after_white, "")))
        self.prefixes.update(zip(others, self._tokens(others, "\n")))
        self.prefixes.update((prefix, len(encode_piece(self.spec, prefix).ids)) for prefix in blank)

    def _prefixes(self, part: str) -> Iterable[str]:
        """The prefixes of a part, or texts with as many tokens: case and white space before letters make no difference."""
        if not self.plain.fullmatch(part):
            return accumulate(part)
        letters = part.lstrip(BLANKS).lower()
        return chain(repeat("", len(part) - len(letters)), accumulate(letters))

    def _learn_parts(self, parts: list[str]) -> None:
        """Short parts share their prefixes with other parts."""
        short = [part for part in parts if len(part) <= LONG_WORD]
        for at in range(0, len(short), PARTS):
            some = short[at : at + PARTS]
            prefixes = list(chain.from_iterable(map(self._prefixes, some)))
            new = set(prefixes).difference(self.prefixes)
            if len(self.prefixes) + len(new) > REMEMBERED:
                self.prefixes = {prefix: self.prefixes[prefix] for prefix in prefixes if prefix in self.prefixes}  # the common ones stay
            self._learn_prefixes(new)
            counts = np.fromiter(map(self.prefixes.__getitem__, prefixes), np.int32, len(prefixes)).tobytes()
            ends = (4 * np.cumsum(_lengths(some))).tolist()
            self.parts.update(zip(some, map(counts.__getitem__, map(slice, [0, *ends], ends))))
        for part in parts:
            if len(part) > LONG_WORD:
                self.parts[part] = array("i", [*counts_inside(self.spec, part), len(encode_piece(self.spec, part).ids)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        # A letter whose lower case is two characters may end in a symbol there.
        split = [[word] if self.special.search(word) or len(word.lower()) > len(word) else CUTS.split(word) for word in words]
        parts = list(chain.from_iterable(split))
        if len(self.parts) > REMEMBERED:
            self.parts = {}
        self._learn_parts(list(set(parts).difference(self.parts)))
        counts = _continued(np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), np.int32), _lengths(parts))
        chars = _lengths(words)
        begins = _sums_before(chars)
        before = np.append(0, counts)[begins]
        found = (counts - np.repeat(before, chars)).astype(np.int32).tobytes()
        self.words.update((word, found[4 * at : 4 * (at + len(word))]) for word, at in zip(words, begins.tolist()))

    def count(self, texts: Iterable[str]) -> list[np.ndarray]:
        """For each text, the tokens up to each of its characters."""
        split = [WORDS.findall(text) for text in texts]
        words = set().union(*split)
        missing = words.difference(self.words)
        again = {word: self.earlier[word] for word in missing if word in self.earlier}
        if len(self.words) + len(missing) > REMEMBERED:
            self.earlier, self.words = self.words, {word: self.words[word] for word in words if word in self.words}
        self.words.update(again)
        if len(missing) > len(again):
            self._learn(list(missing.difference(again)))
        return [_continued(np.frombuffer(b"".join(map(self.words.__getitem__, one)), np.int32), _lengths(one)) for one in split]


@lru_cache(maxsize=4)
def counter(spec: str) -> PrefixCounter:
    """One counter for each tokenizer and Python worker, kept between tasks."""
    return PrefixCounter(spec)


def prefix_counts(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return `key`, `n_bytes`, `n_chars`, `ends` and `counts`, a row for each row of `docs`.

    `ends` holds the lengths in characters of all prefixes of the text, from 1 on, and `counts` the tokens of each.
    One more character can lower the count. A null text counts as empty; an empty text has empty lists.
    Other columns of `docs` are not read.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.octet_length(filled).cast("long").alias("n_bytes"), F.length(filled).alias("n_chars"), filled.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                found = counter(spec).count(texts_of(batch.column(3)))
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["key", "n_bytes", "n_chars", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    table = rows.mapInArrow(count, f"key {kind}, n_bytes long, n_chars int, counts array<int>")
    ends = F.transform("counts", lambda _, k: k + 1)
    return table.select(F.col("key").alias(key), "n_bytes", "n_chars", ends.alias("ends"), "counts")


def total_tokens(counts: str = "counts") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(F.col(counts), F.lit(-1)), F.lit(0)).cast("long")


def chars_within(budget: int, counts: str = "counts") -> Column:
    """Characters of the longest prefix that has at most `budget` tokens."""
    fits = F.array_max(F.transform(F.col(counts), lambda n, k: F.when(n <= budget, k + 1)))
    return F.coalesce(F.when(total_tokens(counts) <= budget, F.size(counts)).otherwise(fits), F.lit(0))
