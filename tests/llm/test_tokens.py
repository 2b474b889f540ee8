"""Tokens, prefix counts and packing against the tokenizers themselves. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffscope.llm import byte_tokens, packing, prefix_counts, tokens
from staffscope.llm.jobs import BYTE_RANKS, BYTE_SPECIAL, WORD_TOKENIZER

ODD = ["", None, "x" * 900, "don't  stop<|endoftext|>now", " \n\t ", "é🙂字 naïve", "a\x1cb!'s", "the the the", "the the the"]


@pytest.fixture(scope="module")
def spec():
    return tokens.tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash") for k, text in enumerate(ODD)] + [(None, "no key", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encode_and_decode_equal_the_library(spark, docs, spec):
    library = tokens.encoder(spec).tokenizer
    # Pieces of 50 characters send the long text through tree concatenation.
    encoded = tokens.encode_texts(docs, spec, piece_chars=50)
    found = {r["doc_id"]: r for r in tokens.decode_tokens(encoded, spec).collect()}
    assert len(found) == len(ODD) + 1
    for key, text in [*enumerate(ODD), (None, "no key")]:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[key]["ids"] == expected
        assert found[key]["decoded"] == library.decode(expected, skip_special_tokens=False)
    assert tokens.encode_texts(docs.limit(0), spec).count() == 0


def test_joined_pieces_equal_one_encoding(spec):
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choice(rng.choice(["ab", "the'rs tlo", "éñ🙂字", "!'.s-1", "thing"])) for _ in range(rng.randint(0, 500)))
        size = rng.choice([40, 90])
        pieces = [tokens.encode_piece(spec, text[at : at + size]) for at in range(0, max(1, len(text)), size)]
        assert tokens.concatenate(spec, pieces).ids.tolist() == tokens.encoder(spec).tokenizer.encode(text, add_special_tokens=False).ids


def test_prefix_counts_equal_encoding_each_prefix(docs, spec):
    library = tokens.encoder(spec).tokenizer
    rows = prefix_counts.prefix_counts(docs, spec).select("*", prefix_counts.total_tokens().alias("all"), prefix_counts.chars_within(2).alias("two"))
    for row in rows.where("doc_id is not null").collect():
        text = ODD[row["doc_id"]] or ""
        assert row["all"] == len(library.encode(text, add_special_tokens=False).ids)
        for end, count in zip(row["ends"], row["counts"]):
            assert count == len(library.encode(text[:end], add_special_tokens=False).ids)
        assert len(library.encode(text[: row["two"]], add_special_tokens=False).ids) <= 2


def test_long_words_have_a_count_at_every_character(spark, spec):
    rng = random.Random(4)
    library = tokens.encoder(spec).tokenizer
    kinds = ["ab", "字文语言", "the're'st", "0123456789abcdef", "éñ🙂!'.", "lo wer"]
    texts = ["an  " + "".join(rng.choice(rng.choice(kinds[k % 6 :] + kinds[:1])) for _ in range(rng.randint(33, 300))) + " end" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fits = [prefix_counts.chars_within(n).alias(f"fit{n}") for n in (0, 7, 40)]
    for row in prefix_counts.prefix_counts(docs, spec).select("*", *fits).collect():
        text = texts[row["doc_id"]]
        exact = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert row["counts"] == [exact[end] for end in row["ends"]]
        longest = max(tokens.WORDS.finditer(text), key=lambda m: len(m[0].strip()))
        if len(longest[0].strip()) > prefix_counts.LONG_WORD:
            assert set(range(longest.end() - len(longest[0].strip()) + 1, longest.end() + 1)) <= set(row["ends"])
        for n in (0, 7, 40):
            assert row[f"fit{n}"] == max((end for end in row["ends"] if exact[end] <= n), default=0)


def test_every_prefix_has_its_exact_count(spark, spec):
    rng = random.Random(5)
    library = tokens.encoder(spec).tokenizer
    kinds = ["ab", "字文", "the're'st", "0123abc", "éñ🙂!'.", "lo wer", "e\u0301<\u0338", "_-'\"x1²", "İΣß", " \n\x1c\t"]
    texts = ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(0, 60))) for _ in range(200)] + ["say <|endoftext|>, twice", "comma, stop. 3rd x2!"]
    table = prefix_counts.prefix_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spec)
    for row in table.select("*", prefix_counts.chars_within(3).alias("three")).collect():
        text = texts[row["doc_id"]]
        exact = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(1, len(text) + 1)]
        assert row["ends"] == list(range(1, len(text) + 1)) and row["counts"] == exact
        assert row["three"] == (len(text) if not exact or exact[-1] <= 3 else max((end for end, n in enumerate(exact, 1) if n <= 3), default=0))


def test_common_prefixes_are_encoded_once_however_many_words_follow(spec, monkeypatch):
    monkeypatch.setattr(prefix_counts, "REMEMBERED", 7)
    counter, encoded = prefix_counts.PrefixCounter(spec), []
    encode = counter._tokens
    monkeypatch.setattr(counter, "_tokens", lambda texts, apart: encoded.extend(texts) or encode(texts, apart))
    for word in ("thing", "thinner"):
        assert counter.count([word])[0].tolist() == [len(tokens.encode_piece(spec, word[:end]).ids) for end in range(1, len(word) + 1)]
    assert sorted(encoded) == ["t", "th", "thi", "thin", "thing", "thinn", "thinne", "thinner"]


def test_words_that_differ_in_case_or_white_space_share_their_prefixes(spec, monkeypatch):
    counter, encoded = prefix_counts.PrefixCounter(spec), []
    encode = counter._tokens
    monkeypatch.setattr(counter, "_tokens", lambda texts, apart: encoded.extend(texts) or encode(texts, apart))
    text = "Été\n\u3000éTÉ ét"
    assert counter.count([text])[0].tolist() == [len(tokens.encode_piece(spec, text[:end]).ids) for end in range(1, len(text) + 1)]
    assert sorted(encoded) == ["é", "ét", "été"]


def test_words_that_come_again_after_an_overflow_are_not_counted_again(spec, monkeypatch):
    monkeypatch.setattr(prefix_counts, "REMEMBERED", 3)
    counter, learned = prefix_counts.PrefixCounter(spec), []
    learn = counter._learn
    monkeypatch.setattr(counter, "_learn", lambda words: learned.extend(words) or learn(words))
    for text in ("one two", " three four", "one two"):
        assert counter.count([text])[0][-1] == len(tokens.encode_piece(spec, text).ids)
    assert sorted(learned) == [" four", " three", " two", "one"]


def test_packing_places_every_token_once(spark, docs):
    long_text = " ".join(f"word{k}" for k in range(3000))
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100, long_text)], "doc_id long, text string"))
    encode = byte_tokens.rank_file(BYTE_RANKS, BYTE_SPECIAL)
    pieces = packing.pack_documents(docs.repartition(3), encode, capacity=256).toPandas()
    for key, text in [*enumerate(ODD), (100, long_text)]:
        own = pieces[pieces["doc_id"] == key].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]]).tolist()
        assert ids == [*byte_tokens.byte_encoder(encode).encode(text or ""), 1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 256
    assert packing.pack_documents(docs.limit(0), encode).count() == 0


def test_packing_keeps_what_is_asked_for(docs):
    encode = byte_tokens.rank_file(BYTE_RANKS, BYTE_SPECIAL)
    row = packing.pack_documents(docs.where("doc_id = 0"), encode, keep={"sum": F.crc32("ids")}).first()
    assert row["sum"] == zlib.crc32(b"\x01\0\0\0")


def test_cut_tails_waste_little():
    for length in range(1, 2048):
        pieces = packing.tail_pieces(length, 2048)
        assert sum(p for p, _ in pieces) == length
        assert all(p * k <= 2048 and 2048 - p * k <= max(41, k) for p, k in pieces)
