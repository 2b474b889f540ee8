"""License notices: compared with a plain search over every block, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re

from staffscope.llm import license_scan
from staffscope.llm.jobs import license_notices
from staffscope.llm.license_scan import CONTAINMENT, NOTICES, PHRASES, template_words

ODD = [None, "", " .,!", "cc by", "CC-BY cc by\nby", "mit license MIT (License)", "apacheKlicense", "É mit license"]


def plain_words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text: str | None) -> set[tuple]:
    found, words = set(), plain_words(text)
    for t in PHRASES:
        phrase = template_words(t)
        found |= {(t.label, True, k, k + len(phrase), 1.0) for k in range(len(words)) if words[k : k + len(phrase)] == phrase}
    half = max(len(template_words(t)) for t in PHRASES + NOTICES)
    for first in range(0, len(words), half):
        block = set(words[first : first + 2 * half])
        for t in NOTICES:
            needed = set(template_words(t))
            if len(needed & block) >= math.ceil(CONTAINMENT * len(needed) - 1e-9):
                found.add((t.label, False, first, min(first + 2 * half, len(words)), len(needed & block) / len(needed)))
    return found


def made_up_texts() -> list[str]:
    rng = random.Random(3)
    common = "mit by license the public cc general apache and of gnu software copy Wort".split()
    texts = [" ".join(rng.choices(common, k=rng.randint(1, 150))) for _ in range(150)]
    for t in NOTICES * 6:
        words = template_words(t)
        for _ in range(rng.randint(0, len(words) // 3)):
            words[rng.randrange(len(words))] = rng.choice(common)
        at = [rng.choices(common, k=rng.randint(0, 70)) for _ in range(2)]
        texts.append(" ".join([*at[0], *words, *at[1]]))
    return texts


def test_all_blocks_and_places_are_found(spark):
    texts = ODD + made_up_texts()
    docs = spark.createDataFrame([(k, t, "a", "b") for k, t in enumerate(texts)], "doc_id long, text string, words string, found string")
    rows = license_scan.with_licenses(docs).collect()
    assert len(rows) == len(texts)
    notices = 0
    for r in rows:
        text = texts[r["doc"]["doc_id"]]
        assert r["n_words"] == len(plain_words(text))
        assert r["doc"]["found"] == "b" and len(r["found"]) == len({tuple(m) for m in r["found"]})
        assert {tuple(m) for m in r["found"]} == plain_search(text), text
        notices += any(not m["phrase"] for m in r["found"])
    assert notices > len(NOTICES)


def test_table_of_notices(spark, tmp_path):
    rows = [(1, "Mit License, then CC BY and the MIT license."), (2, None), (2, NOTICES[3].text), (None, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in license_notices(spark, str(tmp_path)).collect()}
    assert found == {
        (1, 9, 3, 0, 7, "cc-by,mit", "cc-by,mit", 1.0), (2, 0, 0, None, None, "", "", 0.0),
        (2, len(template_words(NOTICES[3])), 0, None, None, "", "bsd", 1.0), (None, 1, 0, None, None, "", "", 0.0),
    }


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.with_licenses(docs).collect() == []
