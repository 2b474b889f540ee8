"""URLs, toxicity, personal data, languages and stages on small rows, all made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from staffscope.llm import languages, private_data, stages, toxicity, url_models
from staffscope.llm.jobs import URL_RULES


def test_urls_by_rule_and_by_model(spark):
    rows = [(k, f"http://{'good' if k % 2 else 'spam'}{k}.example.{'org/en/2' if k % 2 else 'com/de/'}{k}") for k in range(200)]
    rows += [(900, None), (901, "no scheme"), (902, "HTTPS://Sub.Example.ORG/es/1?x#y"), (903, "x://notorg/"), (904, "x://a.org"), (905, "http://good7.example.net/en/2"), (906, "http://spam8.example.net/de/8")]
    found = {r["page_id"]: r for r in url_models.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()}
    assert len(found) == len(rows)
    assert (found[900]["host"], found[900]["path"], found[900]["rule"]) == ("", "", None)
    assert (found[902]["host"], found[902]["path"], found[902]["rule"], found[902]["verdict"]) == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert found[903]["rule"] is None and found[904]["rule"] is None
    assert (found[905]["verdict"], found[906]["verdict"]) == ("allow", "block")


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    plain = [f"plain{k}" for k in "abcdefghijklmnopqrst"]
    rows = []
    for key in range(900):
        words = rng.choices(plain, k=40)
        if key % 3 == 0:
            words[5:5] = ["you", rng.choice(["nastyone", "nastytwo", "nastysix"])]
        rows.append((key, " ".join(words), int(key % 3 == 0)))
    docs = spark.createDataFrame(rows + [(1000, "", None), (1001, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").where("toxic is not null"), F.col("doc_id") % 5 != 0)
    scored = toxicity.score(docs, model).join(docs, "doc_id").where("doc_id % 5 = 0 or doc_id = 1001").collect()
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) and 0 <= r["score"] <= 1 for r in scored)


def test_terms_that_keep_company_with_a_person_are_found(spark):
    rng = random.Random(5)
    noise = [f"word{x}" for x in "abcdefghijklmnopqrstuvwxyz"]
    texts = [" ".join([*rng.choices(noise, k=8), "Zorblax", "jo@mail.example.com" if k < 6 else "ann", *rng.choices(noise, k=8)]) for k in range(7)]
    texts += [" ".join(rng.choices(noise, k=20)) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(999, None, None)], "doc_id long, text string, spans string")
    found = {r["doc"]["doc_id"]: r for r in private_data.with_spans(docs).collect()}
    assert found[999]["clean"] is None and found[999]["spans"] == []
    assert "[term] [email]" in found[0]["clean"] and "[term] ann" in found[6]["clean"]
    assert all(found[k]["clean"] == texts[k] for k in range(7, 157))


def test_copies_do_not_hide_terms_that_reveal_a_person(spark):
    rng = random.Random(8)
    noise = [f"word{x}" for x in "abcdefghijklmnopqrstuvwxyz"]
    revealing = [" ".join([*rng.choices(noise, k=8), "Zorblax", "jo@mail.example.com", *rng.choices(noise, k=8)]) for _ in range(3)]
    texts = [t.upper() if k % 2 else t for t in revealing for k in range(200)] + [" ".join(rng.choices(noise, k=20)) for _ in range(150)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r["term"] for r in private_data.disclosing_terms(docs).collect()] == ["zorblax"]


def test_patterns():
    text = "a@b.com_x@d.com 1.2.3.4.5 1.2.3.999 x +1 (582) 555-6684 or 4111 1111 1111 1111"
    found = [(s.kind, text[s.start : s.end]) for s in private_data.pattern_spans(text)]
    assert found == [("email", "a@b.com"), ("email", "_x@d.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (582) 555-6684")]


def test_company_of_an_entity():
    far = " " * 500  # addresses and numbers are made up for the test
    found = list(private_data.company(f"one Two three four five six{far}1.12.3.4{far}ab seven x9eight 11.2.3.4 +1 555 123 4567"))
    near = ["two", "three", "four", "five", "six"]
    assert found[0] == ("ip:1.12.3.4", [*near, "seven", "eight"]) and found[1][0] == "ip:11.2.3.4"
    assert found[1][1] == [*near[2:], "seven", "eight"] and found[2][0] == "phone:15551234567"
    assert list(private_data.company("wordjo@mail.example.comé word")) == [("email:wordjo@mail.example.com", ["word"])]


def plain_spans(text):
    """The patterns as they are written down, without the shortcuts of the operator."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text) if good(m[0], re.sub("[^0-9]", "", m[0]))]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(13)
    parts = ["a", "b.c", "@", "@x.de", ".", "-", " ", "+", "(", "1", "25", "255", "300", "1.2.3.4", "+49 30 1234", "4111 1111 1111 1111", "4111-1111", "é", "_"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [tuple(s) for s in private_data.pattern_spans(text)] == plain_spans(text), text


def test_languages_fuse_the_evidence(spark):
    words = {"en": "the house and that with which", "de": "der hund und das mit welche", "fr": "le chien et que avec quelle"}
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=30)), lang if k % 10 else "fr", f"host{k % 3}.{lang}") for k in range(300) for lang in [["en", "de", "fr"][k % 3]]]
    docs = spark.createDataFrame(rows + [(900, None, "en", None), (901, "123 !!", "en", "a.de"), (902, "das", None, None)], "doc_id long, text string, lang string, source string")
    found = {r["doc"]["doc_id"]: r for r in languages.identify(docs, ["en", "de", "fr"]).collect()}
    assert all(found[k]["language"] == ["en", "de", "fr"][k % 3] and found[k]["clear"] for k in range(300))
    assert not found[900]["clear"] and found[901]["language"] is None and found[902]["language"] == "de"


def test_other_languages_and_junk_are_not_clear(spark):
    words = {
        "en": "the house and that with which they should have been under these",
        "de": "der hund und das mit welche sie sollten haben gewesen unter diese",
        "fr": "le chien et que avec quelle ils devraient avoir sous ces maisons",
    }
    rng = random.Random(7)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=40)), lang, "host") for k in range(300) for lang in [["en", "de", "fr"][k % 3]]]
    foreign = [
        "Комитет решил, что новый мост должен быть построен до зимы",
        "委员会决定新桥应该在冬天之前建成，但没有人知道谁来付钱",
        "Komitet zdecydował, że nowy most powinien zostać zbudowany przed zimą",
        "Il comitato ha deciso che il nuovo ponte sia costruito prima dell'inverno",
        "قررت اللجنة أن الجسر الجديد يجب أن يبنى قبل الشتاء",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)),  # random letters, made up for the test
    ]
    rows += [(1000 + k, text, declared, "host") for k, (text, declared) in enumerate(zip(foreign, ["en", None, "fr", None, "de", None]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # No document declares the last language, so nothing may be taken for it.
    found = {r["doc"]["doc_id"]: r for r in languages.identify(docs, ["en", "de", "fr", "es"]).collect()}
    assert all(found[k]["clear"] and found[k]["language"] == ["en", "de", "fr"][k % 3] for k in range(300))
    assert not any(found[1000 + k]["clear"] for k in range(len(foreign)))


def test_stages_keep_columns_and_one_of_each_group(spark):
    text = " ".join(f"word{x}" for x in "abcdefghijklmnopqrstuvwxyz")
    rows = [(1, text, "en", "s", 1, "x"), (2, text.upper(), "en", None, None, None), (3, text + " more", "en", "s", 3, "x"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    exact = stages.drop_copies(spark, docs, "")
    assert exact.columns == docs.columns and {r["doc_id"] for r in exact.collect()} == {2, 3, None}
    assert {r["doc_id"] for r in stages.drop_near_copies(spark, exact, "").collect()} == {2, None}
    assert stages.remove_personal_data(spark, docs, "").columns == docs.columns
    assert {r["doc_id"] for r in stages.keep_clear_languages(spark, docs, "").collect()} == {1, 2, 3}


def test_texts_that_share_a_doc_id_are_told_apart(spark):
    first, second = (" ".join(f"{name}{x}" for x in "abcdefghijklmnopqrstuvwxyz") for name in ("word", "other"))
    rows = [(1, first, "copy"), (1, second, "unique"), (2, first, "original"), (None, first, "no key")]
    exact = stages.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, number string"), "")
    assert exact.columns == ["doc_id", "text", "number"] and {r["number"] for r in exact.collect()} == {"unique", "original", "no key"}
    rows = [(5, first + " more", "near copy"), (5, second, "unique"), (2, first, "original")]
    near = stages.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, number string"), "")
    assert {r["number"] for r in near.collect()} == {"unique", "original"}


def test_each_kind_of_evidence_decides_a_close_case(spark):
    words = {"en": "the house and that with which", "de": "der hund und das mit welche"}
    rng = random.Random(11)

    def page(lang, host, text, declared=True):  # made up for the test
        attribute = f' LANG="{lang}-x"' if declared else ""
        return f"https://{host}:80/a?b", f"<!doctype html><html{attribute}><style>p {{}}</style><body><!-- der und --><p>{text}</p><script>var the = 1</script></body></html>"

    rows = [page(lang, f"{lang}{k % 4}.example.{'org' if lang == 'en' else 'net'}", " ".join(rng.choices(words[lang].split(), k=30))) for k in range(300) for lang in words]
    close = "ox"  # too short for a trigram that speaks for either
    cases = {
        "markup en": page("en", "new.example.com", close), "markup de": page("de", "new.example.com", close),
        "suffix en": page("", "new.example.org", close, False), "suffix de": page("", "new.example.net", close, False),
        "host en": page("", "mixed1.example.com", close, False), "host de": page("", "mixed2.example.com", close, False),
        "text en": page("de", "de1.example.net", " ".join(words["en"].split() * 5)), "text de": page("en", "en1.example.org", " ".join(words["de"].split() * 5)),
    }
    for host, lang in (("mixed1", "en"), ("mixed2", "de")):
        rows += [page(lang, f"{host}.example.com", " ".join(rng.choices(words[lang].split(), k=30))) for _ in range(60)]
    # A host is only known by its pages, so the close cases on a new host need one clear page there.
    rows += [page(lang, f"new.example.{suffix}", " ".join(rng.choices(words[lang].split(), k=30))) for suffix, lang in (("org", "en"), ("net", "de"))]
    given = [(str(k), *r, "clash") for k, r in enumerate(rows)] + [(name, *r, "clash") for name, r in cases.items()] + [("null", None, None, None)]
    pages = languages.page_texts(spark.createDataFrame(given, "name string, url string, html string, text string"))
    found = {r["doc"]["name"]: r["language"] for r in languages.identify(pages, ["en", "de"]).collect()}
    assert len(found) == len(given) and found["null"] is None
    assert {name: found[name] for name in cases} == {name: name.split()[1] for name in cases}
