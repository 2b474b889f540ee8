"""Dialogue repair against a search through all edits; all turns, faulty ones included, are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from staffscope.llm import dialogue_repair
from staffscope.llm.jobs import repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(marks: list[str]) -> tuple[int, str]:
    """The least (cost, edits) over every choice of edits, with up to two insertions at each place."""
    best = None
    for inserted in product(["", "u", "a", "ua", "au"], repeat=len(marks) + 1):
        for edits in product("KDua", repeat=len(marks)):
            cost, roles, audit = 3 * len("".join(inserted)), inserted[0], "I" * len(inserted[0])
            for (role, fault), edit, more in zip(marks, edits, inserted[1:]):
                if edit != "D" and fault == "x":
                    break
                cost += 4 if edit == "D" else (0 if edit == "K" else 3) + (3 if fault == "t" else 0)
                roles += {"K": role, "D": ""}.get(edit, edit) + more
                audit += (edit if edit in "KD" else "R") + "I" * len(more)
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_equals_a_search_through_all_edits():
    rng = random.Random(2)
    for _ in range(120):
        marks = [rng.choice("suuaa-") + rng.choice("...tx") for _ in range(rng.randint(0, 3))]
        assert dialogue_repair.cheapest_repair("".join(marks)) == plain_repair(marks), marks


def left_to_right(marks: str) -> tuple[int, str]:
    """The same least repair, turn by turn instead of by spans."""
    least = {dialogue_repair.START: (0, "")}

    def step(found):
        best = {}
        for state, value in found:
            best[state] = min(value, best.get(state, value))
        return best

    def inserted(now):
        for _ in range(2):
            now = step([*now.items(), *((q, (now[p][0] + 3, now[p][1] + "I")) for r in "ua" for p, q in dialogue_repair.STEPS[r] if p in now)])
        return now

    least = inserted(least)
    for role, fault in zip(marks[::2], marks[1::2]):
        found = [(p, (c + 4, a + "D")) for p, (c, a) in least.items()]
        if fault != "x":
            extra = 3 * (fault == "t")
            edits = [(role, "K", extra), ("u", "R", 3 + extra), ("a", "R", 3 + extra)]
            found += [(q, (least[p][0] + c, least[p][1] + e)) for r, e, c in edits for p, q in dialogue_repair.STEPS.get(r, []) if p in least]
        least = inserted(step(found))
    return min(least[s] for s in dialogue_repair.ENDS if s in least)


def test_long_conversations_equal_a_turn_by_turn_repair():
    rng = random.Random(9)
    for size in (1, 2, 7, 64, 65, 900):
        marks = "".join(rng.choice("suuaa-") + rng.choice("......tx") for _ in range(size))
        assert dialogue_repair.cheapest_repair(marks) == left_to_right(marks)


def plain_report(rows: list[tuple]) -> tuple:
    rows = [(turn, role or "", text or "") for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    faults, seen = [], set()
    for _, role, text in rows:
        inside = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not inside else "duplicate" if (role, text) in seen else "" if inside[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] if role[:1] in set("sua") else "-" for _, role, _ in rows]
    marks = [i + {"": ".", "truncated": "t"}.get(f, "x") for i, f in zip(initials, faults)]
    cost, audit = left_to_right("".join(marks))
    lines, last, given = [], "", iter(rows)
    for edit in audit:
        role, text = next(given)[1:] if edit != "I" else (None, "")
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[0]
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in {"su", "ua", "au"} for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_repaired_turns(spark):
    rng = random.Random(4)
    rows = {}
    for conv_id in range(60):
        size = 2_500 if conv_id == 7 else rng.randint(1, 9)
        texts = ["Yes.", "No", "", " \n", "é? ", "more!"] + [f"{k}." for k in range(size)]
        turns = rng.sample(range(2 * size), size)
        rows[conv_id] = [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice([*texts, None])) for t in turns]
        if conv_id % 3 == 0:
            rows[conv_id] += rows[conv_id][:1] + [(None, "user", "first?")]
    given = [(c, *r, "x") for c, some in rows.items() for r in some] + [(None, 1, "user", "no conversation", "x")]
    turns = spark.createDataFrame(given, f"{SCHEMA}, audit string").orderBy(F.rand(3))
    ids = spark.createDataFrame([(c,) for c in [*rows, *rows, 99]], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found == {c: plain_report(some) for c, some in rows.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []
