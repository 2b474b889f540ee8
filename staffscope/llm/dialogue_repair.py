"""Repair the structure of conversations: an optional system turn, then user and assistant in turns.

The cheapest repair is found by weighted CYK parsing. A nonterminal (p, q) stands for turns that lead the dialogue from
state p to state q; its rules are (p, q) -> (p, r) (r, q), and (p, q) -> one given turn with an edit, with turns inserted
after it at will (the insertion closure). The cell of a span holds the least (cost, edits) of every nonterminal. As such
a rule can part a span anywhere, one split of a span is enough: spans are joined two by two, by length, from single
turns up, in a time that grows with the number of turns and not with its cube.

Spark orders the turns and marks their faults; a parse reads two letters for each turn, not its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.sources.tables import materialize

#: Costs of edits, and of keeping a turn that breaks off.
RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: States by the last turn: none yet, system, user, assistant. A dialogue ends after an assistant turn, or has no turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Role initials with the states between which such a turn leads.
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
LEGAL = {"su", "ua", "au"}
SPACE, SENTENCE_ENDS = " \t\n\x0b\x0c\r", ".!?"
#: Turns whose marks are joined at a time.
PIECE = 1_000

Cell = dict[tuple[int, int], tuple[int, str]]


class Repair(NamedTuple):
    """`report` has a row for each conversation, `turns` its repaired turns, in order and side by side."""

    report: DataFrame
    turns: DataFrame


def _least(found: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for name, value in found:
        if name not in cell or value < cell[name]:
            cell[name] = value
    return cell


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; edits are joined only for the least cost."""
    least: dict[tuple[int, int], tuple[int, list[int]]] = {}
    for (p, r), (cost, _) in left.items():
        for q in range(4):
            if (r, q) in right:
                total = cost + right[r, q][0]
                if (p, q) not in least or total < least[p, q][0]:
                    least[p, q] = total, [r]
                elif total == least[p, q][0]:
                    least[p, q][1].append(r)
    return {(p, q): (cost, min(left[p, r][1] + right[r, q][1] for r in via)) for (p, q), (cost, via) in least.items()}


def _inserted() -> Cell:
    """Turns inserted between two given ones: none, one or two, as more lead to no other state."""
    none = {(p, p): (0, "") for p in range(4)}
    one = {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    return _least([*none.items(), *one.items(), *_join(one, one).items()])


INSERTED = _inserted()


@lru_cache(maxsize=None)
def _turn_cell(mark: str) -> Cell:
    """One given turn, by role initial and fault, and what may be inserted after it."""
    role, fault = mark
    found = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault != "x":
        extra = BROKEN_OFF if fault == "t" else 0
        found += [(step, (extra, "K")) for step in STEPS.get(role, [])]
        found += [(step, (extra + RELABEL, "R")) for other in "ua" for step in STEPS[other]]
    return _join(_least(found), INSERTED)


def cheapest_repair(marks: str) -> tuple[int, str]:
    """Cost and edits (Keep, Relabel, Delete, Insert) of the cheapest repair; of equally cheap ones the first in ASCII order.

    `marks` has two letters for each turn: its role's initial (s, u, a, or - for another role) and x if it must be
    deleted, t if it breaks off, else a full stop.
    """
    spans: list[tuple[int, Cell]] = [(0, INSERTED)]
    for at in range(0, len(marks), 2):
        length, cell = 1, _turn_cell(marks[at : at + 2])
        while spans[-1][0] == length:  # two spans of a length become one
            cell, length = _join(spans.pop()[1], cell), 2 * length
        spans.append((length, cell))
    cell = spans.pop()[1]
    while spans:
        cell = _join(spans.pop()[1], cell)
    return min(cell[START, end] for end in ENDS if (START, end) in cell)


def _parsed(marks: pd.Series) -> pd.DataFrame:
    known: dict[str, tuple] = {}
    for value in marks:
        if value not in known:
            roles = value[::2]
            known[value] = (*cheapest_repair(value), sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])))
    return pd.DataFrame([known[value] for value in marks], columns=["cost", "audit", "illegal"])


def _marked(rows: DataFrame) -> DataFrame:
    """Place, marks and faults of each turn. A turn's first fault counts: blank, a duplicate of an earlier one, or broken off."""
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    rows = rows.withColumns({"place": F.row_number().over(conversation), "before": F.lag("turn").over(conversation)})
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("last") == "", "blank").when(repeated, "duplicate").when(~F.col("last").isin(*SENTENCE_ENDS), "truncated")
    initial = F.substring("role", 1, 1)
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    return rows.withColumn("fault", fault).select(
        "conv_id", "turn", "place", "fault", (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))).alias("new_turn"),
        F.concat(F.when(initial.isin(*STEPS), initial).otherwise("-"), mark).alias("mark"),
    )


def _in_order(place: str, text: str) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, text))), lambda x: x[text]), "")


def _report(marked: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation. Marks are joined piece by piece, so long conversations don't fill a task."""
    faults = ["blank", "duplicate", "truncated"]
    pieces = marked.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        _in_order("place", "mark").alias("marks"), F.min("turn").alias("first"), F.max("turn").alias("last"),
        F.count_if("new_turn").alias("turns"), *(F.count_if(F.col("fault") == f).alias(f) for f in faults),
    )
    whole = pieces.groupBy("conv_id").agg(
        _in_order("piece", "marks").alias("marks"), (F.max("last") - F.min("first") + 1 - F.sum("turns")).alias("gaps"), *(F.sum(f).alias(f) for f in faults)
    )
    parsed = F.pandas_udf(_parsed, "cost bigint, audit string, illegal bigint")
    return whole.withColumn("parsed", parsed("marks")).select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *faults, "parsed.illegal", "parsed.cost", "parsed.audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits that come before each conversation's turns."""
    edits, last, conv_id = iter(""), "", None
    out: list[tuple] = []

    def add(role: str | None, text: str, edit: str) -> None:
        nonlocal last
        role = role if role is not None else "assistant" if last == "u" else "user"
        out.append((conv_id, role, text, edit))
        last = role[:1]

    def insert() -> str:
        """Add inserted turns up to the next edit of a given turn, and return that edit."""
        while (edit := next(edits, "")) == "I":
            add(None, "", edit)
        return edit

    def batch_of() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        out.clear()
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "role", "text", "edit"])

    for batch in batches:
        for key, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                insert()
                edits, last, conv_id = iter(audit), "", key
            elif (edit := insert()) != "D":
                add(role if edit == "K" else None, text, edit)
        yield batch_of()
    insert()
    yield batch_of()


def repair_structure(turns: DataFrame) -> Repair:
    """Report on the conversations in `turns` (conv_id, turn, role, text) and repair them.

    Turns are taken in the order of `turn`, null first, those with equal `turn` by role and a digest of the text. Null
    roles and texts equal empty ones, rows without conv_id are left out, other columns are not read. The report has
    gaps (missing numbers between the first and the last turn), blank, duplicate, truncated, illegal (neighbours that
    may not follow each other), cost and audit, the edits. Repaired turns have conv_id, role, text and edit.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role, text).withColumn("digest", F.md5("text"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("last")
    report = materialize(_report(_marked(rows.select("conv_id", "turn", "role", "digest", last))), "dialogue_repair")
    both = report.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "digest")
    edited = both.select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id bigint, role string, text string, edit string")
    return Repair(report, edited)
