"""Harmonic packing: fill training sequences with a fixed number of equal-sized pieces.

A sequence holds `capacity` tokens. Class k takes the pieces of at most capacity / k
tokens that waste little when k of them share a sequence. A document is cut into full
sequences and a tail; a tail that would waste too much gives up a piece of exactly
capacity / (k + 1) tokens first, until the rest fits a class well.

Each task fills the sequences of its own pieces and needs no other task for it. What is
left in unfinished sequences is at most one per class and task; it goes to an ever
smaller number of tasks in the same way, and the last one packs the remainder by best fit.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from staffscope.llm.byte_tokens import ByteEncoder, byte_encoder
from staffscope.llm.tokens import texts_of
from staffscope.sources.tables import materialize

#: Tasks whose unfinished sequences one task takes over in the next pass.
MERGED = 32
#: Share of a sequence that a class may leave empty before the piece is cut.
WASTE = 0.02
PLACED = "class int, sequence_id long, offset long"


def tail_pieces(length: int, capacity: int, waste: float = WASTE) -> list[tuple[int, int]]:
    """Cut a tail shorter than `capacity` into (piece length, class)."""
    pieces = []
    while length:
        k = capacity // length
        if capacity - k * length <= max(waste * capacity, k):
            return [*pieces, (length, k)]
        part = capacity // (k + 1)
        pieces.append((part, k + 1))
        length -= part
    return pieces


class Bins:
    """The open sequences of one task, one for each class."""

    def __init__(self, level: int):
        self.next_id = (level << 56) + (TaskContext.get().partitionId() << 32)
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def number(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def add(self, row: tuple, length: int, k: int) -> list[tuple]:
        """Put a piece in its class; return the rows of the sequence that it completes, with class, sequence and offset."""
        rows = self.open[k]
        rows.append((row, length))
        return self.close(self.open.pop(k), k) if len(rows) == k else []

    def close(self, rows: list[tuple], k: int) -> list[tuple]:
        number, at, out = self.number(), 0, []
        for row, length in rows:
            out.append((*row, k, number, at))
            at += length
        return out

    def unfinished(self) -> Iterator[tuple]:
        for k, rows in self.open.items():
            yield from ((*row, k, None, None) for row, _ in rows)

    def best_fit(self, capacity: int) -> Iterator[tuple]:
        """Pack what is left, the longest pieces first, each where it leaves the least room."""
        rows = sorted(((length, k, row) for k, found in self.open.items() for row, length in found), key=lambda x: -x[0])
        room: list[tuple[int, int]] = []
        for length, k, row in rows:
            at = bisect_left(room, (length, -1))
            free, number = room.pop(at) if at < len(room) else (capacity, self.number())
            yield (*row, k, number, capacity - free)
            if free > length:
                insort(room, (free - length, number))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)


def _cut(docs: DataFrame, encode: ByteEncoder, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    kind = docs.schema[key].dataType
    schema = pa.schema([("key", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("class", pa.int32()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, full, out, size = Bins(0), byte_encoder(encode), [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                ids = array("I", full.encode(value))
                ids.append(end_id)
                data, n, start = ids.tobytes(), len(ids), 0
                for length, k in [(capacity, 1)] * (n // capacity) + tail_pieces(n % capacity, capacity):
                    out += bins.add((name, start, length, n, data[4 * start : 4 * (start + length)]), length, k)
                    start += length
                size += n
                if size > 2_000_000:
                    yield _batch(out, schema)
                    out, size = [], 0
        yield _batch([*out, *bins.unfinished()], schema)

    columns = f"key {kind.simpleString()}, start long, length long, doc_tokens long, ids binary, {PLACED}"
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(cut, columns)


def pack_documents(docs: DataFrame, encode: ByteEncoder, capacity: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Return one row per piece: `key`, start, length, doc_tokens, sequence_id, offset and what `keep` makes of `ids`.

    Each document's tokens, followed by `end_id`, lie in its pieces exactly once, in order of `start`; the pieces of a
    sequence follow each other from offset 0 without gaps. `keep` maps result columns to expressions over `ids` (the
    piece's token ids as little-endian unsigned 32-bit numbers); the default keeps `ids` itself. A null text counts as
    empty and gives a piece with just `end_id`. Equal or null keys stay separate documents; other columns are not read.
    """
    kept = keep or {"ids": F.col("ids")}
    pieces = _cut(docs, encode, capacity, end_id, key, text)
    names = ["key", "start", "length", "doc_tokens", *kept]
    pieces = pieces.withColumns(kept).select(*names, "class", "sequence_id", "offset")
    level, tasks = 0, max(1, pieces.rdd.getNumPartitions())
    result = None
    while True:
        pieces = materialize(pieces, "packing")
        done = pieces.where("sequence_id is not null")
        result = done if result is None else result.unionByName(done)
        if level and tasks == 1:
            return result.select(F.col("key").alias(key), *names[1:], "sequence_id", "offset")
        level, tasks = level + 1, -(-tasks // MERGED)
        pieces = _refill(pieces.where("sequence_id is null"), level, tasks, capacity)


def _refill(pieces: DataFrame, level: int, tasks: int, capacity: int) -> DataFrame:
    """Fill sequences from the unfinished ones of `MERGED` tasks each; a single last task leaves nothing over."""
    schema, width = to_arrow_schema(pieces.schema), len(pieces.columns) - 3
    length, kind = pieces.columns.index("length"), width

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, out = Bins(level), []
        for batch in batches:
            for row in zip(*(x.to_pylist() for x in batch.columns)):
                out += bins.add(row[:width], row[length], row[kind])
        yield _batch([*out, *(bins.best_fit(capacity) if tasks == 1 else bins.unfinished())], schema)

    return pieces.coalesce(tasks).mapInArrow(fill, pieces.schema)
