"""Digests of joined texts that are too long to be one row."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(pieces: DataFrame, separator: str) -> DataFrame:
    """SHA-256 of each key's pieces joined by `separator`, in lower-case hex: the key column and `sha256`.

    `pieces` has a key and a text column. Rows with equal keys must follow one another in one partition, in order.
    """
    key = pieces.schema[0]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, kind = None, None, None
        for batch in batches:
            found, kind = [], batch.column(0).type
            for value, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if state is not None and value == now:
                    state.update(separator.encode())
                else:
                    found += [] if state is None else [(now, state.hexdigest())]
                    now, state = value, sha256()
                state.update(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], [key.name, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], [key.name, "sha256"])

    return pieces.mapInArrow(digests, f"`{key.name}` {key.dataType.simpleString()}, sha256 string")
