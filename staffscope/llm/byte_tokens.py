"""Encode texts with a byte-level BPE vocabulary given as ranks, which is several times as fast as its JSON form."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder(NamedTuple):
    """What a worker needs to build the encoder: the rank file's content and the special tokens."""

    ranks: bytes
    special: tuple[tuple[str, int], ...]


def rank_file(name: str, special: dict[str, int], folder: str | None = None) -> ByteEncoder:
    """Read a rank file on the driver; executors get its content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return ByteEncoder(file.read(), tuple(special.items()))


class _Encode:
    def __init__(self, given: ByteEncoder):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, given.ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(given.special))

    def encode(self, text: str) -> list[int]:
        """Special tokens written in the text are recognised."""
        return self.encoding.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def byte_encoder(given: ByteEncoder) -> _Encode:
    """One encoder for each vocabulary and Python worker, kept between tasks."""
    return _Encode(given)
