"""Byte-level BPE encoding and decoding with a rank file, in time linear in the text.

Tokens are put into an Aho-Corasick automaton, with bytes written as Latin-1
characters. A piece of text is covered left to right with the longest token at
each place. A token may follow another only if the two, joined and encoded
alone, give the same two tokens; a sequence whose neighbours all agree is the
one that merging by rank would give. Where nothing fits, the last token is
taken back and a shorter one is tried. No place is tried again after it has
failed, so the work stays linear.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the rank files' vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Ranks of a tiktoken file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def stay_apart(left: bytes, right: bytes, ranks: dict[bytes, int]) -> bool:
    """Whether merging the joined bytes of two tokens by rank never merges across their border."""
    parts = [bytes([b]) for b in left + right]
    border, never = len(left) - 1, len(ranks) + 1
    gaps = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
    while (lowest := min(gaps)) != never:
        at = gaps.index(lowest)
        if at == border:
            return False
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del gaps[at]
        border -= at < border
        if at:
            gaps[at - 1] = ranks.get(parts[at - 1] + parts[at], never)
        if at < len(gaps):
            gaps[at] = ranks.get(parts[at] + parts[at + 1], never)
    return True


class Pieces(dict):
    """Encoded pieces by text. Forgets everything when full, so memory stays bounded."""

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[piece] = ids = self.encode(piece.encode())
        return ids


class BytePairEncoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, kept_pieces: int = 400_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        self.single = {token[0]: (rank, 1) for token, rank in ranks.items() if len(token) == 1}
        for token, rank in ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.pieces = Pieces(self.encode_piece, kept_pieces)

    def _compatible(self, left: int, right: int) -> bool:
        if len(self.fits) >= 400_000:
            self.fits.clear()
        fits = self.fits[left << 32 | right] = stay_apart(self.tokens[left], self.tokens[right], self.ranks)
        return fits

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed token ids of one piece of the split."""
        if piece in self.ranks:
            return self.packed[self.ranks[piece]]
        options = [[self.single[byte]] for byte in piece]
        for last, match in self.automaton.iter(piece.decode("latin-1")):
            options[last - match[1] + 1].append(match)  # shorter tokens end, and so come, first
        options.append([(0, 0)])
        chosen: list[int] = []
        known, before, at, end = self.fits.get, -1, 0, len(piece)
        while at < end:
            here = options[at]
            while here:
                token, size = here[-1]
                if options[at + size]:  # a place without options left has failed before
                    fits = before < 0 or known(before << 32 | token)
                    if fits or fits is None and self._compatible(before, token):
                        chosen.append(token)
                        before = token
                        at += size
                        break
                here.pop()
            else:
                at -= len(self.tokens[chosen.pop()])
                options[at].pop()
                before = chosen[-1] if chosen else -1
        return b"".join([self.packed[token] for token in chosen])

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text or "")))


@lru_cache(maxsize=1)
def _encoder(path: str) -> BytePairEncoder:
    with open(path, "rb") as lines:
        return BytePairEncoder(read_ranks(lines.readlines()))


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, bytes]:
    with open(path, "rb") as lines:
        return {rank: token for token, rank in read_ranks(lines.readlines()).items()}


def encoded(text: Column, rank_file: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    ``rank_file`` must be readable by every executor. A null text is encoded
    like an empty one: no ids. Special tokens are ordinary text.
    """
    @F.pandas_udf("binary")
    def ids(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoder(rank_file).encode
        for texts in frames:
            for start in range(0, len(texts), 500):
                yield texts.iloc[start:start + 500].map(encode)
    return ids.asNondeterministic()(text)  # else the planner encodes again for every use of the result


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for."""
    @F.pandas_udf("binary")
    def back(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = _tokens(rank_file).__getitem__
        for packed in frames:
            for start in range(0, len(packed), 500):
                yield pd.Series([b"".join(map(token, np.frombuffer(p, "<u4").tolist()))
                                 for p in packed.iloc[start:start + 500]])
    return back(ids)
