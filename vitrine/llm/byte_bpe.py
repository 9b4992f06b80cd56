"""Byte-level BPE without replaying merges: longest matches, checked pair by pair.

Merging a piece of text rank by rank takes time that grows faster than its
length. The same tokens can be found from left to right, because a sequence of
tokens is what the merges produce exactly if each two neighbours are what the
merges produce from their own bytes. So the longest token at each position is
taken first (an Aho-Corasick automaton finds them all in one pass over the
bytes, each byte standing as one Latin-1 character); if it doesn't fit its
left neighbour a shorter one is tried, and if none fits, the position is marked
as one that no encoding passes through and the neighbour is shortened. Every
position is left at most once, so the time is linear. Whether two tokens fit is
remembered.

A null text is an empty one. Any text round-trips exactly: decoding gives its
UTF-8 bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vitrine.llm.corpus import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBPE:
    """Encoder for one table of ranks (token bytes to id; lower ids merge first).

    ``remembered`` bounds the pieces of text, and the token pairs, that are kept.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 500_000):
        self.ranks = ranks
        # \s is the White_Space property here; Python's str also counts four control characters
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.fit: dict[tuple[bytes, bytes], bool] = {}
        self.cut: dict[bytes, bytes | None] = {}
        self.longest = ahocorasick.Automaton()
        for token in ranks:
            self.longest.add_word(token.decode("latin-1"), (len(token) - 1, token))
        self.longest.make_automaton()

    def _merged(self, piece: bytes) -> list[bytes]:
        """The tokens by plain merging; only ever used on two adjacent tokens."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        rank, none = self.ranks.get, len(self.ranks)
        joins = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (least := min(joins)) < none:
            at = joins.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(joins):
                joins[at] = rank(parts[at] + parts[at + 1], none)
        return parts

    def _fits(self, left: bytes, right: bytes) -> bool:
        known = self.fit.get((left, right))
        if known is None:
            if len(self.fit) >= self.remembered:
                self.fit.clear()
            known = self.fit[left, right] = self._merged(left + right) == [left, right]
        return known

    def _shorter(self, token: bytes) -> bytes | None:
        """The longest token that ``token`` begins with, other than itself."""
        if token not in self.cut:
            self.cut[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)
        return self.cut[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size = len(piece)
        best: list[bytes | None] = [None] * (size + 1)
        for end, (before, token) in self.longest.iter(piece.decode("latin-1")):
            best[end - before] = token  # longer tokens from the same start end later
        found: list[bytes] = []
        closed = bytearray(size + 1)
        at, token = 0, best[0]
        while at < size:
            if token is None:
                closed[at] = 1
                token = found.pop()
                at -= len(token)
                token = self._shorter(token)
            elif closed[end := at + len(token)] or found and not self._fits(found[-1], token):
                token = self._shorter(token)
            else:
                found.append(token)
                at, token = end, best[end]
        return [self.ranks[token] for token in found]

    def _encode_new(self, piece: str) -> bytes:
        data = b"".join([i.to_bytes(4, "little") for i in self.encode_piece(piece.encode())])
        if len(piece) <= 64:
            if len(self.known) >= self.remembered:  # forget what was met last, so that common pieces stay
                for last in list(islice(reversed(self.known), self.remembered // 2)):
                    del self.known[last]
            self.known[piece] = data
        return data

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        get, new = self.known.get, self._encode_new
        return b"".join([get(piece) or new(piece) for piece in self.pieces(text)])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token per line, its bytes in base64, a space, and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


@cache
def byte_bpe(path: str) -> ByteBPE:
    """One encoder per Python worker, with what it has met so far."""
    return ByteBPE(read_ranks(path))


@cache
def token_table(path: str) -> dict[int, bytes]:
    """The bytes of each id."""
    return {i: token for token, i in read_ranks(path).items()}


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(names: list[str], ranks_file: str, text: str, ids: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bpe = byte_bpe(ranks_file)
            encoded = pa.array([bpe.encode(x.as_py() or "") for x in batch.column(names.index(text))], pa.binary())
            yield pa.RecordBatch.from_arrays([encoded if name == text else column for name, column in
                                              zip(names, batch.columns)], names=[ids if name == text else name for name in names])

    return encode


def _decoder(names: list[str], ranks_file: str, ids: str, text: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = token_table(ranks_file)
            data = [decode_ids(x.as_py() or b"", tokens) for x in batch.column(names.index(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=[*names, text])

    return decode


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The rows with ``ids`` (binary, little-endian unsigned 32-bit) in place of ``text``."""
    return docs.mapInArrow(_encoder(docs.columns, ranks_file, text, ids), _schema(docs, {text: f"`{ids}` binary"}))


def decode_documents(encoded: DataFrame, ranks_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with the decoded bytes (binary) as ``text`` beside ``ids``."""
    return encoded.mapInArrow(_decoder(encoded.columns, ranks_file, ids, text), f"{_schema(encoded, {})}, `{text}` binary")


def encode_and_decode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Both in one pass, for checking: the rows with ``ids`` and the bytes (binary) decoded from them as ``text``."""
    encode = _encoder(docs.columns, ranks_file, text, ids)
    decode = _decoder([ids if name == text else name for name in docs.columns], ranks_file, ids, text)
    return docs.mapInArrow(lambda batches: decode(encode(batches)), f"{_schema(docs, {text: f'`{ids}` binary'})}, `{text}` binary")


def _schema(df: DataFrame, changed: dict[str, str]) -> str:
    return ", ".join(changed.get(name, f"`{name}` {kind}") for name, kind in df.dtypes)
