"""Secrets in text: known patterns, and random-looking strings that two Markov models tell from identifiers.

Known patterns are assignments to a password-like name, access key ids and long
hexadecimal runs. Secrets without such marks are found by their characters: one
order-1 Markov model is trained on random strings and one on ordinary
identifiers, and a long run of key characters is reported if the random model
explains it better by ``margin`` nats a character (the log-likelihood ratio).
Runs that overlap a known pattern are left to that pattern.

The labelled strings come from the corpus: what the known patterns matched
counts as random, other long runs as identifiers. A null or empty text has no
spans; if the corpus holds no known secret at all, no others are reported.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import in_sample, slices

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Every access key id and long hexadecimal run lies within such a run.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")

Span = tuple[int, int, int]  # start, place in KINDS, end

#: Character classes of the models: every key character has its own, all others share the last.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
CLASS = np.full(128, len(SYMBOLS), np.int64)
CLASS[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
SIDE = len(SYMBOLS) + 1
#: Share of each model (identifiers, random strings) that takes all characters as equally likely.
#: Known secrets are mostly hexadecimal; half of the random model stands for keys in other alphabets.
EVEN = np.array([0.02, 0.5])[:, None, None]
#: A random string of 16 characters hardly ever has fewer different ones; rulers and padding do.
DISTINCT = 8


def known_secrets(text: str, runs: list[re.Match]) -> list[Span]:
    """Spans of the known patterns, sorted; ``runs`` are the matches of RUN in the text."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    for run in runs:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text, run.start(), run.end())]
    return sorted(spans)


def other_runs(runs: list[re.Match], known: list[Span]) -> list[re.Match]:
    """The runs that no known secret overlaps."""
    return [run for run in runs if not any(start < run.end() and run.start() < end for start, _, end in known)] \
        if known else runs


def _steps(value: str) -> np.ndarray:
    """Each character with the one before it, as one number; the first follows the class of all others."""
    classes = CLASS[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]
    return np.concatenate([[SIDE - 1], classes[:-1]]) * SIDE + classes


@dataclass(frozen=True)
class RandomStrings:
    """Log-likelihood ratio of random string to identifier for each step from one character class to the next."""

    ratio: np.ndarray | None
    margin: float

    @classmethod
    def train(cls, docs: DataFrame, sample: int = 20_000, margin: float = 0.5) -> RandomStrings:
        """Fit the random model on all known secrets, the other on the identifiers of about ``sample`` documents."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, SIDE * SIDE), np.int64)
            for batch in slices(batches):
                for text, sampled in zip(*(column.to_pylist() for column in batch.columns)):
                    runs = list(RUN.finditer(text or ""))
                    known = known_secrets(text or "", runs)
                    for label, values in enumerate(([run.group() for run in other_runs(runs, known)] if sampled else [],
                                                    [text[start:end].split("=")[-1].strip(" \"'")
                                                     for start, _, end in known])):
                        for value in values:
                            counts[label] += np.bincount(_steps(value), minlength=SIDE * SIDE)
            steps = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(counts.ravel()[steps])], names=["step", "n"])

        rows = docs.select("text", in_sample(docs, "doc_id", sample).alias("sampled"))
        counts = np.zeros(2 * SIDE * SIDE)
        for row in rows.mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).collect():
            counts[row.step] = row.n
        counts = counts.reshape(2, SIDE, SIDE)
        if not counts[1].sum():
            return cls(None, margin)
        # What follows a character that the strings hardly contain is judged by how common it is in them at all;
        # else a few unnamed keys among the identifiers would teach that model what keys look like.
        total = counts.sum(axis=(1, 2), keepdims=True) + 1
        overall = (counts.sum(axis=1, keepdims=True) + 1 / SIDE) / total
        chance = (counts + total / SIDE * overall) / (counts.sum(axis=2, keepdims=True) + total / SIDE)
        chance = (1 - EVEN) * chance + EVEN / SIDE
        return cls(np.log(chance[1] / chance[0]).ravel(), margin)

    def score(self, value: str) -> float:
        """Nats a character in favour of a random string."""
        if self.ratio is None or len(set(value)) < DISTINCT:
            return float("-inf")
        return float(self.ratio[_steps(value)].mean())


def find_secrets(docs: DataFrame, model: RandomStrings) -> DataFrame:
    """(doc_id, spans): all spans of each whole text, by start and then kind."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch.column(1).to_pylist():
                runs = list(RUN.finditer(text or ""))
                known = known_secrets(text or "", runs)
                known += [(run.start(), 3, run.end()) for run in other_runs(runs, known)
                          if model.score(run.group()) > model.margin]
                found.append([{"start": start, "kind": KINDS[kind], "end": end} for start, kind, end in sorted(known)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS)], names=["doc_id", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, spans array<struct<start: int, kind: string, end: int>>")


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
