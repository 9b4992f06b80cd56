"""Text quality learned without labels: overlapping heuristics, weighed by how accurate they prove to be.

Each heuristic votes that a text is well formed, is not, or abstains.
Expectation-maximisation over the votes of all documents estimates how often
each heuristic gives each vote on good texts and on several kinds of bad ones,
and from that how likely a text with given votes is good. Votes are first counted by pattern, of
which there are at most 3 to the power of the number of heuristics, so the
estimate covers the whole corpus however large it is.

These likelihoods then label a bounded sample, on which a linear scorer is
trained. It sees the text itself (hashed triples of character classes and how
words repeat), so it also judges texts on which the heuristics abstain.

Short texts give little to judge by: the shorter, the closer the score is to
that of an average text. Empty and null texts have no votes and get exactly
that score. An empty corpus gives a scorer that keeps everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import bounded_sample, slices, text_parts

GOOD, BAD, ABSTAIN = 0, 1, 2

#: Character classes: letters, capitals, digits, white space, and each ASCII mark by itself.
CLASSES = np.zeros(256, np.int64)
CLASSES[65:91] = 1
CLASSES[48:58] = 2
CLASSES[[9, 10, 11, 12, 13, 32]] = 3
MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
CLASSES[MARKS] = np.arange(4, 4 + len(MARKS))
SENTENCE_MARKS = CLASSES[[ord(c) for c in ".,;:'\"()-?"]]
BUCKETS = 1024
#: Shorter texts say less about themselves: their features count in proportion to their length.
ENOUGH_WORDS = 20

#: Measure, then the values up to which it speaks for a good text and from which for a bad one.
HEURISTICS = {
    "odd_marks": (0.01, 0.03),  # marks that sentences don't use, of all characters
    "capitals": (0.10, 0.30),  # capitals among letters
    "doubled_words": (0.02, 0.10),  # words equal to the one before
    "sameness": (-1.1, -0.6),  # different words for the text's length, negative: more is better
    "long_words": (7.0, 9.0),  # mean characters between spaces
    "unbroken": (0.93, 0.97),  # words without a sentence mark after them
    "lone_marks": (0.05, 0.20),  # marks between spaces, of all words
}


def describe(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The measures of HEURISTICS and the scorer's features of a text."""
    counts, found, different = np.zeros(4 + len(MARKS), np.int64), np.zeros(BUCKETS, np.int64), set()
    n_words = lone = repeated = closed = 0
    for part in text_parts(text):  # counts of a long text are added up, which misses only what spans two parts
        data = CLASSES[np.frombuffer(part.encode(), np.uint8)]
        words = part.lower().split()
        counts += np.bincount(data, minlength=len(counts))
        space = data == 3
        lone += np.count_nonzero((data[1:-1] > 3) & space[:-2] & space[2:])
        closed += np.isin(data[:-1][space[1:]], SENTENCE_MARKS).sum()
        n_words += len(words)
        repeated += sum(map(eq, words, words[1:]))
        different.update(words)
        triples = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D & 0xFFFFFFFF) >> 22
        found += np.bincount(triples, minlength=BUCKETS)
    n, size, letters = max(n_words, 1), counts.sum(), max(counts[0] + counts[1], 1)
    doubled = repeated / n
    variety = len(different) / n ** 0.8 if n_words else 1.0  # word lists grow more slowly than texts
    measures = np.array([(counts[4:].sum() - counts[SENTENCE_MARKS].sum()) / max(size, 1), counts[1] / letters,
                         doubled, -variety, (size - counts[3]) / n, 1 - closed / n, lone / n])
    features = np.zeros(BUCKETS + 3, np.float32)
    features[:BUCKETS] = np.sqrt(found / max(found.sum(), 1))
    features[BUCKETS:] = doubled, min(variety, 2.0), 1.0
    return measures, features * min(1.0, n_words / ENOUGH_WORDS)


def votes(measures: np.ndarray) -> np.ndarray:
    good, bad = np.array(list(HEURISTICS.values())).T
    return np.where(measures <= good, GOOD, np.where(measures >= bad, BAD, ABSTAIN))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, trust: float = 0.2) -> np.ndarray:
    """Probability of a bad text for each row of votes, by expectation-maximisation.

    Besides good texts there is one kind of bad text for each heuristic, so a
    flaw that only one of them sees still counts against a text. What is
    believed beforehand - good texts are seldom condemned, and a kind is mostly
    condemned by its own heuristic - weighs as much as ``trust`` of all texts.
    """
    number = patterns.shape[1]
    kinds = np.eye(3)[patterns]  # pattern, heuristic, vote
    believed = np.tile([0.6, 0.2, 0.2], (number + 1, number, 1))
    believed[0] = [0.9, 0.01, 0.09]
    believed[np.arange(1, number + 1), np.arange(number)] = [0.02, 0.95, 0.03]
    rates, share = believed, np.array([0.8] + [0.2 / number] * number)
    bad = np.zeros(len(patterns))
    for _ in range(rounds):
        likely = np.log(share)[:, None] + np.einsum("phv,khv->kp", kinds, np.log(rates))
        belongs = np.exp(likely - likely.max(axis=0))
        belongs /= belongs.sum(axis=0)
        weights = belongs * counts
        share = (weights.sum(axis=1) + 1) / (counts.sum() + number + 1)
        rates = np.einsum("kp,phv->khv", weights, kinds) + trust * counts.sum() * believed
        rates /= rates.sum(axis=2, keepdims=True)
        before, bad = bad, 1 - belongs[0]
        if np.abs(bad - before).max() < 1e-9:
            break
    return bad


def fit_linear(features: np.ndarray, bad: np.ndarray, average: float, steps: int = 1000, decay: float = 1e-5) -> np.ndarray:
    """Logistic weights for soft labels, by gradient descent with momentum."""
    weights, speed, bad = np.zeros(features.shape[1], np.float32), 0.0, bad.astype(np.float32)
    rate = 4 / max(float((features ** 2).sum(axis=1).mean()), 1e-6)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(features @ weights) - np.float32(average))) - bad
        speed = 0.9 * speed - rate * 0.5 * (features.T @ error / len(bad) + decay * weights)
        weights = (weights + speed).astype(np.float32)
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    average: float = 0.0  # log-odds of a bad text in the corpus

    @classmethod
    def train(cls, docs: DataFrame, sample: int = 10_000) -> QualityModel:
        """Estimate the heuristics on all documents and fit the scorer on about ``sample`` of them."""
        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(3 ** len(HEURISTICS), np.int64)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    if text:
                        seen[votes(describe(text)[0]) @ PLACES] += 1
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["pattern", "n"])

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                described = [describe(text) for text in batch.column(0).to_pylist() if text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(votes(measures) @ PLACES) for measures, _ in described], pa.int64()),
                     pa.array([features.tobytes() for _, features in described], pa.binary())],
                    names=["pattern", "features"])

        texts = docs.select("text")
        rows = texts.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
        if not rows:
            return cls(np.zeros(BUCKETS + 3, np.float32))  # log-odds 0: kept at the default threshold
        patterns = np.array([row.pattern for row in rows])
        bad = estimate_accuracies(patterns[:, None] // PLACES % 3, np.array([row.n for row in rows], float))
        likely = dict(zip(patterns.tolist(), bad.tolist()))
        chosen = bounded_sample(docs, "doc_id", sample).select("text") \
            .mapInArrow(collect, "pattern long, features binary").collect()
        if not chosen:
            return cls(np.zeros(BUCKETS + 3, np.float32))
        labels = np.array([likely[row.pattern] for row in chosen])
        average = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        features = np.stack([np.frombuffer(row.features, np.float32) for row in chosen])
        return cls(fit_linear(features, labels, average), average)

    def score(self, text: str) -> float:
        """Probability that a text is well formed."""
        return float(1 / (1 + np.exp(self.average + describe(text)[1] @ self.weights)))


PLACES = 3 ** np.arange(len(HEURISTICS))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """All columns of the documents, with ``quality`` (0 to 1) and ``keep``, whether it reaches the threshold.

    Columns that had these names before are replaced.
    """
    docs = docs.drop("quality", "keep")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = _scores(model, batch.column(names.index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(scores >= threshold)],
                                             names=[*names, "quality", "keep"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{fields}, quality double, keep boolean")


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality reaches the threshold, unchanged."""
    text_at = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_scores(model, batch.column(text_at)) >= threshold))

    return docs.mapInArrow(good, docs.schema)


def _scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    return np.array([model.score(text or "") for text in texts.to_pylist()])
