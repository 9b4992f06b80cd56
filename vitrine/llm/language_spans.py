"""Languages of mixed texts: word scores under character models, joined into spans by Viterbi.

Each language has a model of character trigrams within words (hashed to a
fixed number of buckets) and a list of the scripts it is written in. A word is
scored only under the languages of its script. Viterbi then labels the words of
a text so that the sum of their scores, less a penalty for every change of
language, is highest; runs of one label are the spans.

The text's language is the one whose spans hold most of its letters, and the
score is its share of the letters. A text without letters, or null, is ``und``
with score 0. Ties go to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import bounded_sample, text_parts

BUCKETS = 1 << 15
UNKNOWN = "und"

#: First code point of each run of letters of one script; the runs between known scripts count as "other".
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
           (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"), (0x0E00, "thai"), (0x0E80, "other"),
           (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"),
           (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
           (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
           (0xFB07, "other"), (0x20000, "han"), (0x323B0, "other")]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of all texts together: trigram bucket of each letter; per word its first letter, text, place, length, script.

    The first letter is a position among the letters, the place one among the code points of its text.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _is_letter()[points]
    simple = np.where((points >= 65) & (points <= 90) | (points >= 0xC0) & (points <= 0xDE), points + 32, points)
    within = np.where(letter, simple, 0)
    before, after = np.concatenate([[0], within[:-1]]), np.concatenate([within[1:], [0]])
    at = np.flatnonzero(letter)
    hashed = (before[at] * 0x9E3779B1 + within[at] * 0x85EBCA77 + after[at] * 0xC2B2AE3D) & 0xFFFFFFFF
    first = np.flatnonzero(before[at] == 0)
    text_ends = np.cumsum(sizes)
    owner = np.searchsorted(text_ends, at[first], side="right")
    script = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, points[at[first]], side="right") - 1]
    return ((hashed * 0x27D4EB2F & 0xFFFFFFFF) >> 17, first, owner, at[first] - (text_ends - sizes)[owner],
            np.diff(first, append=len(at)), script)


def best_path(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of many sequences side by side; ``starts`` are the first rows of the sequences in ``scores``."""
    sizes = np.diff(starts, append=len(scores))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # sequences longer than each step
    state = scores[starts].astype(np.float64)
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    last = np.zeros(len(starts), np.int64)
    for step, count in enumerate(running.tolist()):
        if step:
            last[count:before] = state[count:before].argmax(axis=1)
            state = state[:count]
            top = state.argmax(axis=1)
            switched = state[np.arange(count), top][:, None] - penalty
            stay = state >= switched
            rows = starts[:count] + step
            came_from[rows] = np.where(stay, own, top[:, None])
            state = np.where(stay, state, switched) + scores[rows]
        before = count
    last[:before] = state.argmax(axis=1)
    labels = np.zeros(len(scores), np.int64)
    for step in range(int(sizes[0]) - 1, -1, -1):
        rows = starts[:running[step]] + step
        labels[rows] = last[:len(rows)]
        last[:len(rows)] = came_from[rows, last[:len(rows)]]
    return labels


@dataclass(frozen=True)
class LanguageModel:
    """``chance``: log-probability of each trigram bucket per language; ``written``: language by script."""

    languages: list[str]
    chance: np.ndarray
    written: np.ndarray
    penalty: float

    @classmethod
    def train(cls, labelled: DataFrame, sample: int = 20_000, penalty: float = 12.0) -> LanguageModel:
        """Fit on about ``sample`` rows with ``text`` and non-null ``lang``; memory grows with the number of languages."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[str, list[np.ndarray]] = {}
            for batch in batches:
                for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    counts = seen.setdefault(lang, [np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)])
                    for part in text_parts(text):
                        buckets, _, _, _, sizes, script = _words([part])
                        counts[0] += np.bincount(buckets, minlength=BUCKETS)
                        counts[1] += np.bincount(script, sizes, len(SCRIPT_NAMES)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array([a.tobytes() for a, _ in seen.values()], pa.binary()),
                 pa.array([b.tobytes() for _, b in seen.values()], pa.binary())], names=["lang", "grams", "scripts"])

        rows = bounded_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), "doc_id", sample) \
            .select("text", "lang").mapInArrow(count, "lang string, grams binary, scripts binary").collect()
        languages = sorted({row.lang for row in rows})
        grams, scripts = np.zeros((len(languages), BUCKETS)), np.zeros((len(languages), len(SCRIPT_NAMES)))
        for row in rows:
            grams[languages.index(row.lang)] += np.frombuffer(row.grams, np.int64)
            scripts[languages.index(row.lang)] += np.frombuffer(row.scripts, np.int64)
        chance = np.log((grams + 0.1) / (grams.sum(axis=1, keepdims=True) + 0.1 * BUCKETS))
        # a script belongs to a language that has a hundredth of its letters in it
        return cls(languages, chance.T.astype(np.float32), scripts >= 0.01 * scripts.sum(axis=1, keepdims=True).clip(1),
                   penalty)

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        """Language, score and spans of each text; very long texts are labelled part by part."""
        share, found = np.zeros((len(texts), len(self.languages))), [[] for _ in texts]
        parts = ((text, start, part) for text, whole in enumerate(texts)
                 for start, part in zip(accumulate(map(len, text_parts(whole)), initial=0), text_parts(whole)))
        for group in _small_groups(parts):
            for (text, start, _), letters, spans in zip(group, *self._label_parts([part for *_, part in group])):
                share[text] += letters
                for span in spans:
                    span["start"], span["end"] = span["start"] + start, span["end"] + start
                if spans and start and found[text] and found[text][-1]["lang"] == spans[0]["lang"]:
                    found[text][-1]["end"] = spans.pop(0)["end"]
                found[text] += spans
        total = share.sum(axis=1)
        return [(self.languages[int(row.argmax())], float(row.max() / letters), spans) if letters else (UNKNOWN, 0.0, [])
                for row, letters, spans in zip(share, total.tolist(), found)]

    def _label_parts(self, texts: list[str]) -> tuple[np.ndarray, list[list[dict]]]:
        """Letters of each text by language, and its spans."""
        share, found = np.zeros((len(texts), len(self.languages))), [[] for _ in texts]
        buckets, first, owner, place, sizes, script = _words(texts)
        if not len(first) or not self.languages:
            return share, found
        scores = np.add.reduceat(self.chance[buckets], first, axis=0)
        allowed = self.written[:, script].T
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -1e6)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        labels = best_path(scores, starts, self.penalty)
        spans = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        letters = np.add.reduceat(sizes, spans)
        last = np.append(spans[1:], len(owner)) - 1
        np.add.at(share, (owner[spans], labels[spans]), letters)
        for text, start, end, label in zip(owner[spans].tolist(), place[spans].tolist(),
                                           (place[last] + sizes[last]).tolist(), labels[spans].tolist()):
            found[text].append({"start": start, "end": end, "lang": self.languages[label]})
        return share, found


def _small_groups(parts: Iterable[tuple], characters: int = 1 << 21) -> Iterator[list[tuple]]:
    group, size = [], 0
    for part in parts:
        if group and size + len(part[-1]) > characters:
            yield group
            group, size = [], 0
        group.append(part)
        size += len(part[-1])
    if group:
        yield group


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, lang_spans) of each whole text."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = model.label([text or "" for text in batch.column(1).to_pylist()])
            lang, score, spans = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(spans, span)], names=["doc_id", "lang_pred", "score", "lang_spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {key}, lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>")


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a row belongs to the fold kept for measuring, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold
