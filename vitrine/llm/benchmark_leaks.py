"""Benchmark items that documents contain, whole or lightly edited.

A document is searched with windows as long as each item. Windows and items
are compared by SimHash over five-word shingles: an index by fingerprint bytes
gives every item within ``RADIUS`` bits of a window, and those are verified by
the exact similarity of their shingles, weighted by how often each occurs
(sum of the smaller over sum of the larger counts), which must reach
``min_similarity``.

Only windows that hold enough shingles of the benchmark to reach that similarity
at all are fingerprinted; this loses nothing, as the bound is exact. At 0.8,
fingerprints of a window and its item differ in 10 of 64 bits on average; the
radius lies over four standard deviations beyond.

The benchmark goes to every task in parts of up to ``part_bytes`` of text, one
pass over the documents for each part, so its size is not limited. Words are
compared in lower case without ASCII punctuation; in scripts that are written
without spaces each character counts as a word. Items of fewer than five
words can't be told from chance and are not searched for, nor are null ones.
A null or empty document contains nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import slices

WORDS_EACH = 5
RADIUS = 22
BYTES = 8
SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))

#: Letters of scripts without spaces between words: Thai to Burmese, Khmer, Tai, Balinese, Javanese, kana and Han.
UNSPACED = ("\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u312f\u31f0-\u31ff"
            "\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
#: Their spaces and punctuation.
MARKS = "\u3000-\u3004\u3008-\u303f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
EITHER, LETTER, MARK = re.compile(f"[{UNSPACED}{MARKS}]"), re.compile(f"[{UNSPACED}]"), re.compile(f"[{MARKS}]")


def split_words(text: str) -> list[bytes]:
    if not text.isascii() and EITHER.search(text):
        text = LETTER.sub(r" \g<0> ", MARK.sub(" ", text))
    return text.lower().encode().translate(SPACES).split()


def shingle_codes(ids: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of five word numbers."""
    code = np.zeros(max(len(ids) - WORDS_EACH + 1, 0), np.uint64)
    for place in range(WORDS_EACH):
        code = (code ^ ids[place:len(code) + place]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(32))


def window_fingerprints(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start, one row of eight bytes each."""
    votes = np.zeros((len(codes) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(codes.view(np.uint8).reshape(-1, BYTES), axis=1), axis=0, out=votes[1:], dtype=np.int32)
    return np.packbits(2 * (votes[starts + size] - votes[starts]) > size, axis=1)


class ItemsOfOneSize:
    """Items with the same number of shingles, found by the bytes of their fingerprints."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size = size
        self.items = [(key, Counter(codes.tolist())) for key, codes in items]
        prints = np.concatenate([window_fingerprints(codes, np.zeros(1, int), size) for _, codes in items])
        self.prints = prints.view(np.uint64).ravel()
        # within RADIUS bits some byte differs in at most RADIUS // 8: mark the items near each value of each byte
        values = np.arange(256, dtype=np.uint8)
        self.near = [np.bitwise_count(values[:, None] ^ prints[:, place]) <= RADIUS // BYTES for place in range(BYTES)]

    def within_radius(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) within RADIUS bits."""
        marked = self.near[0][windows[:, 0]]
        for place in range(1, BYTES):
            marked |= self.near[place][windows[:, place]]
        window, item = np.nonzero(marked)
        close = np.bitwise_count(windows.view(np.uint64).ravel()[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]


    def near_windows(self, codes: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """(start, item) within RADIUS bits; a long text is gone through in stretches that keep the tables small."""
        stretch = max(1, min(1 << 16, (1 << 24) // len(self.items)))
        for part in np.split(starts, np.flatnonzero(np.diff(starts // stretch)) + 1):
            if len(part):
                windows = window_fingerprints(codes[part[0]:part[-1] + size], part - part[0], size)
                window, item = self.within_radius(windows)
                yield from zip(part[window].tolist(), item.tolist())


class BenchmarkPart:
    def __init__(self, items: list[tuple[int, str]], min_similarity: float):
        self.min_similarity = min_similarity
        self.numbers: dict[bytes, bytes] = {}  # little-endian, so that joined numbers are an array
        by_size: dict[int, list] = {}
        for key, text in items:
            words = split_words(text)
            if len(words) >= WORDS_EACH:
                for word in words:
                    self.numbers.setdefault(word, (len(self.numbers) + 1).to_bytes(4, "little"))
                codes = self._codes(words)
                by_size.setdefault(len(codes), []).append((key, codes))
        self.sizes = [ItemsOfOneSize(size, by_size[size]) for size in sorted(by_size)]
        self.shingles = np.unique(np.concatenate([codes for same in by_size.values() for _, codes in same]
                                                 or [np.zeros(0, np.uint64)]))

    def _codes(self, words: list[bytes]) -> np.ndarray:
        get, unknown = self.numbers.get, bytes(4)
        return shingle_codes(np.frombuffer(b"".join([get(word, unknown) for word in words]), "<u4").astype(np.uint64))

    def find(self, text: str) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item that the text contains."""
        codes = self._codes(split_words(text))
        if not len(codes) or not len(self.shingles):
            return []
        known = self.shingles[np.searchsorted(self.shingles, codes).clip(max=len(self.shingles) - 1)] == codes
        before = np.concatenate([[0], np.cumsum(known)])
        best: dict[int, tuple[int, int, float]] = {}
        for same in self.sizes:
            size = min(same.size, len(codes))
            needed = self.min_similarity / (1 + self.min_similarity) * (same.size + size) - 1e-9
            if before[-1] < needed:
                break  # larger items need more
            starts = np.flatnonzero(before[size:] - before[:-size] >= needed)
            for start, place in same.near_windows(codes, starts, size):
                key, wanted = same.items[place]
                held = Counter(codes[start:start + size].tolist())
                shared = sum(min(count, held[code]) for code, count in wanted.items())
                similarity = shared / (same.size + size - shared)
                if similarity >= self.min_similarity and similarity > best.get(key, (0, 0, 0.0))[2]:
                    best[key] = (key, start, similarity)
        return sorted(best.values())


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, part_bytes: int = 4 << 20
               ) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): each benchmark item that a document contains."""
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    key = docs.schema["doc_id"].dataType.simpleString()
    item_key = items.schema["item_id"].dataType.simpleString()

    def search(part) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = [(row, *leak) for row, text in enumerate(batch.column(1).to_pylist()) if text
                         for leak in part.value.find(text)]
                rows, item, first, similarity = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(first, pa.int64()), pa.array(similarity, pa.float64())],
                    names=["doc_id", "item_id", "first_word", "similarity"])

        return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {key}, item_id long, first_word long, "
                                                              "similarity double")

    found = []
    for number in range(parts):  # one part of bounded size at a time passes through the driver
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).collect()
        part = BenchmarkPart([(row.item_id, row.text) for row in rows], min_similarity)
        found.append(search(spark.sparkContext.broadcast(part)))
    return reduce(DataFrame.unionByName, found).withColumn("item_id", F.col("item_id").cast(item_key))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, min_similarity).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
