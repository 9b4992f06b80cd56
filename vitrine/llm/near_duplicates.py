"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

A fingerprint holds 64 bits: bit i is 1 if it is set in over half of the
hashes of the document's word shingles. Documents are linked if their
fingerprints differ in at most ``max_bits`` bits, and groups are the connected
components of these links.

Every differing bit spoils at most one byte, so linked fingerprints agree in at
least 8 - max_bits bytes at the same positions. The index therefore lists each
distinct fingerprint under its bytes, several positions to an entry: pairs
that meet in an entry have their shared bytes counted, those with too few are
dropped, and the rest are verified bit by bit. Two fingerprints that share at
least 4 of 8 positions share 3 of any 7, so entries of three positions out of
the first seven miss no link at four bits.

Equal fingerprints enter the index once, so copies cost nothing. Within an
entry only enough links to keep its groups connected are passed on, never all
pairs. Entries with more than ``block`` fingerprints are split: each pair of
blocks becomes a task of its own, so no task holds more than two blocks.

A null or empty text has fingerprint zero and is linked like any other. Rows
may repeat; a repeated id counts as copies of itself. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.graph import star_components
from vitrine.session import materialize

BYTES = 8
SEED = 42
#: Which of the eight bits are set in each byte value.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def shingle_hashes(text: str, words_each: int) -> np.ndarray:
    """XXH64 of each shingle of ``words_each`` words, A-Z in lower case, as rows of 8 bytes, highest first."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros((0, BYTES), np.uint8)
    joined, width = b" ".join(words), min(words_each, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[width - 1:] - 1).tolist())]
    return np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, BYTES)


def simhash(text: str | None, words_each: int) -> int:
    """The fingerprint as a signed 64-bit integer."""
    hashes = shingle_hashes(text or "", words_each)
    votes = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ BITS for i in range(BYTES)])
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_each: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of each document's whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(text.as_py(), words_each) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                             "bits long")


def _join_within(entries: np.ndarray, bits: np.ndarray, max_bits: int, pairs_at_once: int = 1 << 21) -> np.ndarray:
    """For rows sorted by entry: the first row of each row's group of linked rows within its entry."""
    group = np.arange(len(bits))
    alive, distance, waiting, held = np.arange(len(bits)), 0, [], 0

    def merge() -> None:
        a, b = (np.concatenate(x) for x in zip(*waiting))
        while len(a):
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            np.minimum.at(group, high, low)
            while (up := group[group]).tobytes() != group.tobytes():
                group[:] = up
        waiting.clear()

    while len(alive):  # compare each row with the one `distance` places on, while that is in the same entry
        distance += 1
        alive = alive[alive + distance < len(bits)]
        alive = alive[entries[alive] == entries[alive + distance]]
        unlike = bits[alive] ^ bits[alive + distance]
        shared = (unlike.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        enough = np.flatnonzero(shared >= BYTES - max_bits)
        linked = alive[enough[np.bitwise_count(unlike[enough].view(np.uint64)) <= max_bits]]
        linked = linked[group[linked] != group[linked + distance]]
        if len(linked):
            waiting.append((linked, linked + distance))
            held += len(linked)
        if held > pairs_at_once:
            merge()
            held = 0
    if waiting:
        merge()
    return group


def _link_entries(index: DataFrame, max_bits: int, block: int | None) -> DataFrame:
    """Links within entries (part is null); rows of entries over ``block`` come back with their block as part."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        large, passed = None, 0  # an entry that is being passed on, and how many of its rows have been

        def out(entry, a, b, part):
            parts = pa.nulls(len(a), pa.int64()) if part is None else pa.array(part)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (entry, a, b)] + [parts],
                                              names=["entry", "a", "b", "part"])

        def ready(entry, bits, node):
            if len(entry):
                first = _join_within(entry, bits, max_bits)
                linked = np.flatnonzero(first != np.arange(len(first)))
                if len(linked):
                    yield out(entry[linked], node[linked], node[first[linked]], None)

        for batch in batches:
            kept = [np.concatenate([x, batch.column(i).to_numpy(zero_copy_only=False)]) for i, x in enumerate(kept)]
            if not len(kept[0]):
                continue
            if large is not None or block is not None:
                starts = np.flatnonzero(np.diff(kept[0], prepend=~kept[0][0]))
                sizes = np.diff(starts, append=len(kept[0]))
                over = (sizes > block) | (kept[0][starts] == large if large is not None else False)
                if over.any():
                    rows = np.repeat(over, sizes)
                    place = np.arange(len(rows)) - np.repeat(starts, sizes)
                    if kept[0][0] == large:
                        place[:sizes[0]] += passed
                    yield out(*(x[rows] for x in kept), place[rows] // block)
                    if over[-1]:
                        passed = int(place[-1]) + 1
                        large = int(kept[0][-1])
                    kept = [x[~rows] for x in kept]
                    if not len(kept[0]):
                        continue
            last = int(np.searchsorted(kept[0], kept[0][-1]))  # the last entry may go on in the next batch
            yield from ready(*(x[:last] for x in kept))
            kept = [x[last:] for x in kept]
        yield from ready(*kept)

    return (index.repartition("entry").sortWithinPartitions("entry")
            .mapInArrow(link, "entry long, a long, b long, part long"))


def byte_index(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(entry, bits, node): each fingerprint under every choice of byte positions that a link must share one of."""
    shared = BYTES - max_bits
    positions = min(shared, 3)  # linked pairs share so many of the first 8 - shared + positions bytes
    choices = combinations(range(BYTES - shared + positions), positions)
    masks = [int.from_bytes(bytes(0xFF * (i in chosen) for i in range(BYTES)), "little", signed=True)
             for chosen in choices]
    entries = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    return distinct.select(F.explode(F.array(*entries)).alias("entry"), "bits", "node")


def fingerprint_links(distinct: DataFrame, max_bits: int, block: int = 4096) -> DataFrame:
    """(a, b): links between nodes of distinct fingerprints that connect every pair within ``max_bits``."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("bytes at equal positions are only guaranteed for up to 7 differing bits")
    found = materialize(_link_entries(byte_index(distinct, max_bits), max_bits, block), "fingerprint-links")
    links, large = found.where("part IS NULL").select("a", "b"), found.where("part IS NOT NULL")
    if large.isEmpty():
        return links
    blocks = large.groupBy("entry").agg(F.max("part").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    paired = (large.join(blocks, "entry").select("entry", "a", "b", "part", other)
              .select(F.xxhash64("entry", F.least("part", "other"), F.greatest("part", "other")).alias("entry"), "a", "b"))
    return links.unionByName(_link_entries(paired, max_bits, None).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, bits, component_id): each document with the smallest doc_id of its group."""
    prints = materialize(fingerprints(docs, words_each), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    components = star_components(fingerprint_links(distinct, max_bits), "a", "b")
    named = (distinct.join(components, "node", "left")
             .select("bits", F.coalesce("label", "node").alias("component_id")))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without those that have a near-duplicate of a smaller doc_id in their group.

    A row that the table repeats stays once. Rows with a null doc_id all stay, as
    they can't be told apart.
    """
    dropped = near_duplicate_groups(docs, words_each, max_bits).where("doc_id <> component_id").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates()
    return once.unionByName(again).select(*docs.columns)
