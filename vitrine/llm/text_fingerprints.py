"""Weighted SimHash fingerprints of whole texts, and a search for all within a Hamming radius.

Each distinct word votes on 64 signed bits with the bits of its hash. Its vote
weighs more the longer the word and the more often it occurs, but less than in
proportion, so that function words don't decide. The likeness of two
fingerprints is the share of bits they have in common.

The search cuts fingerprints into blocks and keeps one table for each choice of
blocks, keyed by the chosen blocks: with ``radius`` blocks left out of every
key, two fingerprints that differ in at most ``radius`` bits agree on the key
of at least one table. Candidates are then compared bit by bit.

A null or empty text has fingerprint 0. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import slices
from vitrine.session import materialize

BITS = 64


def fingerprint(text: str | None) -> int:
    """Signed 64-bit fingerprint of one text."""
    terms = Counter((text or "").lower().split())
    if not terms:
        return 0
    digest = xxhash.xxh3_64_digest
    hashes = np.frombuffer(b"".join([digest(term) for term in terms]), np.uint8).reshape(-1, BITS // 8)
    counts = np.fromiter(terms.values(), np.float64, len(terms))
    lengths = np.fromiter(map(len, terms), np.float64, len(terms))
    weights = np.rint(16 * (1 + np.log(counts)) * np.minimum(lengths, 12) ** 2)  # whole numbers add up exactly
    votes = 2 * (weights @ np.unpackbits(hashes, axis=1)) - weights.sum()
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_tables(prints: DataFrame, radius: int, keyed_blocks: int = 2) -> DataFrame:
    """One row per table of each fingerprint in ``bits``: ``entry`` is the table with the key in it."""
    cuts = np.linspace(0, BITS, radius + keyed_blocks + 1).round().astype(int).tolist()
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, keyed_blocks)]
    signed = [mask - (mask >> 63 << 64) for mask in masks]
    entries = [F.xxhash64(F.lit(table), F.col("bits").bitwiseAND(F.lit(mask))) for table, mask in enumerate(signed)]
    return prints.withColumn("entry", F.explode(F.array(*entries)))


def within_radius(wanted: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """(bits, near): for each distinct fingerprint in ``wanted`` all distinct ones in ``prints`` within ``radius``."""
    queries = block_tables(wanted.select("bits").distinct(), radius).withColumnRenamed("bits", "query")
    tables = block_tables(prints.select("bits").distinct(), radius)
    pair = (queries.join(tables, "entry")
            .where(F.bit_count(F.col("query").bitwiseXOR(F.col("bits"))) <= radius))
    return pair.select(F.col("query").alias("bits"), F.col("bits").alias("near")).distinct()


def with_next(docs: DataFrame, use, schema: str, error: float = 0.0005) -> DataFrame:
    """Apply ``use`` to each document and the one after it by doc_id; the last one's is the first.

    ``use(ids, texts, next_texts)`` gets three lists and returns a record batch of ``schema``. Documents are dealt
    into ranges of doc_id, and the first of each range also goes to the end of
    the range before it, so each range is a separate stream and the texts are
    shuffled once. Rows with equal ids follow each other in the order of their
    texts' hashes; a null id counts as the smallest.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * parts  # several to a partition, so that partitions come out even
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], error)
    cuts = np.unique(np.array(cuts, np.float64).astype(np.int64))

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), side="right"))

    firsts = sorted((row.part, row.first) for row in docs.select("doc_id", range_of("doc_id").alias("part"))
                    .groupBy("part").agg(F.min("doc_id").alias("first")).collect())  # one row per range
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    first_ids = np.array(sorted(before), np.int64)
    lent_to = np.array([before[i] for i in first_ids.tolist()], np.int64)

    @F.pandas_udf("array<long>")
    def places(ids: pd.Series) -> pd.Series:
        """Twice the range, and for a range's first document also once more than twice the range before."""
        values = ids.to_numpy(np.int64)
        own = 2 * np.searchsorted(cuts, values, side="right")
        at = np.searchsorted(first_ids, values).clip(max=len(first_ids) - 1)
        lent = 2 * lent_to[at] + 1
        return pd.Series([[a, b] if first else [a] for a, b, first in
                          zip(own.tolist(), lent.tolist(), (first_ids[at] == values).tolist())])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document whose next one has not come yet
        for batch in slices(batches):
            done = []
            for place, key, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held is not None:
                    done.append((*held, text or ""))
                held = (key, text or "") if place % 2 == 0 else None
            if done:
                yield use(*map(list, zip(*done)))

    placed = docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text")
    return (placed.repartition(parts, F.shiftright("place", 1))
            .sortWithinPartitions("place", "doc_id", F.xxhash64("text"))
            .mapInArrow(stream, schema))


def compare_with_edits(docs: DataFrame, radius: int = 3, every: int = 100) -> DataFrame:
    """Fingerprint each document, the next one, and an edited text: its last quarter replaced by the next one's start.

    ``near_edited`` and ``near_next`` are the likeness of its fingerprint to the
    other two. For ids divisible by ``every``, ``n_within`` is the number of
    other documents within ``radius`` bits; it is null for the rest.
    """
    def digest(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
        edited = [text[:len(text) - len(text) // 4] + after[:len(text) // 4] for text, after in zip(texts, following)]
        prints = [fingerprint(text) for text in texts]
        after = [*prints[1:], fingerprint(following[-1])]
        after = [known if next_text == text else fingerprint(next_text)
                 for known, next_text, text in zip(after, following, [*texts[1:], following[-1]])]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
             pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]), pa.array(prints, pa.int64()),
             pa.array(map(fingerprint, edited), pa.int64()), pa.array(after, pa.int64())],
            names=["doc_id", "n_chars", "edited_sha256", "bits", "edited_bits", "next_bits"])

    prints = materialize(with_next(docs, digest, "doc_id long, n_chars long, edited_sha256 string, bits long, "
                                                 "edited_bits long, next_bits long"), "text-fingerprints")
    asked = prints.where(F.col("doc_id") % every == 0)
    copies = prints.groupBy("bits").agg(F.count(F.lit(1)).alias("copies"))
    near = (within_radius(asked, prints, radius).join(copies.withColumnRenamed("bits", "near"), "near")
            .groupBy("bits").agg((F.sum("copies") - 1).alias("_within")))
    return prints.join(near, "bits", "left").select(
        "doc_id", "n_chars", "edited_sha256", hex_digits("bits").alias("fingerprint"),
        hex_digits("edited_bits").alias("edited_fingerprint"),
        likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
        likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("_within")).alias("n_within"))


def hex_digits(bits: str) -> Column:
    """A 64-bit integer as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")
