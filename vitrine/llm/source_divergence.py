"""How differently the sources of a language use its words, for auditing what a corpus is made of.

Tasks split whole texts with one translation table, which lowers A-Z and blanks
everything else in ASCII, and count each document's terms. A language keeps the
terms that enough of its documents use. For each source, and for the language as
a whole, a term's share is estimated in billionths, smoothed so that unseen terms
have one too. Two sources lie as far apart as their shares do, added up over all
kept terms; a source is characterised by the terms it uses more than its language.

Counts stay sparse: there is a row for each term that a source uses. Distances
are added up over blocks of terms, each a table of sources by terms in one task,
so neither pairs of sources nor sources themselves are ever listed per term.

All arithmetic is in whole numbers. Null texts, languages and sources count as
empty ones, repeated documents each by themselves. A source without any term is
still compared with the others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

#: Bytes as they stand in a term, or as a blank: letters in lower case and everything beyond ASCII.
LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
#: Shares are estimated in billionths, worked out in two steps, as if each kept term had occurred ``SEEN`` times more.
STEPS, SEEN = (100_000, 10_000), 5


def term_counts(text: bytes, part: int = 1 << 22) -> Counter:
    """Occurrences of each term in one text; long texts are split a part at a time."""
    clean, counts, start = text.translate(LETTERS), Counter(), 0
    while start < len(clean):
        end = clean.find(b" ", start + part)
        end = len(clean) if end < 0 else end
        counts.update(clean[start:end].split())
        start = end
    return counts


def terms_by_source(docs: DataFrame, held: int = 600_000) -> DataFrame:
    """(lang, source, term, n, docs): how often each source uses a term, and in how many documents.

    Tasks add up documents before the shuffle and hand on what they have after every ``held`` terms.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, dict] = defaultdict(dict)
        size = 0

        def rows() -> pa.RecordBatch:
            n, in_docs = zip(*[x for terms in groups.values() for x in terms.values()])
            lang, source = (pa.array([key[i] for key, terms in groups.items() for _ in terms], pa.string()) for i in (0, 1))
            term = pa.array([term for terms in groups.values() for term in terms], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([lang, source, term, pa.array(n), pa.array(in_docs)],
                                              names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            lang, source = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for key, text in zip(zip(lang, source), batch.column(0)):
                seen = groups[key]
                size -= len(seen)
                for term, n in term_counts(text.as_py()).items():
                    if term in seen:
                        entry = seen[term]
                        entry[0] += n
                        entry[1] += 1
                    else:
                        seen[term] = [n, 1]
                size += len(seen)
                if size >= held:
                    yield rows()
                    groups.clear()
                    size = 0
        if size:
            yield rows()

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), *_group(docs))
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "source", "term")  # else the sums of each task would be looked through once more before
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _group(docs: DataFrame) -> list[Column]:
    return [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (n + SEEN) / (total + SEEN * terms)), which fits 64 bits up to 9e13 occurrences."""
    part, of = (n + SEEN) * STEPS[0], total + terms * SEEN
    return _div(part, of) * STEPS[1] + _div(part % of * STEPS[1], of) + 1


def _distances(shares: DataFrame, sources: DataFrame, block_terms: int) -> DataFrame:
    """(lang, source, item, value): the distance of each two sources of a language, both ways round."""
    last_block = _div(F.col("terms"), F.lit(block_terms)).cast("int")

    def add_up(key: tuple, sources: pa.Table, shares: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        terms = shares["term"].combine_chunks().dictionary_encode()
        table = np.repeat(sources["unseen"].to_numpy()[:, None], len(terms.dictionary), axis=1)
        table[[place[name] for name in shares["source"].to_pylist()], terms.indices.to_numpy()] = shares["p"].to_numpy()
        apart = np.stack([np.abs(table - row).sum(axis=1) for row in table])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()),
                         "source": sources["source"].take(pa.array(one)), "item": sources["source"].take(pa.array(other)),
                         "value": pa.array(apart[one, other])})

    listed = sources.select("lang", F.explode(F.sequence(F.lit(0), last_block)).alias("block"), "source", "unseen")
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), last_block + 1).cast("int").alias("block"), "source", "term", "p")
    sums = (listed.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
            .applyInArrow(add_up, "lang string, source string, item string, value long"))
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, block_terms: int = 2000) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` ranks all other sources by their distance; part ``term`` the
    up to ``top`` terms that the source uses most beyond its language. Equal
    values are ranked by item.
    """
    counted = materialize(terms_by_source(docs), "terms")
    whole = (counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    kept = materialize(counted.drop("docs").join(whole, ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (docs.select(*_group(docs)).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .fillna(0, ["total", "terms", "lang_total"]))
    unseen = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    sources = materialize(sources.withColumn("unseen", unseen), "sources")
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "terms", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    pairs = ranked(_distances(shares, sources, block_terms), "pair")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return pairs.unionByName(ranked(terms, "term").where(F.col("rank") <= top))
