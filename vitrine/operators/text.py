"""Word counts and search-term analytics.

Token counting is a generator (``explode``) followed by a grouped count, so a
very common token is absorbed by partial aggregation. The heavy-hitter
report keeps a bounded Misra-Gries summary per partition instead of exact
counts, and merges the summaries with one small aggregation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import normalise_terms, search_terms, space_tokens
from vitrine.functions.times import parse_event_time
from vitrine.operators.quality import click_event_dedupe
from vitrine.operators.sequences import top_k_per_group
from vitrine.operators.skew import join_split
from vitrine.session import materialize


def word_count(df: DataFrame, column: str = "search_keywords") -> DataFrame:
    """Occurrences of each space-separated token of a text column, case-sensitive.

    Null values give no tokens; an empty value gives one empty token.
    """
    return (df.select(F.explode(space_tokens(column)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def _search_events(events: DataFrame) -> DataFrame:
    return (click_event_dedupe(events)
            .where((F.col("event_name") == "SEARCH") & F.col("search_keywords").isNotNull()))


def search_term_counts(events: DataFrame) -> DataFrame:
    """Normalised search terms: total occurrences and distinct search events containing each."""
    terms = _search_events(events).select("event_id", F.explode(search_terms("search_keywords")).alias("term"))
    return (terms.groupBy("term", "event_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("term").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("searches")))


def search_to_booking_terms(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Search terms that led to bookings: searched in a booking's session, at or before its time.

    Of all searches for a term in a session only the first matters, so a session
    is joined to its bookings with one row per term.
    """
    searched = (_search_events(events).where(F.col("session_id").isNotNull())
                .select("session_id", parse_event_time("event_time").alias("searched_at"),
                        F.explode(search_terms("search_keywords")).alias("term"))
                .groupBy("session_id", "term").agg(F.min("searched_at").alias("searched_at")))
    booked = transactions.groupBy("booking_id").agg(F.min("created_at").alias("booked_at"))
    booked = (transactions.where(F.col("session_id").isNotNull()).select("booking_id", "session_id").distinct()
              .join(booked, "booking_id"))
    return (searched.join(booked, "session_id").where(F.col("searched_at") <= F.col("booked_at"))
            .groupBy("term").agg(F.count_distinct("booking_id").alias("bookings"),
                                 F.count_distinct("session_id").alias("sessions")))


def search_catalog_coverage(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every searched phrase (set of distinct terms) with its searches, sessions and matching products.

    A product matches if one listing's name has all terms of the phrase. Phrases
    of one term are answered by the term's product count. Longer ones are looked
    up by their rarest term only, and those listings checked for the others, so
    a term that most names share brings no candidates unless all terms are as
    common; then its listings are dealt to several tasks.
    """
    def distinct_terms(column: str) -> Column:
        return F.array_sort(F.array_distinct(search_terms(column)))

    phrases = materialize(
        _search_events(events).select("session_id", distinct_terms("search_keywords").alias("terms"))
        .where(F.size("terms") > 0).groupBy("terms")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions"))
        .withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    named = materialize(
        products.where(F.col("productDisplayName").isNotNull())
        .select("id", distinct_terms("productDisplayName").alias("name_terms")).distinct()
        .withColumn("term", F.explode("name_terms")), "named-products")
    known = named.groupBy("term").agg(F.count_distinct("id").alias("known"))
    known_here = F.struct(F.coalesce("known", F.lit(0)).alias("known"), "term")
    rarest = materialize(
        phrases.select("phrase_id", F.explode("terms").alias("term")).join(known, "term", "left")
        .groupBy("phrase_id").agg(F.min(known_here).alias("least"), F.count(F.lit(1)).alias("size"))
        .select("phrase_id", "size", "least.*").where(F.col("known") > 0), "rarest-terms")
    several = rarest.where(F.col("size") > 1).join(phrases, "phrase_id").select("phrase_id", "term", "terms")
    matching = (join_split(named, several, "term").where(F.size(F.array_except("terms", "name_terms")) == 0)
                .groupBy("phrase_id").agg(F.count_distinct("id").alias("products")))
    single = rarest.where(F.col("size") == 1).select("phrase_id", F.col("known").alias("products"))
    return (phrases.join(matching.unionByName(single), "phrase_id", "left")
            .select(F.array_join("terms", " ").alias("phrase"), "searches", "sessions",
                    F.coalesce("products", F.lit(0)).alias("products")))


def top_search_terms_daily(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most searched terms per UTC day, by distinct search events, ties by term."""
    searches = (_search_events(events)
                .withColumn("day", F.to_date(parse_event_time("event_time")))
                .where(F.col("day").isNotNull())
                .select("day", "event_id", F.explode(search_terms("search_keywords")).alias("term"))
                .distinct()
                .groupBy("day", "term").agg(F.count(F.lit(1)).alias("searches")))
    ranked = top_k_per_group(searches, ["day"], [F.col("searches").desc(), F.col("term").asc()], k,
                             salt_of=F.xxhash64("term"))
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "term", "searches")


# --------------------------------------------------------------------------
# heavy hitters with bounded memory
# --------------------------------------------------------------------------

def _misra_gries(counts: dict, capacity: int) -> dict:
    """Shrink a counter to at most ``capacity`` entries by subtracting the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    cut = heapq.nlargest(capacity + 1, counts.values())[-1]
    return {t: c - cut for t, c in counts.items() if c > cut}


def _summarise(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        total = 0
        for batch in batches:
            terms = [t for text in batch["search_keywords"] for t in (normalise_terms(text) or [])]
            total += len(terms)
            for term, n in pd.Series(terms, dtype="object").value_counts().items():
                summary[term] = summary.get(term, 0) + int(n)
            summary = _misra_gries(summary, capacity)
        rows = [(t, c, False) for t, c in summary.items()] + [(None, total, True)]
        yield pd.DataFrame(rows, columns=["term", "count", "is_total"])
    return summarise


def approx_heavy_search_terms(events: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Search terms making up at least ``support`` of all term occurrences, in one pass, bounded memory.

    Each partition keeps a Misra-Gries summary of 1/epsilon counters
    (epsilon = error / 2), which undercounts any term by at most epsilon times
    that partition's occurrences. Summaries add up with the same guarantee
    over the whole input, so an estimate is within ``error`` / 2 of the truth,
    and reporting estimates >= (support - error / 2) * N returns every term at
    ``support`` and none below ``support - error``.
    """
    capacity = int(round(2 / error))
    summaries = (_search_events(events).select("search_keywords")
                 .mapInPandas(_summarise(capacity), "term string, count long, is_total boolean"))
    merged = materialize(summaries.groupBy("term", "is_total").agg(F.sum("count").alias("count")), "heavy-terms")
    total = merged.where("is_total").select(F.sum("count")).scalar()
    threshold = (F.lit(support) - F.lit(error / 2)) * total
    return (merged.where(~F.col("is_total"))
            .where(F.col("count") >= threshold)
            .select("term", F.col("count").alias("occurrences_estimate")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables).
# --------------------------------------------------------------------------

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(search_keywords, ' ')) AS word FROM shop_click_events
      WHERE search_keywords IS NOT NULL)
GROUP BY word
"""
