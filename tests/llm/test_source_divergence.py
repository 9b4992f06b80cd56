"""Distances of sources and their marked terms, against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from vitrine.llm.source_divergence import compare_sources, term_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def _plain(docs, min_docs, top):
    used, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        used[lang or "", source or ""].update(_terms(text))
        in_docs[lang or ""].update(set(_terms(text)))
    rows = []
    for lang, docs_with in in_docs.items():
        kept = [term for term, n in docs_with.items() if n >= min_docs]
        of_lang = {source: {t: counts[t] for t in kept} for (own, source), counts in used.items() if own == lang}
        whole = {t: sum(counts[t] for counts in of_lang.values()) for t in kept}

        def shares(counts, kept=kept):
            total = sum(counts.values())
            return {t: 1 + 10**9 * (n + 5) // (total + 5 * len(kept)) for t, n in counts.items()}

        p = {source: shares(counts) for source, counts in of_lang.items()}
        q = shares(whole)
        for source in p:
            pairs = [(-sum(abs(p[source][t] - p[item][t]) for t in kept), item.encode()) for item in p if item != source]
            terms = [(q[t] - p[source][t], t.encode()) for t in kept if of_lang[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(rows)


def test_equals_plain_counts(spark):
    random.seed(4)
    words = ["Ab", "ab", "été", "ÉTÉ", "x1y", "don't", "漢字", "\x7f", "z", "Zz", "q_r", " ", "𝔸", "ß", "mn"]
    docs = [(" ".join(random.choices(words, k=random.randint(0, 12))), random.choice(["en", "fr", None, ""]),
             random.choice(["a", "b", "é", "Z", None])) for _ in range(400)]
    docs += [(None, "en", "only null"), ("", "xx", "no terms"), (None, "xx", "nor here"), ("x" * 70, "en", "a")] + docs[:20]
    rows = spark.createDataFrame([(*doc, "x", 1) for doc in docs], "text string, lang string, source string, term string, n int")
    got = compare_sources(rows.repartition(4), min_docs=20, top=3, block_terms=3)
    assert sorted(map(tuple, got.collect())) == _plain(docs, 20, 3)


def test_long_texts_are_split_in_parts():
    text = "Some words, été again " * 50
    assert term_counts(text.encode(), part=7) == Counter(term.encode() for term in _terms(text))


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
