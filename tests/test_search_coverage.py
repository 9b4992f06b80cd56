"""Catalogue coverage of searched phrases, against a phrase-by-product comparison in Python."""

from __future__ import annotations

import pytest

from vitrine.functions.text import normalise_terms
from vitrine.operators import text
from vitrine.operators.quality import click_event_dedupe
from vitrine.plans import jobs
from vitrine.sources.tables import read_sources


def _expected(searches, listings):
    """Rows from (session_id, search_keywords) and (id, name)."""
    phrases = {}
    for session, keywords in searches:
        phrase = tuple(sorted(set(normalise_terms(keywords) or []), key=str.encode))
        if phrase:
            phrases.setdefault(phrase, []).append(session)
    names = {(i, frozenset(normalise_terms(name) or [])) for i, name in listings}
    return sorted((" ".join(p), len(found), len(set(found) - {None}), len({i for i, name in names if set(p) <= name}))
                  for p, found in phrases.items())


def test_coverage_equals_comparing_all(spark, odd):
    events, products = read_sources(spark, odd, "shop_click_events", "shop_products")
    searches = click_event_dedupe(events).where("event_name = 'SEARCH'").select("session_id", "search_keywords").collect()
    want = _expected(searches, products.select("id", "productDisplayName").collect())
    assert want and sorted(map(tuple, jobs.search_catalog_coverage_job(spark, odd).collect())) == want


@pytest.mark.parametrize("names", [[(1, "Blue Shirt men"), (1, "red shirt"), (2, "SHIRT  blue"), (3, None), (3, " "), (2, "blue shirt")],
                                   []])
def test_order_case_and_repeats_do_not_matter(spark, names):
    texts = ["shirt BLUE", "blue  shirt blue", "red blue", "shirt", "hat", "hat shirt", " ", None]  # made-up searches
    events = spark.createDataFrame([(str(i), "SEARCH", t, None if i == 1 else "s", i) for i, t in enumerate(texts)],
                                   "event_id string, event_name string, search_keywords string, session_id string, n int")
    events = events.selectExpr("*", "timestamp_seconds(n) AS received_at")
    products = spark.createDataFrame(names, "id long, productDisplayName string")
    got = sorted(map(tuple, text.search_catalog_coverage(events, products).collect()))
    assert got == _expected([(None if i == 1 else "s", t) for i, t in enumerate(texts)], names)
