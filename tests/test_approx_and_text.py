"""Queries checked against brute-force Python or exact counts: search terms, profiles, sketches."""

from __future__ import annotations

import unicodedata
from collections import Counter


from tests.compare import duck
from vitrine.functions.text import normalise_terms
from vitrine.operators import text
from vitrine.plans import jobs


def _first_deliveries(folder):
    return duck(folder).execute("""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
                       FROM shop_click_events) WHERE rn = 1""").df()


def _exact_terms(folder):
    ev = _first_deliveries(folder)
    ev = ev[(ev.event_name == "SEARCH") & ev.search_keywords.notna()]
    occ, searches = Counter(), Counter()
    for event_id, kw in zip(ev.event_id, ev.search_keywords):
        terms = unicodedata.normalize("NFKC", kw).lower().split()
        occ.update(terms)
        searches.update(set(terms))
    return occ, searches


def test_normalise_terms_folds_case_width_and_spacing():
    # made-up search text for the test: full-width letters, tabs and mixed scripts
    assert normalise_terms("  Ｓｅｐａｔｕ\tMERAH  日本 ") == ["sepatu", "merah", "日本"]
    assert normalise_terms("") == []
    assert normalise_terms(None) is None


def test_search_term_counts_match_brute_force(spark, odd):
    occ, searches = _exact_terms(odd)
    got = {r.term: (r.occurrences, r.searches) for r in jobs.search_term_counts_job(spark, odd).collect()}
    assert got == {t: (occ[t], searches[t]) for t in occ}


def test_top_search_terms_daily_ranks(spark, odd):
    rows = jobs.top_search_terms_daily_job(spark, odd).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.day, []).append(r)
    for day, rs in by_day.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 20
        keys = [(-r.searches, r.term.encode()) for r in rs]
        assert keys == sorted(keys)


def test_word_count_law(spark, odd):
    df = jobs.word_count_job(spark, odd)
    total = sum(r["count"] for r in df.collect())
    con = duck(odd)
    spaces, values = con.execute("""SELECT sum(length(search_keywords) - length(replace(search_keywords, ' ', ''))),
                                           count(search_keywords) FROM shop_click_events""").fetchall()[0]
    assert total == spaces + values


def test_word_count_keeps_empty_tokens(spark):
    # made-up texts for the test: leading, doubled and trailing spaces, empty and null
    df = spark.createDataFrame([(" a  b ",), ("",), (None,), ("Hello hello",)], "t string")
    got = {r.word: r["count"] for r in text.word_count(df, "t").collect()}
    assert got == {"": 4, "a": 1, "b": 1, "Hello": 1, "hello": 1}


def test_heavy_hitters_guarantee(spark, sf001):
    occ, _ = _exact_terms(sf001)
    n = sum(occ.values())
    got = {r.term: r.occurrences_estimate for r in jobs.approx_heavy_search_terms_job(spark, sf001).collect()}
    for term, count in occ.items():
        if count >= 0.001 * n:
            assert term in got
        if count < 0.0005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - occ[term]) <= 0.0005 * n


def test_heavy_hitters_with_small_summaries(spark):
    """A tiny summary forces pruning; the error bound must still hold (made-up counts)."""
    from vitrine.operators.text import _misra_gries
    counts = Counter({f"t{i}": i for i in range(1, 200)})
    pruned = _misra_gries(dict(counts), 50)
    total = sum(counts.values())
    assert len(pruned) <= 50
    for t, c in counts.items():
        assert c - total / 51 <= pruned.get(t, 0) <= c


def test_source_profile_matches_pandas(spark, odd):
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count)
           for r in jobs.source_profile_job(spark, odd).collect()}
    con = duck(odd)
    for table in ("shop_products", "shop_customers", "shop_transactions", "shop_click_events"):
        df = con.execute(f"SELECT * FROM {table}").df()
        for c in df.columns:
            col = df[c]
            want = (len(df), int(col.isna().sum()), int(col.dropna().nunique()))
            assert got[(table, c)] == want, (table, c)


def test_approx_distinct_sessions_within_five_percent(spark, sf001):
    from vitrine.functions.times import EVENT_TS_SQL
    exact = dict(duck(sf001).execute(f"""
        SELECT CAST(ts AS DATE) AS day, count(DISTINCT session_id)
        FROM (SELECT session_id, {EVENT_TS_SQL} AS ts FROM shop_click_events)
        WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.day: r.sessions_estimate for r in jobs.approx_distinct_sessions_daily_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_price_quantiles_rank_error(spark, odd):
    lines = duck(odd).execute("""
        SELECT p.masterCategory AS c, t.item_price AS price
        FROM (SELECT DISTINCT * FROM shop_transactions) t JOIN shop_products p ON t.product_id = p.id
        WHERE lower(trim(t.payment_status)) = 'success'""").df()
    rows = jobs.approx_price_quantiles_job(spark, odd).collect()
    assert len(rows) == lines["c"].nunique(dropna=False)
    for r in rows:
        group = lines[lines.c.isna()] if r.master_category is None else lines[lines.c == r.master_category]
        prices = sorted(float(p) for p in group.price)
        assert r.lines == len(prices)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == float(v)]
            assert ranks, "value must be present in the group"
            target = q * len(prices)
            assert min(abs(k - target) for k in ranks) <= max(0.01 * len(prices), 1)


def test_top_search_terms_daily_match_brute_force(spark, odd):
    from vitrine.functions.times import EVENT_TS_SQL
    ev = duck(odd).execute(f"""
        SELECT event_id, search_keywords, CAST(ts AS DATE) AS day
        FROM (SELECT *, {EVENT_TS_SQL} AS ts,
                     row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
              FROM shop_click_events)
        WHERE rn = 1 AND event_name = 'SEARCH' AND search_keywords IS NOT NULL AND ts IS NOT NULL""").fetchall()
    per_day = {}
    for _, kw, day in ev:
        for term in set(normalise_terms(kw)):
            per_day.setdefault(day, Counter())[term] += 1
    want = set()
    for day, counts in per_day.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        want |= {(day, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {(r.day, r.rank, r.term, r.searches) for r in jobs.top_search_terms_daily_job(spark, odd).collect()}
    assert got == want
