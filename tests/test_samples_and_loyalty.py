"""Connected samples, repeat customers, and searches that led to bookings."""

from __future__ import annotations

from collections import defaultdict
from datetime import timezone

import pytest

from tests.compare import assert_same_rows
from vitrine.functions.text import normalise_terms
from vitrine.functions.times import parse_event_time
from vitrine.operators import sales
from vitrine.operators.quality import click_event_dedupe
from vitrine.plans import jobs
from vitrine.sources.tables import read_source


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repeat_customer_share_matches_sql(spark, odd, folder):
    folder = odd.removesuffix("odd") + folder
    assert_same_rows(jobs.repeat_customer_share_job(spark, folder), sales.REPEAT_CUSTOMER_SHARE_SQL, folder)


def test_search_to_booking_terms_equal_a_search_by_search_count(spark, odd):
    searches = (click_event_dedupe(read_source(spark, odd, "shop_click_events")).where("event_name = 'SEARCH'")
                .withColumn("at", parse_event_time("event_time")).collect())
    booked, sessions = defaultdict(list), defaultdict(set)
    for r in read_source(spark, odd, "shop_transactions").collect():
        booked[r.booking_id] += [r.created_at] if r.created_at else []
        sessions[r.session_id] |= {r.booking_id}
    found = defaultdict(lambda: (set(), set()))
    for r in searches:
        for booking in sessions[r.session_id] if r.session_id and r.search_keywords and r.at else ():
            if booked[booking] and r.at.astimezone(timezone.utc) <= min(booked[booking]).astimezone(timezone.utc):
                for term in normalise_terms(r.search_keywords):
                    found[term][0].add(booking)
                    found[term][1].add(r.session_id)
    want = sorted((term, len(bookings), len(own)) for term, (bookings, own) in found.items())
    assert want and sorted(map(tuple, jobs.search_to_booking_terms_job(spark, odd).collect())) == want
