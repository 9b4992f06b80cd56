"""Listing history and sales as booked, against states worked out one by one and a plain range join."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from vitrine.operators import catalog, listings


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _plain_history(products, feed_rows):
    states = defaultdict(dict)
    for r in products:
        states[r.id].setdefault(date.min, set()).add(tuple(r))
    for r in sorted(feed_rows, key=lambda r: (r.file_name.encode(), r.line_no)):
        states[r.id][r.feed_date] = {tuple(r[c] for c in catalog.PRODUCT_COLUMNS)}
    rows = []
    for dated in states.values():
        kept = []
        for start, state in sorted(dated.items()):
            if not kept or kept[-1][1] != state:
                kept.append((start, state))
        for (start, state), (end, _) in zip(kept, [*kept[1:], (None, None)]):
            rows += [(*listing, None if start == date.min else start, end) for listing in state]
    return sorted(rows, key=repr)


def test_equal_states_merge_and_several_listings_end_together(spark):
    def listing(i, season, **more):
        return {c: None for c in catalog.PRODUCT_COLUMNS} | {"id": i, "season": season} | more

    kinds = ", ".join(f"{c} {'long' if c == 'id' else 'int' if c == 'year' else 'string'}" for c in catalog.PRODUCT_COLUMNS)
    products = spark.createDataFrame([listing(1, "Fall"), listing(1, "Fall"), listing(2, "Fall"), listing(2, None)], kinds)
    feed = spark.createDataFrame(
        [listing(i, season, file_name=name, line_no=2, feed_date=date(2023, 1, day)) for i, season, name, day in
         [(1, "Fall", "a", 1), (1, "Summer", "b", 2), (1, "Winter", "a", 2), (1, "Summer", "c", 3), (2, "Fall", "a", 1)]],
        f"{kinds}, file_name string, line_no long, feed_date date")
    got = listings.listing_history(products, feed).select("id", "season", "valid_from", "valid_to")
    assert _bag(got) == sorted([(1, "Fall", None, date(2023, 1, 2)), (1, "Summer", date(2023, 1, 2), None),
                                (2, "Fall", None, date(2023, 1, 1)), (2, None, None, date(2023, 1, 1)),
                                (2, "Fall", date(2023, 1, 1), None)], key=repr)
