"""Erasing customers: receipts, what stays, older versions, and interrupted runs."""

from __future__ import annotations

import os

import pytest

from vitrine.plans.erasure import EVENTS, LINES, REGISTER, erase_customers
from vitrine.plans.tables import LakeTables


def _lake(spark, folder):
    # made-up rows for the test: customers 1 and 2 share session a, customer 3 never booked, 4 stays
    lake = LakeTables(spark, folder)
    lake.write(spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z"), (4, "w")], "customer_id long, email string"), REGISTER)
    lake.write(spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, None), (4, "b"), (None, "c")],
                                     "customer_id long, session_id string"), LINES)
    lake.write(spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4)], "session_id string, event_id long"), EVENTS)
    return lake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


RECEIPTS = [(1, 2, 2, 3), (2, 1, 2, 3), (3, 1, 0, 0), (9, 0, 0, 0)]


def _assert_erased(lake):
    assert _rows(lake.read(REGISTER)) == [(4, "w")]
    assert _rows(lake.read(LINES)) == [(4, "b"), (None, "c")]
    assert _rows(lake.read(EVENTS)) == [("b", 3), (None, 4)]


def test_rows_receipts_and_older_versions(spark, scratch):
    lake = _lake(spark, scratch)
    ids = spark.createDataFrame([(3,), (1,), (2,), (1,), (9,), (None,)], "customer_id long")
    assert _rows(erase_customers(lake, ids, "first")) == RECEIPTS
    _assert_erased(lake)
    for table in (REGISTER, LINES, EVENTS):
        assert sum(name.startswith("data-") for name in os.listdir(os.path.join(scratch, table))) == 1


def test_interrupted_erasure_completes_with_the_same_receipts(spark, scratch, monkeypatch):
    lake = _lake(spark, scratch)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 9)], "customer_id long")
    write = LakeTables.write

    def stop_at_lines(self, df, name, **options):
        return 1 / 0 if name == LINES else write(self, df, name, **options)

    monkeypatch.setattr(LakeTables, "write", stop_at_lines)
    with pytest.raises(ZeroDivisionError):
        erase_customers(lake, ids, "first")
    monkeypatch.undo()
    later = LakeTables(spark, scratch)  # as in another run
    assert _rows(erase_customers(later, ids, "first")) == RECEIPTS
    _assert_erased(later)
    assert len(later.older_versions(LINES)) == 1  # written by the first run, so left for an operator
