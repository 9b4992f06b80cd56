"""Master customer records against reference SQL, and booking lines moved to them."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import assert_same_rows
from vitrine.operators import customers, graph
from vitrine.plans import jobs
from vitrine.schemas import SOURCE_SCHEMAS
from vitrine.sources.tables import read_sources


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_master_customers_match_sql(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(jobs.customer_master_job(spark, folder), customers.CUSTOMER_MASTER_SQL, folder)


def test_lines_keep_everything_but_the_customer(spark, odd):
    register, lines = read_sources(spark, odd, "shop_customers", "shop_transactions")
    clusters = graph.customer_identity_clusters(register)
    moved = customers.lines_by_person(lines, clusters)
    person = {r.customer_id: r.cluster_id for r in clusters.collect()}

    def rows(frame, ids):
        return sorted(repr(r | {"customer_id": ids.get(r["customer_id"], r["customer_id"])})
                      for r in (row.asDict() for row in frame.collect()))

    assert moved.schema == lines.schema and rows(moved, {}) == rows(lines, person)


def test_details_come_from_the_newest_sign_up_that_has_them(spark):
    def sign_up(number, joined, **values):  # made up for the test
        row = {"customer_id": number, "device_id": "d", "first_join_date": joined} | values
        return tuple(row.get(f.name) for f in SOURCE_SCHEMAS["shop_customers"])

    day = dt.date(2023, 1, 1)
    register = spark.createDataFrame(
        [sign_up(3, day, email="\tB@x ", home_location="b"), sign_up(4, day, email="a@x"),
         sign_up(5, dt.date(2023, 2, 1), home_location=" c"), sign_up(9, None, birthdate=day)], SOURCE_SCHEMAS["shop_customers"])
    lines = spark.createDataFrame([], SOURCE_SCHEMAS["shop_transactions"])
    got = customers.customer_master(register, graph.customer_identity_clusters(register), lines).collect()
    assert [tuple(r) for r in got] == [(3, [3, 4, 5, 9], day, "a@x", day, " c", 0, None)]
