"""Joins that split common keys, and the recommendations built on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vitrine.operators import joins, recommendations
from vitrine.operators.skew import join_split
from vitrine.plans import jobs
from vitrine.session import materialize
from vitrine.sources.tables import read_sources


@pytest.fixture()
def plain_joins(spark):
    """Shuffle joins without the help of adaptive execution."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_common_keys_are_spread_and_nothing_else_changes(spark, scratch, plain_joins):
    rows = [("crawler", i % 50) for i in range(2000)] + [(f"s{i % 40}", i) for i in range(200)] + [(None, 1)]
    spark.createDataFrame(rows, "session string, event long").repartition(4).write.parquet(scratch + "/many")
    many = spark.read.parquet(scratch + "/many")
    other = spark.createDataFrame([("crawler", 1), ("crawler", 1), ("s3", 2), ("gone", 3), (None, 4)], "session string, line long")
    joined = join_split(many, other, "session", rows_per_task=250)
    assert _bag(joined) == _bag(many.join(other, "session"))
    by_task = joined.where("session = 'crawler'").groupBy(F.spark_partition_id()).count().collect()
    assert len(by_task) > 3 and max(r["count"] for r in by_task) < 2000


def test_booking_lines_with_events_are_the_same_when_split(spark, sf0001):
    lines, events = read_sources(spark, sf0001, "shop_transactions", "shop_click_events")
    assert _bag(joins.transaction_events(lines, events, rows_per_task=20)) == _bag(joins.transaction_events(lines, events))


def test_recommendations_match_sql(spark, odd):
    assert_same_rows(jobs.product_recommendations_job(spark, odd), recommendations.PRODUCT_RECOMMENDATIONS_SQL, odd)


def test_recommendations_with_popular_products_split(spark, sf0001):
    lines, = read_sources(spark, sf0001, "shop_transactions")
    split = recommendations.product_recommendations(lines, rows_per_task=2)
    assert _bag(split) == _bag(recommendations.product_recommendations(lines))


def test_recommendations_do_not_pair_out_what_is_common(spark, scratch, monkeypatch):
    """One customer bought 300 products and one product has 300 buyers: results as in SQL, no table of their pairs."""
    rows = [(1, p) for p in range(300)] + [(c, 7) for c in range(2, 300)] + [(c, (c * c + i) % 400) for c in range(2, 300) for i in range(3)]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long")
    lines.write.parquet(scratch + "/shop_transactions.parquet")
    stored = []

    def counted(df, label="stage"):
        table = materialize(df, label)
        stored.append(table.count())
        return table

    monkeypatch.setattr(recommendations, "materialize", counted)
    found = recommendations.product_recommendations(lines, rows_per_task=10_000)
    assert_same_rows(found, recommendations.PRODUCT_RECOMMENDATIONS_SQL, scratch)
    assert max(stored) < 10_000
