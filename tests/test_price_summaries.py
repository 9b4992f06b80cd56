"""Price quantiles from daily summaries against the exact ranks."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import functions as F

from vitrine.operators.price_summaries import daily_prices, price_quantiles
from vitrine.operators.quality import transaction_dedupe
from vitrine.plans import jobs
from vitrine.sources.tables import read_source


def _assert_within_error(spark, folder, results):
    prices = (transaction_dedupe(read_source(spark, folder, "shop_transactions")).where("created_at IS NOT NULL")
              .select(F.to_date("created_at"), "item_price").collect())
    for r in results:
        first = r.last_day - timedelta(days=r.days - 1)
        exact = sorted(price for day, price in prices if first <= day <= r.last_day)
        assert r.lines == len(exact)
        for price, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            low, high = bisect_left(exact, price) + 1, bisect_right(exact, price)
            assert low <= high, "not a price of the range"
            wanted = share * len(exact)
            assert max(low - wanted, wanted - high, 0) <= 0.01 * len(exact) + 1


def test_every_day_and_length(spark, odd):
    results = jobs.price_quantiles_any_period_job(spark, odd).collect()
    assert {r.days for r in results} == {7, 30, 365}
    _assert_within_error(spark, odd, results)


def test_any_range_without_reading_lines_again(spark, sf001, scratch):
    daily_prices(read_source(spark, sf001, "shop_transactions")).write.parquet(scratch + "/daily")
    ranges = spark.sql("SELECT DATE'2023-06-30' AS last_day, explode(array(1, 90, 700)) AS days")
    results = price_quantiles(spark.read.parquet(scratch + "/daily"), ranges).collect()
    assert {r.days for r in results} >= {90, 700}
    _assert_within_error(spark, sf001, results)
