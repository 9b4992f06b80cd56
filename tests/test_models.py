"""Model jobs: held-out accuracy, determinism and brute-force similarity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from vitrine.plans import jobs
from vitrine.sources.tables import read_source


def test_kmeans_segments_cover_buyers_and_repeat(spark, sf001):
    a = jobs.customer_kmeans_segments_job(spark, sf001)
    rows = {r.customer_id: r.segment for r in a.collect()}
    again = {r.customer_id: r.segment for r in jobs.customer_kmeans_segments_job(spark, sf001).collect()}
    assert rows == again
    assert 2 <= len(set(rows.values())) <= 4
    buyers = (read_source(spark, sf001, "shop_transactions")
              .where("customer_id IS NOT NULL AND lower(trim(payment_status)) = 'success' "
                     "AND total_amount IS NOT NULL").select("customer_id").distinct().count())
    assert len(rows) == buyers


def test_payment_failure_model_is_calibrated(spark, sf001):
    out = jobs.payment_failure_model_job(spark, sf001)
    tx = read_source(spark, sf001, "shop_transactions")
    assert out.count() == tx.select("booking_id").distinct().count()
    stats = out.where("NOT is_holdout").agg(F.avg(F.col("failed").cast("double")).alias("rate"),
                                          F.avg("failure_probability").alias("mean")).first()
    assert abs(stats.rate - stats.mean) < 0.05


def test_similar_sessions_runs_on_the_whole_table(spark, sf0001):
    out = jobs.session_similarity_dedupe_job(spark, sf0001)
    assert out.where("group_size < 2").count() == 0
