"""Gold tables against reference SQL, golden rows and plan properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vitrine.operators import gold
from vitrine.plans import jobs


def test_product_sales_matches_sql(spark, sf001):
    assert_same_rows(jobs.gold_product_sales_job(spark, sf001), gold.GOLD_PRODUCT_SALES_SQL, sf001)


def test_product_sales_by_season_matches_sql(spark, sf001):
    assert_same_rows(jobs.product_sales_by_season_job(spark, sf001), gold.PRODUCT_SALES_BY_SEASON_SQL, sf001)


def test_customer_orders_matches_sql(spark, sf001):
    assert_same_rows(jobs.gold_customer_orders_job(spark, sf001), gold.GOLD_CUSTOMER_ORDERS_SQL, sf001)


def test_session_duration_matches_sql(spark, sf001):
    assert_same_rows(jobs.session_duration_job(spark, sf001), gold.SESSION_DURATION_SQL, sf001)


def test_customer_engagement_matches_sql(spark, sf001):
    assert_same_rows(jobs.gold_customer_engagement_job(spark, sf001), gold.GOLD_CUSTOMER_ENGAGEMENT_SQL, sf001)


def test_customer_engagement_on_odd_rows(spark, odd):
    assert_same_rows(jobs.gold_customer_engagement_job(spark, odd), gold.GOLD_CUSTOMER_ENGAGEMENT_SQL, odd)


def test_golden_engagement(spark):
    """Hand-worked rows: fan-out, negative abandonment and all-null quantities."""
    # made-up click events, booking lines and customers for the test
    events = spark.createDataFrame([
        ("s1", "CLICK", "2024-01-01 09:58:00.900", "MOBILE", None),
        ("s1", "ADD_TO_CART", "2024-01-01 09:59:00.000", "MOBILE", 3),
        ("s1", "BOOKING", "2024-01-01 10:00:00.100", "MOBILE", 1),
        ("s2", "CLICK", "2024-01-04 09:51:00.000", "WEB", None),
        ("s2", "ADD_TO_CART", "2024-01-04 10:00:00.000", "MOBILE", 1),
        ("s3", "BOOKING", "2024-01-02 12:00:00.000", "MOBILE", 3),
        ("s4", "ADD_TO_CART", "2024-01-03 00:00:00.000", "MOBILE", None),
        ("s5", "CLICK", "2024-01-05 00:00:00.000", "MOBILE", None),
        ("s9", "ADD_TO_CART", "2024-01-06 00:00:00.000", "MOBILE", 5),
        (None, "CLICK", "2024-01-03 06:00:00.000", "MOBILE", None),
    ], "session_id string, event_name string, event_time string, traffic_source string, cart_quantity int")
    tx = spark.createDataFrame([
        (10, "s1"), (10, "s1"), (10, "s2"), (20, "s3"), (30, "s4"), (30, None), (99, "s5"), (99, "s5"),
    ], "customer_id long, session_id string")
    customers = spark.createDataFrame([(10, "Alpha"), (20, "Beta"), (30, None), (40, "Delta")],
                                      "customer_id long, city string")
    rows = {r.customer_id: r for r in gold.customer_engagement(events, tx, customers).collect()}
    assert set(rows) == {10, 20, 30}
    r10 = rows[10]
    assert (r10.total_sessions, r10.avg_session_time_seconds, r10.total_clicks) == (7, 180.0, 2)
    assert (r10.avg_quantity_per_session, r10.total_added_to_cart, r10.total_booked, r10.abandoned_carts) \
        == (1.8, 7, 2, 5)
    r20 = rows[20]
    assert (r20.total_sessions, r20.total_added_to_cart, r20.total_booked, r20.abandoned_carts) == (1, 0, 3, -3)
    r30 = rows[30]
    assert r30.total_added_to_cart is None and r30.abandoned_carts is None and r30.total_booked == 0


def test_golden_durations(spark):
    # made-up event times for the test, including unreadable and impossible ones
    events = spark.createDataFrame([
        ("s1", "2024-01-01 09:58:00.900"), ("s1", "2024-01-01T10:00:00.100Z"),
        ("s2", "2024-01-01T17:00:00+07:00"), ("s2", "2024-01-01 10:00:05"),
        ("s3", "N/A"), ("s3", ""), ("s4", "2023-02-30 10:00:00"), ("s4", None),
    ], "session_id string, event_time string")
    got = {r.session_id: r.session_duration for r in gold.session_duration(events).collect()}
    assert got == {"s1": 120, "s2": 5, "s3": None, "s4": None}


def test_engagement_plan_has_no_pairwise_join(spark, sf001):
    plan = jobs.gold_customer_engagement_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_season_filter_reads_only_its_folder(spark, sf001):
    summer = jobs.silver_product_job(spark, sf001).where(F.col("season") == "Summer")
    assert summer.collect()
    scan = summer._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1
