"""Reports with exact reference SQL: data quality, sales, click stream and word count.

Every case runs on the odd-rows copy of the tables (nulls, repeated rows and
repeated keys) and compares the whole result with DuckDB.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from vitrine.operators import quality, sales, sessions, text
from vitrine.plans import jobs

CASES = [
    (jobs.transaction_dedupe_job, quality.TRANSACTION_DEDUPE_SQL),
    (jobs.click_event_dedupe_job, quality.CLICK_EVENT_DEDUPE_SQL),
    (jobs.customer_duplicate_report_job, quality.CUSTOMER_DUPLICATE_REPORT_SQL),
    (jobs.duplicate_event_report_job, quality.DUPLICATE_EVENT_REPORT_SQL),
    (jobs.orphan_booking_lines_job, quality.ORPHAN_BOOKING_LINES_SQL),
    (jobs.booking_total_check_job, quality.BOOKING_TOTAL_CHECK_SQL),
    (jobs.source_profile_job, quality.SOURCE_PROFILE_SQL),
    (jobs.products_never_sold_job, quality.PRODUCTS_NEVER_SOLD_SQL),
    (jobs.sessions_without_events_job, quality.SESSIONS_WITHOUT_EVENTS_SQL),
    (jobs.product_monthly_sales_job, sales.PRODUCT_MONTHLY_SALES_SQL),
    (jobs.category_season_pivot_job, sales.CATEGORY_SEASON_PIVOT_SQL),
    (jobs.revenue_cube_job, sales.REVENUE_CUBE_SQL),
    (jobs.top_products_per_category_job, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.customer_rfm_job, sales.CUSTOMER_RFM_SQL),
    (jobs.customer_cohort_retention_job, sales.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.payment_failure_rate_job, sales.PAYMENT_FAILURE_RATE_SQL),
    (jobs.promo_code_usage_job, sales.PROMO_CODE_USAGE_SQL),
    (jobs.basket_size_distribution_job, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    (jobs.repeat_purchase_gaps_job, sales.REPEAT_PURCHASE_GAPS_SQL),
    (jobs.shipment_geo_grid_job, sales.SHIPMENT_GEO_GRID_SQL),
    (jobs.co_purchased_pairs_job, sales.CO_PURCHASED_PAIRS_SQL),
    (jobs.customer_city_revenue_rollup_job, sales.CUSTOMER_CITY_REVENUE_ROLLUP_SQL),
    (jobs.customer_age_band_spend_job, sales.CUSTOMER_AGE_BAND_SPEND_SQL),
    (jobs.event_time_parse_job, sessions.EVENT_TIME_PARSE_SQL),
    (jobs.session_funnel_job, sessions.SESSION_FUNNEL_SQL),
    (jobs.funnel_by_traffic_source_job, sessions.FUNNEL_BY_TRAFFIC_SOURCE_SQL),
    (jobs.abandoned_cart_sessions_job, sessions.ABANDONED_CART_SESSIONS_SQL),
    (jobs.session_event_summary_job, sessions.SESSION_EVENT_SUMMARY_SQL),
    (jobs.product_view_to_cart_rate_job, sessions.PRODUCT_VIEW_TO_CART_RATE_SQL),
    (jobs.hourly_event_volume_job, sessions.HOURLY_EVENT_VOLUME_SQL),
    (jobs.daily_active_sessions_job, sessions.DAILY_ACTIVE_SESSIONS_SQL),
    (jobs.late_event_report_job, sessions.LATE_EVENT_REPORT_SQL),
    (jobs.event_transition_counts_job, sessions.EVENT_TRANSITION_COUNTS_SQL),
    (jobs.viewed_next_pairs_job, sessions.VIEWED_NEXT_PAIRS_SQL),
    (jobs.sessions_from_time_gaps_job, sessions.SESSIONS_FROM_TIME_GAPS_SQL),
    (jobs.word_count_job, text.WORD_COUNT_SQL),
    (jobs.cart_to_booking_latency_job, sessions.CART_TO_BOOKING_LATENCY_SQL),
    (jobs.co_purchase_lift_job, sales.CO_PURCHASE_LIFT_SQL),
    (jobs.booking_attribution_job, sessions.BOOKING_ATTRIBUTION_SQL),
    (jobs.customer_lifetime_value_job, sales.CUSTOMER_LIFETIME_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_events_without_arrival_time_keep_their_values(spark):
    # made-up deliveries
    events = spark.createDataFrame(
        [("a", "s1", None), ("a", "s1", None), ("b", "sent again", None), ("b", "first", dt.datetime(2023, 1, 1))],
        "event_id string, session_id string, received_at timestamp")
    got = {r.event_id: (r.session_id, r.received_at) for r in quality.click_event_dedupe(events).collect()}
    assert got == {"a": ("s1", None), "b": ("first", dt.datetime(2023, 1, 1))}
