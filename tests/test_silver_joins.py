"""Silver conformance, filters and enrichment joins against reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vitrine.operators import joins, silver
from vitrine.plans import jobs

CASES = [
    (jobs.silver_product_job, silver.SILVER_PRODUCT_SQL),
    (jobs.silver_customer_job, silver.SILVER_CUSTOMER_SQL),
    (jobs.silver_transaction_job, silver.SILVER_TRANSACTION_SQL),
    (jobs.silver_click_stream_job, silver.SILVER_CLICK_STREAM_SQL),
    (jobs.filter_season_job, joins.FILTER_SEASON_SQL),
    (jobs.filter_traffic_source_job, joins.FILTER_TRAFFIC_SOURCE_SQL),
    (jobs.join_transaction_product_job, joins.JOIN_TRANSACTION_PRODUCT_SQL),
    (jobs.join_transaction_customer_job, joins.JOIN_TRANSACTION_CUSTOMER_SQL),
    (jobs.join_session_duration_job, joins.JOIN_SESSION_DURATION_SQL),
    (jobs.join_transaction_events_job, joins.JOIN_TRANSACTION_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_silver_schema_names_and_types(spark, sf0001):
    df = jobs.silver_transaction_job(spark, sf0001)
    assert [f.name for f in df.schema] == [
        "transaction_date", "customer_id", "payment_method", "payment_status", "session_id", "quantity",
        "shipment_lat", "shipment_long", "booking_id", "item_price", "total_amount", "product_id"]
    assert df.schema["item_price"].dataType.simpleString() == "decimal(18,2)"


def test_missing_source_column_is_an_error(spark):
    from pyspark.errors import AnalysisException
    # a made-up register missing most columns
    df = spark.createDataFrame([(1, "x")], "customer_id long, gender string")
    with pytest.raises(AnalysisException):
        silver.silver_customer(df).collect()
