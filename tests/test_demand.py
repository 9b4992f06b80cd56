"""Demand forecasts: held-out weeks, and rules that small made-up sales must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.operators.demand import daily_units, product_demand_forecast
from vitrine.schemas import SOURCE_SCHEMAS
from vitrine.sources.tables import read_sources


def test_forecast_beats_last_months_sales_on_held_out_weeks(spark, sf001):
    lines, products = read_sources(spark, sf001, "shop_transactions", "shop_products")
    daily = daily_units(lines).collect()
    for last in (dt.date(2023, 9, 30), dt.date(2023, 11, 30)):
        forecast = product_demand_forecast(lines.where(F.to_date("created_at") <= F.lit(last)), products).collect()
        expected, sold, before = {}, {}, {}
        for r in forecast:
            expected[r.product_id] = expected.get(r.product_id, 0) + r.expected_units
        for r in daily:
            months = sold if 0 < (r.day - last).days <= 28 else before if -28 < (r.day - last).days <= 0 else {}
            months[r.product_id] = months.get(r.product_id, 0) + r.units
        wrong = sum((expected[p] - sold.get(p, 0)) ** 2 for p in expected)
        assert len(forecast) == 4 * len(expected)
        assert wrong < 0.8 * sum((before.get(p, 0) - sold.get(p, 0)) ** 2 for p in expected)


def _sales(spark, rows):
    """Made-up booking lines from (booking, product, day of the period, quantity, status)."""
    start = dt.datetime(2022, 1, 1, 12)
    lines = [{"booking_id": b, "product_id": p, "created_at": None if d is None else start + dt.timedelta(days=d),
              "quantity": q, "payment_status": s} for b, p, d, q, s in rows]
    schema = SOURCE_SCHEMAS["shop_transactions"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in lines], schema)


def _catalogue(spark, *ids):
    schema = SOURCE_SCHEMAS["shop_products"]
    return spark.createDataFrame([tuple({"id": i, "masterCategory": "Apparel"}.get(f.name) for f in schema) for i in ids], schema)


def test_bestsellers_keep_their_rate_and_all_products_get_weeks(spark):
    rows = [(f"b{d}", 1, d, 2, "Success") for d in range(730)] + [("x", 2, 100, 1, " success"), ("y", 77, 729, 1, "Success")]
    ignored = [("b5", 1, 5, 2, "Success"), ("f", 3, 9, 50, "Failed"), ("n", None, 9, 50, "Success"), ("t", 3, None, 50, "Success")]
    products = _catalogue(spark, 1, 2, 2, *range(3, 40))
    forecast = product_demand_forecast(_sales(spark, rows + ignored), products, weeks=2).collect()
    by_product = {p: [r for r in forecast if r.product_id == p] for p in (*range(1, 40), 77)}
    assert len(forecast) == 2 * 40 and all(len(weeks) == 2 for weeks in by_product.values())
    assert {r.week_start for r in forecast} == {dt.date(2024, 1, 1), dt.date(2024, 1, 8)}
    assert all(12 < r.expected_units < 16 for r in by_product[1])
    assert all(0 <= r.expected_units < 2 and r.deviation >= 0 for p in range(2, 40) for r in by_product[p])


@pytest.mark.parametrize("rows", [[], [("f", 1, 3, 1, "Failed")]])
def test_no_paid_lines_give_no_forecast(spark, rows):
    got = product_demand_forecast(_sales(spark, rows), _catalogue(spark, 1))
    assert got.count() == 0 and got.columns == ["product_id", "week_start", "expected_units", "deviation"]
