"""Exact output schemas (names, order, types) of the silver and gold tables."""

from __future__ import annotations

import pytest

from vitrine.plans import jobs

EXPECTED = {
    "silver_product_job": "product_id bigint, gender string, master_category string, sub_category string, "
                          "article_type string, base_color string, season string, year int, "
                          "product_display_name string",
    "silver_customer_job": "customer_id bigint, gender string, city string, country string, birthdate date, "
                           "first_join_date date, device_type string",
    "silver_transaction_job": "transaction_date timestamp, customer_id bigint, payment_method string, "
                              "payment_status string, session_id string, quantity int, shipment_lat double, "
                              "shipment_long double, booking_id string, item_price decimal(18,2), "
                              "total_amount decimal(18,2), product_id bigint",
    "silver_click_stream_job": "session_id string, event_name string, event_time string, event_id string, "
                               "traffic_source string, product_id bigint, cart_quantity int, "
                               "item_price decimal(18,2), payment_status string, search_keywords string, "
                               "promo_code string, promo_amount decimal(18,2)",
    "gold_product_sales_job": "product_id bigint, total_sales_count bigint, avg_order_value double, "
                              "total_revenue double, min_item_price double, max_item_price double, "
                              "avg_quantity double, article_type string, name string",
    "gold_customer_orders_job": "customer_id bigint, total_orders bigint, total_products bigint, total_spent double, "
                                "first_order_date timestamp, last_order_date timestamp, city string, "
                                "avg_order_interval_hours double",
    "gold_customer_engagement_job": "customer_id bigint, total_sessions bigint, avg_session_time_seconds double, "
                                    "total_clicks bigint, avg_quantity_per_session double, "
                                    "total_added_to_cart bigint, total_booked bigint, abandoned_carts bigint",
    "session_duration_job": "session_id string, session_duration bigint",
}


def _shape(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_exact_schema(spark, sf0001, name):
    assert _shape(getattr(jobs, name)(spark, sf0001).schema) == EXPECTED[name]
