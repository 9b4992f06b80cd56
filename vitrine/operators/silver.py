"""Silver conformance: keep, order, rename and type the columns of a source table.

Silver changes nothing else: no trimming, case change, filtering,
de-duplication or null handling. A missing source column fails analysis;
extra source columns are dropped. Only a projection, so it stays inside one
scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schemas import (SILVER_CLICK_STREAM, SILVER_CUSTOMER, SILVER_PRODUCT, SILVER_TABLES,
                             SILVER_TRANSACTION)


def conform(df: DataFrame, mapping) -> DataFrame:
    """Select the mapped source columns, renamed and cast to their silver types."""
    return df.select(*[F.col(f"`{src}`").cast(typ).alias(dst) for src, dst, typ in mapping])


def silver_product(products: DataFrame) -> DataFrame:
    return conform(products, SILVER_PRODUCT)


def silver_customer(customers: DataFrame) -> DataFrame:
    return conform(customers, SILVER_CUSTOMER)


def silver_transaction(transactions: DataFrame) -> DataFrame:
    return conform(transactions, SILVER_TRANSACTION)


def silver_click_stream(events: DataFrame) -> DataFrame:
    return conform(events, SILVER_CLICK_STREAM)


def conform_table(df: DataFrame, silver_name: str) -> DataFrame:
    """Conform a source table to the silver table of that name."""
    _, mapping, _ = SILVER_TABLES[silver_name]
    return conform(df, mapping)


# Reference SQL (DuckDB, over the source tables) for each silver table.
SILVER_PRODUCT_SQL = """
SELECT id AS product_id, gender, masterCategory AS master_category, subCategory AS sub_category,
       articleType AS article_type, baseColour AS base_color, season, year,
       productDisplayName AS product_display_name
FROM shop_products
"""

SILVER_CUSTOMER_SQL = """
SELECT customer_id, gender, home_location AS city, home_country AS country, birthdate,
       first_join_date, device_type
FROM shop_customers
"""

SILVER_TRANSACTION_SQL = """
SELECT created_at AS transaction_date, customer_id, payment_method, payment_status, session_id, quantity,
       shipment_location_lat AS shipment_lat, shipment_location_long AS shipment_long, booking_id,
       item_price, total_amount, product_id
FROM shop_transactions
"""

SILVER_CLICK_STREAM_SQL = """
SELECT session_id, event_name, event_time, event_id, traffic_source, product_id, quantity AS cart_quantity,
       item_price, payment_status, search_keywords, promo_code, promo_amount
FROM shop_click_events
"""
