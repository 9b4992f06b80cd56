"""Declared schemas of the source tables and the silver conformance maps.

Source tables are read with these schemas rather than inferred, so a type
never changes with the data. Each silver map lists (source column, silver
column, type) in silver column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_TABLES = ("shop_products", "shop_customers", "shop_transactions", "shop_click_events")

PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("masterCategory", T.StringType()),
    T.StructField("subCategory", T.StringType()),
    T.StructField("articleType", T.StringType()),
    T.StructField("baseColour", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("usage", T.StringType()),
    T.StructField("productDisplayName", T.StringType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_version", T.StringType()),
    T.StructField("home_location_lat", T.DoubleType()),
    T.StructField("home_location_long", T.DoubleType()),
    T.StructField("home_location", T.StringType()),
    T.StructField("home_country", T.StringType()),
    T.StructField("first_join_date", T.DateType()),
])

MONEY = T.DecimalType(18, 2)

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("item_price", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("promo_amount", MONEY),
    T.StructField("promo_code", T.StringType()),
    T.StructField("shipment_fee", MONEY),
    T.StructField("shipment_date_limit", T.TimestampType()),
    T.StructField("shipment_location_lat", T.DoubleType()),
    T.StructField("shipment_location_long", T.DoubleType()),
    T.StructField("total_amount", MONEY),
])

CLICK_EVENT_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("item_price", MONEY),
    T.StructField("payment_status", T.StringType()),
    T.StructField("search_keywords", T.StringType()),
    T.StructField("promo_code", T.StringType()),
    T.StructField("promo_amount", MONEY),
    T.StructField("received_at", T.TimestampType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SOURCE_SCHEMAS = {
    "shop_products": PRODUCT_SCHEMA,
    "shop_customers": CUSTOMER_SCHEMA,
    "shop_transactions": TRANSACTION_SCHEMA,
    "shop_click_events": CLICK_EVENT_SCHEMA,
    "catalog_feed_lines": FEED_LINE_SCHEMA,
}

# Silver conformance: (source column, silver column, type), in silver order.
SILVER_PRODUCT = [
    ("id", "product_id", T.LongType()),
    ("gender", "gender", T.StringType()),
    ("masterCategory", "master_category", T.StringType()),
    ("subCategory", "sub_category", T.StringType()),
    ("articleType", "article_type", T.StringType()),
    ("baseColour", "base_color", T.StringType()),
    ("season", "season", T.StringType()),
    ("year", "year", T.IntegerType()),
    ("productDisplayName", "product_display_name", T.StringType()),
]

SILVER_CUSTOMER = [
    ("customer_id", "customer_id", T.LongType()),
    ("gender", "gender", T.StringType()),
    ("home_location", "city", T.StringType()),
    ("home_country", "country", T.StringType()),
    ("birthdate", "birthdate", T.DateType()),
    ("first_join_date", "first_join_date", T.DateType()),
    ("device_type", "device_type", T.StringType()),
]

SILVER_TRANSACTION = [
    ("created_at", "transaction_date", T.TimestampType()),
    ("customer_id", "customer_id", T.LongType()),
    ("payment_method", "payment_method", T.StringType()),
    ("payment_status", "payment_status", T.StringType()),
    ("session_id", "session_id", T.StringType()),
    ("quantity", "quantity", T.IntegerType()),
    ("shipment_location_lat", "shipment_lat", T.DoubleType()),
    ("shipment_location_long", "shipment_long", T.DoubleType()),
    ("booking_id", "booking_id", T.StringType()),
    ("item_price", "item_price", MONEY),
    ("total_amount", "total_amount", MONEY),
    ("product_id", "product_id", T.LongType()),
]

SILVER_CLICK_STREAM = [
    ("session_id", "session_id", T.StringType()),
    ("event_name", "event_name", T.StringType()),
    ("event_time", "event_time", T.StringType()),
    ("event_id", "event_id", T.StringType()),
    ("traffic_source", "traffic_source", T.StringType()),
    ("product_id", "product_id", T.LongType()),
    ("quantity", "cart_quantity", T.IntegerType()),
    ("item_price", "item_price", MONEY),
    ("payment_status", "payment_status", T.StringType()),
    ("search_keywords", "search_keywords", T.StringType()),
    ("promo_code", "promo_code", T.StringType()),
    ("promo_amount", "promo_amount", MONEY),
]

# Silver table name -> (source table, conformance map, folder split column).
SILVER_TABLES = {
    "product": ("shop_products", SILVER_PRODUCT, "season"),
    "customer": ("shop_customers", SILVER_CUSTOMER, None),
    "transaction": ("shop_transactions", SILVER_TRANSACTION, None),
    "click_stream": ("shop_click_events", SILVER_CLICK_STREAM, None),
}
