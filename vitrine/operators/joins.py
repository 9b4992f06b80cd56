"""Filters and enrichment joins used by the gold jobs, exposed on their own.

All joins are inner equi-joins on one key: null keys never match, and a key
repeated on either side multiplies rows. Each side is projected to the
columns it contributes before the join, so the scans read only those columns
and the result has no duplicate names. No join is forced to broadcast: both
sides grow with the data, so the planner (and adaptive execution at runtime,
which also splits skewed partitions) picks the strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.times import EVENT_TS_SQL
from vitrine.operators.gold import session_duration
from vitrine.operators.skew import join_split


def filter_season(products: DataFrame, season: str = "Summer") -> DataFrame:
    """Listings whose season equals ``season`` exactly (case-sensitive, untrimmed)."""
    return (products.where(F.col("season") == F.lit(season))
            .select("id", "season", "articleType", "productDisplayName"))


def filter_traffic_source(events: DataFrame, source: str = "MOBILE") -> DataFrame:
    """Click events whose traffic_source equals ``source`` exactly."""
    return (events.where(F.col("traffic_source") == F.lit(source))
            .select("event_id", "session_id", "event_name", "traffic_source", "quantity", "received_at"))


def transaction_product(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each booking line with each listing of its product (``product_id = id``)."""
    lines = transactions.select("booking_id", "product_id", "quantity", "item_price", "total_amount")
    listings = products.select(F.col("id").alias("product_id"), "season", "articleType",
                               "productDisplayName")
    return lines.join(listings, "product_id").select(
        "booking_id", "product_id", "quantity", "item_price", "total_amount",
        "season", "articleType", "productDisplayName")


def transaction_customer(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Each booking line of a known customer with each of that customer's rows."""
    lines = transactions.select("booking_id", "customer_id", "created_at", "total_amount")
    people = customers.select("customer_id", F.col("home_location").alias("city"),
                              F.col("home_country").alias("country"))
    return lines.join(people, "customer_id").select(
        "booking_id", "customer_id", "created_at", "total_amount", "city", "country")


def events_with_session_duration(events: DataFrame) -> DataFrame:
    """Every click event with a non-null session, with its session's duration.

    The duration is aggregated first (partial aggregation absorbs a hot
    session) and joined back, rather than computed with a window that would
    send all of a hot session's rows to one task.
    """
    durations = session_duration(events.select("session_id", "event_time")
                                 .where(F.col("session_id").isNotNull()))
    rows = events.select("event_id", "session_id", "event_name", "traffic_source")
    return rows.join(durations, "session_id").select(
        "event_id", "session_id", "event_name", "traffic_source", "session_duration")


def transaction_events(transactions: DataFrame, events: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Each booking line paired with each click event of the same session.

    The events of a session with over ``rows_per_task`` are spread over several tasks.
    """
    lines = transactions.select("session_id", "booking_id", "customer_id",
                                F.col("product_id").alias("line_product_id"),
                                F.col("item_price").alias("line_item_price"))
    evs = events.select("session_id", "event_id", "event_name", "event_time", "traffic_source",
                        F.col("product_id").alias("event_product_id"),
                        F.col("quantity").alias("cart_quantity"))
    return join_split(evs, lines, "session_id", rows_per_task).select(
        "session_id", "booking_id", "customer_id", "line_product_id", "line_item_price",
        "event_id", "event_name", "event_time", "traffic_source", "event_product_id", "cart_quantity")


# Reference SQL (DuckDB, over the source tables).
FILTER_SEASON_SQL = """
SELECT id, season, articleType, productDisplayName FROM shop_products WHERE season = 'Summer'
"""

FILTER_TRAFFIC_SOURCE_SQL = """
SELECT event_id, session_id, event_name, traffic_source, quantity, received_at
FROM shop_click_events WHERE traffic_source = 'MOBILE'
"""

JOIN_TRANSACTION_PRODUCT_SQL = """
SELECT t.booking_id, t.product_id, t.quantity, t.item_price, t.total_amount,
       p.season, p.articleType, p.productDisplayName
FROM shop_transactions t JOIN shop_products p ON t.product_id = p.id
"""

JOIN_TRANSACTION_CUSTOMER_SQL = """
SELECT t.booking_id, t.customer_id, t.created_at, t.total_amount,
       c.home_location AS city, c.home_country AS country
FROM shop_transactions t JOIN shop_customers c ON t.customer_id = c.customer_id
"""

JOIN_SESSION_DURATION_SQL = f"""
WITH ev AS (SELECT *, {EVENT_TS_SQL} AS ts FROM shop_click_events),
     d AS (SELECT session_id,
                  CAST(epoch_us(max(ts)) // 1000000 AS BIGINT)
                  - CAST(epoch_us(min(ts)) // 1000000 AS BIGINT) AS session_duration
           FROM ev GROUP BY session_id)
SELECT e.event_id, e.session_id, e.event_name, e.traffic_source, d.session_duration
FROM ev e JOIN d ON e.session_id = d.session_id
"""

JOIN_TRANSACTION_EVENTS_SQL = """
SELECT t.session_id, t.booking_id, t.customer_id, t.product_id AS line_product_id,
       t.item_price AS line_item_price, e.event_id, e.event_name, e.event_time, e.traffic_source,
       e.product_id AS event_product_id, e.quantity AS cart_quantity
FROM shop_transactions t JOIN shop_click_events e ON t.session_id = e.session_id
"""
