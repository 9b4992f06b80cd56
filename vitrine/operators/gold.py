"""Gold tables: product sales, customer orders, session duration, customer engagement.

All inputs are silver-shaped DataFrames. The joins are inner equi-joins whose
fan-out is part of the result (a dimension key listed k times multiplies each
matching line k times). Instead of materialising that fan-out, each side is
aggregated to one row per join key first and the measures are multiplied by
the other side's row count afterwards. The results equal those of the direct
join, but the big tables are reduced by partial (map-side) aggregation before
any shuffle, and a hot key (a crawler session, a best-selling product) costs
one partial row per task instead of billions of joined rows.

Money sums stay exact decimals until they are reported as doubles; averages
are an exact sum divided by a count, so they are reproducible bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.times import EVENT_TS_SQL, epoch_second, parse_event_time


def ratio(numerator, denominator):
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# --------------------------------------------------------------------------
# product sales
# --------------------------------------------------------------------------

def line_measures() -> dict:
    """The additive pieces of the sales measures, for grouped booking lines."""
    return {name: measure.alias(name) for name, measure in {
        "n": F.count(F.lit(1)), "amount_sum": F.sum("total_amount"), "amount_n": F.count("total_amount"),
        "price_min": F.min("item_price"), "price_max": F.max("item_price"),
        "qty_sum": F.sum(F.col("quantity").cast("long")), "qty_n": F.count("quantity")}.items()}


def line_measures_by_product(transactions: DataFrame) -> DataFrame:
    """Per product_id: the additive pieces of the sales measures."""
    return transactions.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*line_measures().values())


def sales_columns(k):
    """Sales measures of lines matched ``k`` times each by listings."""
    return [
        (F.col("n") * k).alias("total_sales_count"),
        ratio(F.col("amount_sum") * k, F.col("amount_n") * k).alias("avg_order_value"),
        (F.col("amount_sum") * k).cast("double").alias("total_revenue"),
        F.col("price_min").cast("double").alias("min_item_price"),
        F.col("price_max").cast("double").alias("max_item_price"),
        ratio(F.col("qty_sum") * k, F.col("qty_n") * k).alias("avg_quantity"),
    ]


def product_sales(transactions: DataFrame, products: DataFrame, season: str = "Summer") -> DataFrame:
    """Sales count, revenue, price range and mean quantity per product of one season that sold.

    ``season`` is matched exactly (case-sensitive, untrimmed). Every booking
    line counts, failed payments included.
    """
    return sales_of_measures(line_measures_by_product(transactions), products, season)


def sales_of_measures(lines: DataFrame, products: DataFrame, season: str = "Summer") -> DataFrame:
    """``product_sales`` from the measures of all booking lines by product."""
    listings = (products.where(F.col("season") == F.lit(season))
                .groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("k"),
                     F.min("article_type").alias("article_type"),
                     F.min("product_display_name").alias("name")))
    return (lines.join(listings, "product_id")
            .select("product_id", *sales_columns(F.col("k")), "article_type", "name"))


def product_sales_by_season(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """The product sales measures for every season value at once.

    Seasons are grouped exactly as written, null forming its own group.
    """
    listings = (products.groupBy("season", "product_id")
                .agg(F.count(F.lit(1)).alias("k"),
                     F.min("article_type").alias("article_type"),
                     F.min("product_display_name").alias("name")))
    lines = line_measures_by_product(transactions)
    return (lines.join(listings, "product_id")
            .select("season", "product_id", *sales_columns(F.col("k")), "article_type", "name"))


# --------------------------------------------------------------------------
# customer orders
# --------------------------------------------------------------------------

def customer_orders(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: line count, spend, first and last order, city, mean order interval.

    ``avg_order_interval_hours`` divides the span between the first and last
    order (in whole epoch seconds) by the number of lines, so one line gives 0.
    """
    return orders_of_measures(line_measures_by_customer(transactions), customers)


def line_measures_by_customer(transactions: DataFrame) -> DataFrame:
    """Per customer_id: the additive pieces of the order measures."""
    return (transactions.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count("product_id").alias("with_product"),
                 F.sum("total_amount").alias("amount_sum"),
                 F.min("transaction_date").alias("first_order_date"),
                 F.max("transaction_date").alias("last_order_date")))


def orders_of_measures(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_orders`` from the measures of all booking lines by customer."""
    people = (customers.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("k"), F.min("city").alias("city")))
    orders = F.col("n") * F.col("k")
    span = epoch_second("last_order_date") - epoch_second("first_order_date")
    return (lines.join(people, "customer_id")
            .select("customer_id",
                    orders.alias("total_orders"),
                    (F.col("with_product") * F.col("k")).alias("total_products"),
                    (F.col("amount_sum") * F.col("k")).cast("double").alias("total_spent"),
                    "first_order_date", "last_order_date", "city",
                    (span / orders / F.lit(3600)).alias("avg_order_interval_hours")))


# --------------------------------------------------------------------------
# sessions and engagement
# --------------------------------------------------------------------------

def session_duration(events: DataFrame) -> DataFrame:
    """Seconds from each session's first event to its last, over all traffic sources.

    Both ends are floored to whole epoch seconds before subtracting; times that
    do not parse are ignored; null when none parse. Null session_id is a group.
    """
    second = epoch_second(parse_event_time("event_time"))
    return (events.groupBy("session_id")
            .agg((F.max(second) - F.min(second)).alias("session_duration")))


def session_mobile_stats(events: DataFrame, traffic_source: str = "MOBILE",
                         quantity_col: str = "cart_quantity") -> DataFrame:
    """Per session: duration over all events, and additive stats of its rows from one source.

    Rows of other sources add nothing (their conditional terms are null, not
    0), so ``added``/``booked`` are null only when every row of the source is
    such an event with a null quantity.
    """
    mobile = F.col("traffic_source") == F.lit(traffic_source)
    qty = F.col(quantity_col).cast("long")
    second = epoch_second(parse_event_time("event_time"))

    def on_source(expr):
        return F.when(mobile, expr)

    return (events.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg((F.max(second) - F.min(second)).alias("session_duration"),
                 F.count_if(mobile).alias("mobile_events"),
                 F.count_if(mobile & (F.col("event_name") == "CLICK")).alias("clicks"),
                 F.sum(on_source(qty)).alias("quantity_sum"),
                 F.count(on_source(qty)).alias("quantity_count"),
                 F.sum(on_source(F.when(F.col("event_name") == "ADD_TO_CART", qty).otherwise(0)))
                  .alias("added"),
                 F.sum(on_source(F.when(F.col("event_name") == "BOOKING", qty).otherwise(0)))
                  .alias("booked")))


def customer_engagement(events: DataFrame, transactions: DataFrame, customers: DataFrame,
                        traffic_source: str = "MOBILE") -> DataFrame:
    """Per customer: event rows, mean session time, clicks, cart and booked quantities.

    The measures are those of the many-to-many join of booking lines to the
    events of their session, joined to customers and to session durations and
    kept for one traffic source. A session with t lines and m matching events
    yields t*m rows, which is what ``total_sessions`` counts. The join is never
    built: sessions are summarised once, lines are counted per (session,
    customer), customers per id, and the weighted sums give the same numbers.
    """
    sessions = (session_mobile_stats(events, traffic_source)
                .where(F.col("mobile_events") > 0))
    line_weights = (transactions
                    .where(F.col("session_id").isNotNull() & F.col("customer_id").isNotNull())
                    .groupBy("session_id", "customer_id")
                    .agg(F.count(F.lit(1)).alias("lines")))
    listings = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("listings"))
    w = F.col("lines") * F.col("listings")
    has_duration = F.col("session_duration").isNotNull()
    rows = w * F.col("mobile_events")
    per_customer = (line_weights.join(listings, "customer_id")
                    .join(sessions, "session_id")
                    .groupBy("customer_id")
                    .agg(F.sum(rows).alias("total_sessions"),
                         F.sum(F.when(has_duration, rows.cast("decimal(20,0)") * F.col("session_duration")))
                         .alias("duration_sum"),
                         F.sum(F.when(has_duration, rows)).alias("duration_n"),
                         F.sum(w * F.col("clicks")).alias("total_clicks"),
                         F.sum(w * F.col("quantity_sum")).alias("qty_sum"),
                         F.sum(w * F.col("quantity_count")).alias("qty_n"),
                         F.sum(w * F.col("added")).alias("total_added_to_cart"),
                         F.sum(w * F.col("booked")).alias("total_booked")))
    return per_customer.select(
        "customer_id", "total_sessions",
        ratio(F.col("duration_sum"), F.col("duration_n")).alias("avg_session_time_seconds"),
        "total_clicks",
        ratio(F.col("qty_sum"), F.col("qty_n")).alias("avg_quantity_per_session"),
        "total_added_to_cart", "total_booked",
        (F.col("total_added_to_cart") - F.col("total_booked")).alias("abandoned_carts"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables) stating each result directly,
# with the fan-out joins written out.
# --------------------------------------------------------------------------

GOLD_PRODUCT_SALES_SQL = """
SELECT t.product_id, count(*) AS total_sales_count,
       CAST(sum(t.total_amount) AS DOUBLE) / count(t.total_amount) AS avg_order_value,
       CAST(sum(t.total_amount) AS DOUBLE) AS total_revenue,
       CAST(min(t.item_price) AS DOUBLE) AS min_item_price,
       CAST(max(t.item_price) AS DOUBLE) AS max_item_price,
       CAST(sum(t.quantity) AS DOUBLE) / count(t.quantity) AS avg_quantity,
       min(p.articleType) AS article_type,
       min(p.productDisplayName) AS name
FROM shop_transactions t JOIN shop_products p ON t.product_id = p.id
WHERE p.season = 'Summer'
GROUP BY t.product_id
"""

PRODUCT_SALES_BY_SEASON_SQL = """
SELECT p.season, t.product_id, count(*) AS total_sales_count,
       CAST(sum(t.total_amount) AS DOUBLE) / count(t.total_amount) AS avg_order_value,
       CAST(sum(t.total_amount) AS DOUBLE) AS total_revenue,
       CAST(min(t.item_price) AS DOUBLE) AS min_item_price,
       CAST(max(t.item_price) AS DOUBLE) AS max_item_price,
       CAST(sum(t.quantity) AS DOUBLE) / count(t.quantity) AS avg_quantity,
       min(p.articleType) AS article_type,
       min(p.productDisplayName) AS name
FROM shop_transactions t JOIN shop_products p ON t.product_id = p.id
GROUP BY p.season, t.product_id
"""

GOLD_CUSTOMER_ORDERS_SQL = """
SELECT t.customer_id, count(*) AS total_orders, count(t.product_id) AS total_products,
       CAST(sum(t.total_amount) AS DOUBLE) AS total_spent,
       min(t.created_at) AS first_order_date, max(t.created_at) AS last_order_date,
       min(c.home_location) AS city,
       (CAST(epoch_us(max(t.created_at)) // 1000000 AS BIGINT)
        - CAST(epoch_us(min(t.created_at)) // 1000000 AS BIGINT)) / count(*) / 3600 AS avg_order_interval_hours
FROM shop_transactions t JOIN shop_customers c ON t.customer_id = c.customer_id
GROUP BY t.customer_id
"""

SESSION_DURATION_SQL = f"""
WITH ev AS (SELECT session_id, {EVENT_TS_SQL} AS ts FROM shop_click_events)
SELECT session_id,
       CAST(epoch_us(max(ts)) // 1000000 AS BIGINT) - CAST(epoch_us(min(ts)) // 1000000 AS BIGINT)
           AS session_duration
FROM ev GROUP BY session_id
"""

GOLD_CUSTOMER_ENGAGEMENT_SQL = f"""
WITH ev AS (SELECT session_id, event_name, traffic_source, quantity AS cart_quantity,
                   {EVENT_TS_SQL} AS ts
            FROM shop_click_events),
     d AS (SELECT session_id,
                  CAST(epoch_us(max(ts)) // 1000000 AS BIGINT)
                  - CAST(epoch_us(min(ts)) // 1000000 AS BIGINT) AS session_duration
           FROM ev GROUP BY session_id),
     j AS (SELECT c.customer_id, e.event_name, e.cart_quantity, d.session_duration, e.session_id
           FROM shop_transactions t
           JOIN ev e ON t.session_id = e.session_id
           JOIN shop_customers c ON t.customer_id = c.customer_id
           JOIN d ON d.session_id = t.session_id
           WHERE e.traffic_source = 'MOBILE')
SELECT customer_id, total_sessions, avg_session_time_seconds, total_clicks, avg_quantity_per_session,
       total_added_to_cart, total_booked, total_added_to_cart - total_booked AS abandoned_carts
FROM (SELECT customer_id, count(session_id) AS total_sessions,
             CAST(sum(session_duration) AS DOUBLE) / count(session_duration) AS avg_session_time_seconds,
             count(CASE WHEN event_name = 'CLICK' THEN 1 END) AS total_clicks,
             CAST(sum(cart_quantity) AS DOUBLE) / count(cart_quantity) AS avg_quantity_per_session,
             CAST(sum(CASE WHEN event_name = 'ADD_TO_CART' THEN cart_quantity ELSE 0 END) AS BIGINT)
                 AS total_added_to_cart,
             CAST(sum(CASE WHEN event_name = 'BOOKING' THEN cart_quantity ELSE 0 END) AS BIGINT)
                 AS total_booked
      FROM j GROUP BY customer_id) g
"""
