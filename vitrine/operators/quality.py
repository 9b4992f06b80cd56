"""De-duplication and data-quality reports over the source tables.

Duplicates are found by grouping, never by pairing rows: whole-row groups
first (partial aggregation collapses copies before the shuffle), then a
second, much smaller aggregation per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paid(status_col: str = "payment_status"):
    """Payment status that, trimmed, equals 'success' in any case."""
    return F.lower(F.trim(F.col(status_col))) == F.lit("success")


def failed(status_col: str = "payment_status"):
    """Payment status that, trimmed, equals 'failed' in any case."""
    return F.lower(F.trim(F.col(status_col))) == F.lit("failed")


def transaction_dedupe(transactions: DataFrame) -> DataFrame:
    """One row per distinct booking line (all columns equal, null equal to null)."""
    return transactions.dropDuplicates()


def click_event_dedupe(events: DataFrame) -> DataFrame:
    """One row per event_id: the first delivery by received_at; event_id comes first.

    Rows tied on (event_id, received_at) are copies, so each column can be
    taken from the earliest delivery by itself. A report that goes on with a
    few columns then reads, shuffles and sorts only those. Deliveries without
    received_at come last.
    """
    arrival = F.coalesce("received_at", F.lit("9999-12-31").cast("timestamp"))
    return events.groupBy("event_id").agg(*[
        F.min("received_at").alias(c) if c == "received_at" else F.min_by(c, arrival).alias(c)
        for c in events.columns if c != "event_id"])


def customer_duplicate_report(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more rows, their row count and distinct versions."""
    versions = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("row_count") >= 2)
            .select("customer_id", "row_count", "versions", (F.col("versions") > 1).alias("conflicting")))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: deliveries, distinct versions, arrival spread."""
    versions = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("event_id")
            .agg(F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("deliveries") >= 2))


def orphan_booking_lines(transactions: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Booking lines whose customer or product is null or unknown, with both reasons."""
    known_customers = customers.select("customer_id").distinct().withColumn("customer_known", F.lit(True))
    known_products = (products.select(F.col("id").alias("product_id")).distinct()
                      .withColumn("product_known", F.lit(True)))
    flagged = (transactions.select("booking_id", "customer_id", "product_id", "created_at")
               .join(known_customers, "customer_id", "left")
               .join(known_products, "product_id", "left"))
    customer_missing = F.col("customer_known").isNull()
    product_missing = F.col("product_known").isNull()
    return (flagged.where(customer_missing | product_missing)
            .select("booking_id", "customer_id", "product_id", "created_at",
                    customer_missing.alias("customer_missing"), product_missing.alias("product_missing")))


def booking_total_check(transactions: DataFrame) -> DataFrame:
    """Each booking's stated total against its de-duplicated lines, fee and promo, exactly.

    Copies are collapsed by a whole-row aggregation with map-side partial
    aggregation before the per-booking one, so a large group of re-delivered
    copies never reaches a single task.
    """
    lines = transaction_dedupe(transactions)
    line_value = F.col("quantity").cast("decimal(10,0)") * F.col("item_price")
    computed = (F.sum(line_value) + F.coalesce(F.max("shipment_fee"), F.lit(0))
                - F.coalesce(F.max("promo_amount"), F.lit(0)))
    out = (lines.groupBy("booking_id")
           .agg(F.count(F.lit(1)).alias("line_count"),
                computed.cast("decimal(38,2)").alias("computed_total"),
                F.max("total_amount").alias("stated_total")))
    return out.withColumn("matches", F.col("computed_total") == F.col("stated_total"))


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of every table.

    Each table is unpivoted to (column, value-as-text) and grouped twice:
    first by (column, value), which partial aggregation shrinks to the
    distinct values, then by column. This avoids one distinct-count expansion
    per column.
    """
    parts = []
    for table_name, df in tables.items():
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in df.columns])).alias("cell")
        melted = df.select(F.lit(table_name).alias("table_name"), cells).select("table_name", "cell.*")
        parts.append(melted)
    melted = reduce(DataFrame.unionByName, parts)
    per_value = melted.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("table_name", "column_name")
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
                 F.count("value").alias("distinct_count")))


def products_never_sold(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Catalogue products that no booking line refers to, with listings, least name and season."""
    sold = transactions.select(F.col("product_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return (products.join(sold, "id", "left_anti")
            .groupBy(F.col("id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.min("productDisplayName").alias("name"),
                 F.min("season").alias("season")))


def sessions_without_events(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Booking sessions that have booking lines but no click event at all."""
    seen = events.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    per_session = (transactions.where(F.col("session_id").isNotNull())
                   .groupBy("session_id")
                   .agg(F.count_distinct("booking_id").alias("bookings"),
                        F.count(F.lit(1)).alias("lines"),
                        F.min("customer_id").alias("customer_id")))
    return per_session.join(seen, "session_id", "left_anti")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables).
# --------------------------------------------------------------------------

TRANSACTION_DEDUPE_SQL = "SELECT DISTINCT * FROM shop_transactions"

CLICK_EVENT_DEDUPE_SQL = """
SELECT event_id, session_id, event_name, event_time, traffic_source, product_id, quantity, item_price,
       payment_status, search_keywords, promo_code, promo_amount, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM shop_click_events)
WHERE rn = 1
"""

CUSTOMER_DUPLICATE_REPORT_SQL = """
SELECT customer_id, count(*) AS row_count, versions, versions > 1 AS conflicting
FROM shop_customers c
JOIN (SELECT customer_id AS cid, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY 1) v
  ON v.cid = c.customer_id
GROUP BY customer_id, versions
HAVING count(*) >= 2
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT e.event_id, count(*) AS deliveries, any_value(v.versions) AS versions,
       min(e.received_at) AS first_received_at, max(e.received_at) AS last_received_at
FROM shop_click_events e
JOIN (SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_click_events) GROUP BY 1) v
  ON v.event_id = e.event_id
GROUP BY e.event_id
HAVING count(*) >= 2
"""

ORPHAN_BOOKING_LINES_SQL = """
SELECT booking_id, customer_id, product_id, created_at,
       customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers) AS customer_missing,
       product_id IS NULL OR product_id NOT IN (SELECT id FROM shop_products) AS product_missing
FROM shop_transactions
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers)
   OR product_id IS NULL OR product_id NOT IN (SELECT id FROM shop_products)
"""

BOOKING_TOTAL_CHECK_SQL = """
SELECT booking_id, count(*) AS line_count,
       CAST(sum(quantity * item_price) + coalesce(max(shipment_fee), 0) - coalesce(max(promo_amount), 0)
            AS DECIMAL(38,2)) AS computed_total,
       max(total_amount) AS stated_total,
       CAST(sum(quantity * item_price) + coalesce(max(shipment_fee), 0) - coalesce(max(promo_amount), 0)
            AS DECIMAL(38,2)) = max(total_amount) AS matches
FROM (SELECT DISTINCT * FROM shop_transactions)
GROUP BY booking_id
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT id AS product_id, count(*) AS listings, min(productDisplayName) AS name, min(season) AS season
FROM shop_products
WHERE id NOT IN (SELECT product_id FROM shop_transactions WHERE product_id IS NOT NULL)
GROUP BY id
"""

SESSIONS_WITHOUT_EVENTS_SQL = """
SELECT session_id, count(DISTINCT booking_id) AS bookings, count(*) AS lines, min(customer_id) AS customer_id
FROM shop_transactions
WHERE session_id IS NOT NULL
  AND session_id NOT IN (SELECT session_id FROM shop_click_events WHERE session_id IS NOT NULL)
GROUP BY session_id
"""

# Profile of each source table: every column cast to text and unpivoted, nulls kept.
SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name""" for table in ("shop_products", "shop_customers", "shop_transactions", "shop_click_events"))
