"""Sales and customer analytics over booking lines, products and customers.

Line revenue is quantity * item_price in exact decimals. Joins to the
product or customer dimension multiply a line by the number of listings of
its key; where possible the line side is aggregated per key before the join
so the shuffle carries one row per key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import trimmed
from vitrine.operators.quality import failed, paid, transaction_dedupe
from vitrine.operators.sequences import time_bucket, top_k_per_group, with_predecessor
from vitrine.session import materialize

REVENUE = "decimal(38,2)"


def line_revenue():
    """quantity * item_price as an exact decimal."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("item_price")


def _utc_date(c: str):
    return F.to_date(F.col(c))


# --------------------------------------------------------------------------
# product views of sales
# --------------------------------------------------------------------------

def product_monthly_sales(transactions: DataFrame) -> DataFrame:
    """Units and line revenue per product per UTC calendar month, from de-duplicated paid lines."""
    lines = (transaction_dedupe(transactions)
             .where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull() & paid()))
    return (lines.groupBy("product_id", F.trunc(_utc_date("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(line_revenue()).cast(REVENUE).alias("revenue")))


def _lines_per_product(transactions: DataFrame) -> DataFrame:
    """Per product_id: line count, units and exact line revenue."""
    return (transactions.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(line_revenue()).alias("revenue")))


def category_season_pivot(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Units per master category, one column per season (trimmed, any case), plus 'other'."""
    season = F.lower(F.trim(F.col("season")))
    listings = products.select(F.col("id").alias("product_id"), F.col("masterCategory").alias("master_category"),
                               season.alias("season_key"))
    joined = _lines_per_product(transactions).join(listings, "product_id")

    def units_of(name):
        return F.coalesce(F.sum(F.when(F.col("season_key") == name, F.col("units"))), F.lit(0)).cast("long")

    known = F.col("season_key").isin("summer", "fall", "winter", "spring")
    return (joined.groupBy("master_category")
            .agg(units_of("summer").alias("summer"), units_of("fall").alias("fall"),
                 units_of("winter").alias("winter"), units_of("spring").alias("spring"),
                 F.coalesce(F.sum(F.when(~known | F.col("season_key").isNull(), F.col("units"))),
                            F.lit(0)).cast("long").alias("other")))


def revenue_cube(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue over all combinations of gender, master category and season, with subtotals.

    Lines are reduced per product, joined to listings, reduced again per
    (gender, category, season), and only that small table is expanded into
    the eight grouping sets.
    """
    listings = products.select(F.col("id").alias("product_id"), "gender",
                               F.col("masterCategory").alias("master_category"), "season")
    cells = (_lines_per_product(transactions).join(listings, "product_id")
             .groupBy("gender", "master_category", "season")
             .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")))
    return (cells.cube("gender", "master_category", "season")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.sum("n").alias("line_count"),
                 F.sum("revenue").cast(REVENUE).alias("revenue"))
            .select("gender", "master_category", "season", "grouping_level", "line_count", "revenue"))


def top_products_per_category(transactions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest paid line revenue in each master category."""
    revenue = (transaction_dedupe(transactions).where(paid() & F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.sum(line_revenue()).cast(REVENUE).alias("revenue")))
    category = (products.where(F.col("masterCategory").isNotNull())
                .groupBy(F.col("id").alias("product_id"))
                .agg(F.min("masterCategory").alias("master_category")))
    ranked = top_k_per_group(revenue.join(category, "product_id"), ["master_category"],
                             [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k,
                             salt_of=F.xxhash64("product_id"))
    return ranked.select("master_category", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")


def approx_price_quantiles(transactions: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price of paid lines per master category.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is partial and its memory is bounded by ``accuracy``; a
    returned value's rank is within about lines / accuracy of the exact one.
    """
    lines = transaction_dedupe(transactions).where(paid()).select("product_id", "item_price")
    listings = products.select(F.col("id").alias("product_id"), F.col("masterCategory").alias("master_category"))
    q = F.percentile_approx("item_price", [0.5, 0.9, 0.99], accuracy)
    return (lines.join(listings, "product_id")
            .groupBy("master_category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("master_category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --------------------------------------------------------------------------
# bookings
# --------------------------------------------------------------------------

def paid_bookings(transactions: DataFrame) -> DataFrame:
    """One row per paid (customer_id, booking_id): time = earliest paid line, value = greatest total."""
    return (transactions.where(F.col("customer_id").isNotNull() & paid())
            .groupBy("customer_id", "booking_id")
            .agg(F.min("created_at").alias("booked_at"), F.max("total_amount").alias("value")))


def customer_rfm(transactions: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Recency (days), frequency and monetary value of each customer with paid bookings."""
    return (paid_bookings(transactions).groupBy("customer_id")
            .agg(F.max("booked_at").alias("last_booking_at"), F.min("booked_at").alias("first_booking_at"),
                 F.count(F.lit(1)).alias("frequency"), F.sum("value").cast(REVENUE).alias("monetary"))
            .select("customer_id",
                    F.datediff(F.lit(as_of).cast("date"), _utc_date("last_booking_at")).cast("int")
                    .alias("recency_days"),
                    "frequency", "monetary", "first_booking_at", "last_booking_at"))


def customer_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Per month of first paid booking: customers booking again in each later month.

    Paid bookings are reduced to distinct (customer, month) first; the cohort
    month is then a window minimum over a customer's months (at most one row
    per month, so even a very active customer is a small window), and a
    cohort's size is its number of customers active at offset 0.
    """
    months = (paid_bookings(transactions).where(F.col("booked_at").isNotNull())
              .select("customer_id", F.trunc(_utc_date("booked_at"), "month").alias("month")).distinct())
    offsets = (months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
               .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int")))
    active = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "month_offset", "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def customer_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Paid booking value per cohort and month since the first paid booking, with the running value per customer.

    Cohorts and months are as in the retention report; a booking's value is
    its greatest total_amount. cumulative_value_per_customer adds up the
    cohort's value up to that offset and divides by the cohort size, so
    cohorts of different sizes compare by value rather than by counts.
    """
    bookings = (paid_bookings(transactions).where(F.col("booked_at").isNotNull())
                .withColumn("month", F.trunc(_utc_date("booked_at"), "month")))
    per_month = (bookings.groupBy("customer_id", "month").agg(F.sum("value").alias("value"))
                 .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
                 .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int")))
    cells = (per_month.groupBy("cohort_month", "month_offset")
             .agg(F.count(F.lit(1)).alias("_active"), F.sum("value").alias("value")))
    cohort = Window.partitionBy("cohort_month")
    running = cohort.orderBy("month_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.max(F.when(F.col("month_offset") == 0, F.col("_active"))).over(cohort)
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "month_offset", "cohort_size",
                    F.col("value").cast(REVENUE).alias("value"),
                    (F.sum("value").over(running).cast("double") / F.col("cohort_size"))
                    .alias("cumulative_value_per_customer")))


def payment_failure_rate(transactions: DataFrame) -> DataFrame:
    """Share of bookings whose payment failed, per payment method."""
    bookings = (transactions.groupBy("booking_id")
                .agg(F.min("payment_method").alias("payment_method"),
                     F.coalesce(F.bool_or(failed()), F.lit(False)).alias("failed")))
    return (bookings.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if("failed").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("bookings")))


def promo_code_usage(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Per promo code: in-app applications, redeemed bookings and total discount."""
    applications = (events.where((F.col("event_name") == "ADD_PROMO") & F.col("promo_code").isNotNull())
                    .groupBy("promo_code").agg(F.count_distinct("event_id").alias("applications")))
    redemptions = (transactions.where(F.col("promo_code").isNotNull())
                   .groupBy("promo_code", "booking_id").agg(F.max("promo_amount").alias("discount"))
                   .groupBy("promo_code")
                   .agg(F.count(F.lit(1)).alias("redemptions"),
                        F.sum("discount").cast(REVENUE).alias("discount_total")))
    return (applications.join(redemptions, "promo_code", "full")
            .select("promo_code", F.coalesce("applications", F.lit(0)).alias("applications"),
                    F.coalesce("redemptions", F.lit(0)).alias("redemptions"), "discount_total"))


def basket_size_distribution(transactions: DataFrame) -> DataFrame:
    """Number of bookings by how many distinct products they contain."""
    sizes = (transactions.groupBy("booking_id")
             .agg(F.count_distinct("product_id").alias("basket_size")))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("bookings"))


def repeat_purchase_gaps(transactions: DataFrame, bucket_seconds: int = 86_400 * 7) -> DataFrame:
    """Each customer booking with the previous booking and the hours since it.

    Ordering is per customer; a very active customer's bookings are split into
    time buckets so no single task has to sort all of them.
    """
    bookings = (transactions.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
                .groupBy("customer_id", "booking_id").agg(F.min("created_at").alias("booked_at")))
    with_prev = with_predecessor(bookings, ["customer_id"], ["booked_at", "booking_id"],
                                 ["booking_id", "booked_at"], time_bucket("booked_at", bucket_seconds))
    gap = (F.unix_micros("booked_at") - F.unix_micros("prev_booked_at")) / F.lit(3_600_000_000)
    return with_prev.select("customer_id", "booking_id", "booked_at", "prev_booking_id",
                            gap.alias("gap_hours"))


def shipment_geo_grid(transactions: DataFrame) -> DataFrame:
    """Bookings and their value per one-degree cell of shipment location."""
    bookings = (transactions.groupBy("booking_id")
                .agg(F.min("shipment_location_lat").alias("lat"), F.min("shipment_location_long").alias("lon"),
                     F.max("total_amount").alias("value"))
                .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return (bookings.groupBy(F.floor("lat").cast("int").alias("lat_cell"),
                             F.floor("lon").cast("int").alias("long_cell"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("value").cast(REVENUE).alias("value_total")))


def co_purchased_pairs(transactions: DataFrame, min_bookings: int = 1) -> DataFrame:
    """Unordered pairs of different products bought in the same booking, with the booking count.

    The pairs of a booking are the output itself; bookings hold a handful of
    products, and the self-join is keyed by booking, whose rows are few.
    """
    return _pairs_of(_booking_items(transactions), min_bookings)


def _booking_items(transactions: DataFrame) -> DataFrame:
    """Distinct (booking_id, product_id) with a product."""
    return (transactions.where(F.col("product_id").isNotNull())
            .select("booking_id", "product_id").distinct())


def _pairs_of(items: DataFrame, min_bookings: int) -> DataFrame:
    a = items.select("booking_id", F.col("product_id").alias("product_a"))
    b = items.select("booking_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "booking_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("bookings"))
            .where(F.col("bookings") >= min_bookings))


def co_purchase_lift(transactions: DataFrame, min_bookings: int = 2) -> DataFrame:
    """Co-purchased pairs with lift: how much more often they share a booking than chance predicts.

    lift = bookings(a, b) * bookings / (bookings(a) * bookings(b)), over all
    bookings with at least one product; pairs shared by fewer than
    ``min_bookings`` bookings are left out. The distinct booking items are
    written once, since the pairs, the per-product counts and the total all
    read them.
    """
    items = materialize(_booking_items(transactions), "booking-items")
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.select(F.count_distinct("booking_id")).scalar()
    pairs = _pairs_of(items, min_bookings)
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("bookings_a"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("bookings_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "bookings", "bookings_a", "bookings_b",
                    (F.col("bookings").cast("double") * total
                     / (F.col("bookings_a").cast("double") * F.col("bookings_b"))).alias("lift")))


# --------------------------------------------------------------------------
# customers
# --------------------------------------------------------------------------

def _lines_per_customer(transactions: DataFrame) -> DataFrame:
    return (transactions.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("revenue")))


def customer_city_revenue_rollup(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Line revenue by country and normalised city, with country subtotals and a grand total."""
    people = customers.select("customer_id", F.col("home_country").alias("country"),
                              F.lower(trimmed(F.col("home_location"))).alias("city"))
    per_customer = (_lines_per_customer(transactions).join(people, "customer_id")
                    .groupBy("country", "city", "customer_id")
                    .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")))
    return (per_customer.rollup("country", "city")
            .agg((F.grouping("country") + F.grouping("city")).cast("int").alias("level"),
                 F.sum("n").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue"),
                 F.count_distinct("customer_id").alias("customers"))
            .select("country", "city", "level", "lines", "revenue", "customers"))


def age_band(age):
    """Age band label of a whole-years age."""
    return (F.when(age < 18, "<18").when(age <= 24, "18-24").when(age <= 34, "25-34")
            .when(age <= 44, "35-44").when(age <= 54, "45-54").otherwise("55+"))


def customer_age_band_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Line revenue and buyers by the customer's age band on the day of purchase."""
    per_day = (transactions.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("customer_id", _utc_date("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("revenue")))
    people = customers.select("customer_id", "birthdate")
    day, born = F.col("day"), F.col("birthdate")
    not_yet = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(born) * 100 + F.dayofmonth(born))
    age = F.year(day) - F.year(born) - F.when(not_yet, 1).otherwise(0)
    band = F.when(born.isNull() | (born < F.lit("1910-01-01").cast("date")), "unknown").otherwise(age_band(age))
    return (per_day.join(people, "customer_id")
            .groupBy(band.alias("age_band"))
            .agg(F.sum("n").alias("lines"), F.sum("revenue").cast(REVENUE).alias("revenue"),
                 F.count_distinct("customer_id").alias("buyers")))


def repeat_customer_share(transactions: DataFrame) -> DataFrame:
    """Per month, the share of paid bookings by customers who had booked before.

    A booking counts as repeated if one of its customers has an earlier paid one,
    so only each customer's first booking time is needed, not their history.
    """
    lines = transactions.where(paid())
    bookings = (lines.groupBy("booking_id").agg(F.min("created_at").alias("booked_at"))
                .where(F.col("booked_at").isNotNull()))
    made_by = (lines.where(F.col("customer_id").isNotNull()).select("booking_id", "customer_id").distinct()
               .join(bookings, "booking_id"))
    first = made_by.groupBy("customer_id").agg(F.min("booked_at").alias("first_at"))
    repeated = (made_by.join(first, "customer_id").where(F.col("first_at") < F.col("booked_at"))
                .select("booking_id", F.lit(True).alias("repeated")).distinct())
    return (bookings.join(repeated, "booking_id", "left")
            .groupBy(F.trunc("booked_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.count("repeated").alias("repeat_bookings"))
            .withColumn("repeat_share", F.col("repeat_bookings") / F.col("bookings")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables).
# --------------------------------------------------------------------------

_PAID_SQL = "lower(trim(payment_status)) = 'success'"

PRODUCT_MONTHLY_SALES_SQL = f"""
SELECT product_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * item_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_transactions)
WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND {_PAID_SQL}
GROUP BY 1, 2
"""

CATEGORY_SEASON_PIVOT_SQL = """
WITH j AS (SELECT p.masterCategory AS master_category, lower(trim(p.season)) AS s, t.quantity
           FROM shop_transactions t JOIN shop_products p ON t.product_id = p.id)
SELECT master_category,
       CAST(coalesce(sum(quantity) FILTER (WHERE s = 'summer'), 0) AS BIGINT) AS summer,
       CAST(coalesce(sum(quantity) FILTER (WHERE s = 'fall'), 0) AS BIGINT) AS fall,
       CAST(coalesce(sum(quantity) FILTER (WHERE s = 'winter'), 0) AS BIGINT) AS winter,
       CAST(coalesce(sum(quantity) FILTER (WHERE s = 'spring'), 0) AS BIGINT) AS spring,
       CAST(coalesce(sum(quantity) FILTER (WHERE s IS NULL OR s NOT IN ('summer', 'fall', 'winter', 'spring')), 0)
            AS BIGINT) AS other
FROM j GROUP BY master_category
"""

REVENUE_CUBE_SQL = """
SELECT p.gender, p.masterCategory AS master_category, p.season,
       CAST(grouping(p.gender, p.masterCategory, p.season) AS INTEGER) AS grouping_level,
       count(*) AS line_count, CAST(sum(t.quantity * t.item_price) AS DECIMAL(38,2)) AS revenue
FROM shop_transactions t JOIN shop_products p ON t.product_id = p.id
GROUP BY CUBE (p.gender, p.masterCategory, p.season)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH rev AS (SELECT product_id, CAST(sum(quantity * item_price) AS DECIMAL(38,2)) AS revenue
             FROM (SELECT DISTINCT * FROM shop_transactions)
             WHERE {_PAID_SQL} AND product_id IS NOT NULL GROUP BY product_id),
     cat AS (SELECT id AS product_id, min(masterCategory) AS master_category
             FROM shop_products WHERE masterCategory IS NOT NULL GROUP BY id),
     ranked AS (SELECT c.master_category, r.product_id, r.revenue,
                       row_number() OVER (PARTITION BY c.master_category
                                          ORDER BY r.revenue DESC NULLS LAST, r.product_id) AS rank
                FROM rev r JOIN cat c USING (product_id))
SELECT master_category, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM ranked WHERE rank <= 10
"""

_PAID_BOOKINGS_SQL = f"""
paid AS (SELECT customer_id, booking_id, min(created_at) AS booked_at, max(total_amount) AS value
         FROM shop_transactions WHERE customer_id IS NOT NULL AND {_PAID_SQL}
         GROUP BY customer_id, booking_id)
"""

CUSTOMER_RFM_SQL = f"""
WITH {_PAID_BOOKINGS_SQL}
SELECT customer_id, CAST(DATE '2024-01-01' - CAST(timezone('UTC', max(booked_at)) AS DATE) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(value) AS DECIMAL(38,2)) AS monetary,
       min(booked_at) AS first_booking_at, max(booked_at) AS last_booking_at
FROM paid GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_PAID_BOOKINGS_SQL},
     b AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month
           FROM paid WHERE booked_at IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM b GROUP BY customer_id),
     a AS (SELECT DISTINCT c.cohort_month, b.customer_id,
                  CAST(datediff('month', c.cohort_month, b.month) AS INTEGER) AS month_offset
           FROM b JOIN c USING (customer_id)),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT a.cohort_month, a.month_offset, count(*) AS active, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN s USING (cohort_month) GROUP BY a.cohort_month, a.month_offset
"""

PAYMENT_FAILURE_RATE_SQL = """
WITH b AS (SELECT booking_id, min(payment_method) AS payment_method,
                  coalesce(bool_or(lower(trim(payment_status)) = 'failed'), false) AS failed
           FROM shop_transactions GROUP BY booking_id)
SELECT payment_method, count(*) AS bookings, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE failed) / count(*) AS failure_rate
FROM b GROUP BY payment_method
"""

PROMO_CODE_USAGE_SQL = """
WITH a AS (SELECT promo_code, count(DISTINCT event_id) AS applications FROM shop_click_events
           WHERE event_name = 'ADD_PROMO' AND promo_code IS NOT NULL GROUP BY promo_code),
     r AS (SELECT promo_code, count(*) AS redemptions, CAST(sum(discount) AS DECIMAL(38,2)) AS discount_total
           FROM (SELECT promo_code, booking_id, max(promo_amount) AS discount FROM shop_transactions
                 WHERE promo_code IS NOT NULL GROUP BY promo_code, booking_id)
           GROUP BY promo_code)
SELECT coalesce(a.promo_code, r.promo_code) AS promo_code, coalesce(a.applications, 0) AS applications,
       coalesce(r.redemptions, 0) AS redemptions, r.discount_total
FROM a FULL JOIN r ON a.promo_code = r.promo_code
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, count(*) AS bookings
FROM (SELECT booking_id, count(DISTINCT product_id) AS basket_size FROM shop_transactions GROUP BY booking_id)
GROUP BY basket_size
"""

REPEAT_PURCHASE_GAPS_SQL = """
WITH b AS (SELECT customer_id, booking_id, min(created_at) AS booked_at FROM shop_transactions
           WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY customer_id, booking_id),
     o AS (SELECT *, lag(booking_id) OVER w AS prev_booking_id, lag(booked_at) OVER w AS prev_at
           FROM b WINDOW w AS (PARTITION BY customer_id ORDER BY booked_at, booking_id))
SELECT customer_id, booking_id, booked_at, prev_booking_id,
       (epoch_us(booked_at) - epoch_us(prev_at)) / 3600000000 AS gap_hours
FROM o
"""

SHIPMENT_GEO_GRID_SQL = """
WITH b AS (SELECT booking_id, min(shipment_location_lat) AS lat, min(shipment_location_long) AS lon,
                  max(total_amount) AS value
           FROM shop_transactions GROUP BY booking_id)
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS long_cell, count(*) AS bookings,
       CAST(sum(value) AS DECIMAL(38,2)) AS value_total
FROM b WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

CO_PURCHASED_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT booking_id, product_id FROM shop_transactions WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS bookings
FROM i a JOIN i b ON a.booking_id = b.booking_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

CUSTOMER_CITY_REVENUE_ROLLUP_SQL = r"""
WITH j AS (SELECT c.home_country AS country, lower(regexp_replace(c.home_location, '^\s+|\s+$', '', 'g')) AS city, t.customer_id,
                  t.quantity * t.item_price AS rev
           FROM shop_transactions t JOIN shop_customers c ON t.customer_id = c.customer_id)
SELECT country, city, CAST(grouping(country) + grouping(city) AS INTEGER) AS level, count(*) AS lines,
       CAST(sum(rev) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM j GROUP BY ROLLUP (country, city)
"""

CUSTOMER_AGE_BAND_SPEND_SQL = """
WITH j AS (SELECT t.customer_id, CAST(timezone('UTC', t.created_at) AS DATE) AS d, c.birthdate AS b,
                  t.quantity * t.item_price AS rev
           FROM shop_transactions t JOIN shop_customers c ON t.customer_id = c.customer_id
           WHERE t.created_at IS NOT NULL),
     a AS (SELECT *, year(d) - year(b)
                     - CASE WHEN month(d) * 100 + day(d) < month(b) * 100 + day(b) THEN 1 ELSE 0 END AS age
           FROM j)
SELECT CASE WHEN b IS NULL OR b < DATE '1910-01-01' THEN 'unknown'
            WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' ELSE '55+' END AS age_band,
       count(*) AS lines, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id) AS buyers
FROM a GROUP BY 1
"""

CO_PURCHASE_LIFT_SQL = """
WITH i AS (SELECT DISTINCT booking_id, product_id FROM shop_transactions WHERE product_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
     p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS bookings
           FROM i a JOIN i b ON a.booking_id = b.booking_id AND a.product_id < b.product_id
           GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product_a, p.product_b, p.bookings, na.n AS bookings_a, nb.n AS bookings_b,
       CAST(p.bookings AS DOUBLE) * (SELECT count(DISTINCT booking_id) FROM i)
           / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_PAID_BOOKINGS_SQL},
     m AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', booked_at)) AS DATE) AS month,
                  sum(value) AS value
           FROM paid WHERE booked_at IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
     cells AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS month_offset,
                      count(*) AS active, sum(value) AS value
               FROM c GROUP BY 1, 2),
     s AS (SELECT cohort_month, active AS cohort_size FROM cells WHERE month_offset = 0)
SELECT cells.cohort_month, month_offset, cohort_size, CAST(value AS DECIMAL(38,2)) AS value,
       CAST(sum(value) OVER (PARTITION BY cells.cohort_month ORDER BY month_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / cohort_size
           AS cumulative_value_per_customer
FROM cells JOIN s USING (cohort_month)
"""

REPEAT_CUSTOMER_SHARE_SQL = """
WITH lines AS (SELECT * FROM shop_transactions WHERE lower(trim(payment_status)) = 'success'),
     b AS (SELECT booking_id, min(created_at) AS t FROM lines GROUP BY booking_id HAVING min(created_at) IS NOT NULL),
     c AS (SELECT DISTINCT booking_id, customer_id, t FROM lines JOIN b USING (booking_id) WHERE customer_id IS NOT NULL),
     r AS (SELECT DISTINCT later.booking_id FROM c later JOIN c earlier
           ON later.customer_id = earlier.customer_id AND earlier.t < later.t)
SELECT CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, count(*) AS bookings,
       count(r.booking_id) AS repeat_bookings, count(r.booking_id) / count(*) AS repeat_share
FROM b LEFT JOIN r USING (booking_id) GROUP BY 1
"""
