"""The history of catalogue listings, and sales credited to the listing in force at the time.

A product's listings change with each supplier feed that names it. The history
has each listing with the dates between which it held, and an as-of join finds
the one that held on a given day. Sales reports built on it don't change when
the catalogue does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.catalog import PRODUCT_COLUMNS
from vitrine.operators.gold import line_measures, sales_columns


def listing_history(products: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Each listing of each product with ``valid_from`` and ``valid_to``, the start of the product's next state.

    A product's first state is the set of its catalogue listings, without a
    start; each day with feed rows begins a new one, the last row of that day.
    States equal to the one before, all columns compared exactly, don't begin
    anything. Only a product's number of states, at most one a day, has to fit
    a task, however many listings or feed rows it has.
    """
    listing = F.struct(*PRODUCT_COLUMNS)
    listed = products.select(*PRODUCT_COLUMNS).distinct()
    first = listed.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(listing).alias("listing")).select(
        "id", F.lit(None).cast("date").alias("valid_from"), F.when(F.col("n") == 1, F.col("listing")).alias("listing"),
        F.lit(True).alias("catalogue"))
    fed = feed_rows.groupBy("id", F.col("feed_date").alias("valid_from")).agg(
        F.max(F.struct("file_name", "line_no", listing.alias("listing"))).alias("last")).select(
        "id", "valid_from", "last.listing", F.lit(False).alias("catalogue"))
    in_order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    # several catalogue listings have no single one to compare with, so what follows them always differs
    same = F.coalesce(F.lag("listing").over(in_order) == F.col("listing"), F.lit(False))
    states = (first.unionByName(fed).withColumn("same", same).where("NOT same")
              .withColumn("valid_to", F.lead("valid_from").over(in_order)))
    from_catalogue = listed.join(states.where("catalogue").select("id", "valid_from", "valid_to"), "id")
    from_feeds = states.where("NOT catalogue").select("listing.*", "valid_from", "valid_to")
    return from_catalogue.select(*PRODUCT_COLUMNS, "valid_from", "valid_to").unionByName(from_feeds)


def in_force(days: DataFrame, history: DataFrame) -> DataFrame:
    """An as-of join: the rows of ``days`` (with ``id`` and ``day``), once for each listing in force on that day.

    Days and the starts of states are put in one order per product, and each day
    takes the start before it. So the work grows with days plus states, where a
    join on date ranges compares each day with every state. Days before a
    product's first state, or of unknown products, have no listing and drop out.
    ``days`` should hold a product's day once: sum up before joining.
    """
    starts = history.select("id", F.col("valid_from").alias("day"), F.struct("valid_from").alias("since")).distinct()
    asked = days.select("id", "day", F.struct(*days.columns).alias("asked"))
    order = Window.partitionBy("id").orderBy(F.col("day").asc_nulls_first(), F.col("asked").isNotNull())
    dated = (starts.unionByName(asked, allowMissingColumns=True)
             .withColumn("since", F.last("since", ignorenulls=True).over(order))
             .where("asked IS NOT NULL AND since IS NOT NULL AND day IS NOT NULL").select("asked.*", "since.valid_from"))
    listings = history.withColumnsRenamed({"id": "_id", "valid_from": "_from"})
    return dated.join(listings, (F.col("id") == F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_from"))).drop("_id", "_from")


def sales_as_booked(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """The product sales measures by season, each booking line credited to the listings in force on its (UTC) date."""
    measures = line_measures()
    daily = (transactions.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy(F.col("product_id").alias("id"), F.to_date("created_at").alias("day")).agg(*measures.values()))
    extremes = {"price_min": F.min, "price_max": F.max}
    names = history.select("id", "valid_from", "valid_to", "season", "articleType", "productDisplayName")
    return (in_force(daily, names).groupBy("season", F.col("id").alias("product_id"))
            .agg(*[extremes.get(name, F.sum)(name).alias(name) for name in measures],
                 F.min("articleType").alias("article_type"), F.min("productDisplayName").alias("name"))
            .select("season", "product_id", *sales_columns(F.lit(1)), "article_type", "name"))


# Reference SQL (DuckDB) for sales as booked, over a table ``listing_history`` and the source tables.
SALES_AS_BOOKED_SQL = """
SELECT h.season, t.product_id, count(*) AS total_sales_count,
       CAST(sum(t.total_amount) AS DOUBLE) / count(t.total_amount) AS avg_order_value,
       CAST(sum(t.total_amount) AS DOUBLE) AS total_revenue,
       CAST(min(t.item_price) AS DOUBLE) AS min_item_price, CAST(max(t.item_price) AS DOUBLE) AS max_item_price,
       CAST(sum(t.quantity) AS DOUBLE) / count(t.quantity) AS avg_quantity,
       min(h.articleType) AS article_type, min(h.productDisplayName) AS name
FROM shop_transactions t JOIN listing_history h ON t.product_id = h.id
 AND (h.valid_from IS NULL OR h.valid_from <= CAST(timezone('UTC', t.created_at) AS DATE))
 AND (h.valid_to IS NULL OR h.valid_to > CAST(timezone('UTC', t.created_at) AS DATE))
WHERE t.created_at IS NOT NULL
GROUP BY h.season, t.product_id
"""
