"""Products to recommend, from what customers with shared purchases bought."""

from __future__ import annotations

from functools import reduce
from math import isqrt
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

#: Scored (customer, product) rows are spread so that a task gets about this many.
ROWS_TO_SCORE = 2_000_000


def most_common(rows: DataFrame, key: str, over: int, most: int) -> list[int]:
    """The values of ``key`` with more than ``over`` rows, the ``most`` commonest at most; 0 if there is none."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > over)
    return [r[0] for r in counts.orderBy(F.col("_n").desc(), key).limit(most).collect()] or [0]


def _product(left: str, right: str, size: int) -> Column:
    """The scalar product of two arrays."""
    return reduce(add, [F.col(left)[i] * F.col(right)[i] for i in range(size)])


def _level(place: Column) -> Column:
    """The least n >= 1 with ``place`` <= 2 ** n."""
    return F.length(F.bin(place - 1))


def _numbered(rows: DataFrame, number: str) -> DataFrame:
    return materialize(rows.withColumn(number, F.monotonically_increasing_id()), number)


def _tastes_and_appeals(bought: DataFrame, customers: list[int], products: list[int]) -> tuple[DataFrame, DataFrame]:
    """(customer_id, purchases, taste) and (product_id, buyers, appeal).

    The scalar product of a taste and an appeal is the support that the product
    gets through the common ``products`` that the customer bought, and through
    other products that they share with the common ``customers``.
    """
    def sums(values: list[Column]) -> Column:
        return F.array(*[F.sum(v) for v in values])

    buys = bought.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.array(*[F.count_if(F.col("product_id") == p) for p in products]).alias("_common"))
    sells = bought.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.array(*[F.count_if(F.col("customer_id") == c) for c in customers]).alias("_to"))
    other = ~F.col("product_id").isin(products)
    shared = (bought.join(sells, "product_id").groupBy("customer_id")
              .agg(sums([F.when(other, F.col("_to")[i]).otherwise(0) for i in range(len(customers))]).alias("_shared")))
    along = (bought.join(buys, "customer_id").groupBy("product_id")
             .agg(sums([F.col("_common")[i] for i in range(len(products))]).alias("_along")))
    return (buys.join(shared, "customer_id").select("customer_id", "purchases", F.concat("_common", "_shared").alias("taste")),
            sells.join(along, "product_id").select("product_id", "buyers", F.concat("_along", "_to").alias("appeal")))


def _first_by_taste(tastes: DataFrame, appeals: DataFrame, products: DataFrame, size: int) -> DataFrame:
    """(taste_no, product_id, buyers, appeal_no): for each taste the 2 ** ``reach`` products with the highest score by it alone.

    Products of one appeal follow each other by buyers for every taste, so
    appeals are ranked by their first product, and only the best are opened.
    """
    def score(buyers: str) -> Column:
        return F.col("support") * F.col("support") / F.col(buyers)

    def first(rows: DataFrame, buyers: str, product: str) -> DataFrame:
        order = Window.partitionBy("taste_no").orderBy(score(buyers).desc(), F.col(product).asc())
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.pow(F.lit(2), "reach")).drop("_rank")

    spread = tastes.repartition(tastes.sparkSession.sparkContext.defaultParallelism)
    matched = (spread.crossJoin(appeals).withColumn("support", _product("taste", "appeal", size)).where(F.col("support") > 0)
               .select("taste_no", "reach", "appeal_no", "support", "first.*"))
    opened = (first(matched, "buyers", "product_id").drop("buyers", "product_id")
              .withColumn("level", F.explode(F.sequence(F.lit(1), "reach"))))
    return (first(opened.join(products, ["appeal_no", "level"]), "buyers", "product_id")
            .select("taste_no", "product_id", "buyers", "appeal_no"))


def product_recommendations(transactions: DataFrame, k: int = 10, rows_per_task: int = 1_000_000, most: int = 16) -> DataFrame:
    """For each buying customer the ``k`` products with the highest score among those they haven't bought.

    A product's support is the number of customers it shares with each product
    the customer bought, added up; its score is the support squared over its
    buyers, so that bestsellers don't crowd out related products.

    Support that comes through a very popular product or a very active customer
    reaches nearly every product for nearly every customer. It is not paired out:
    it depends only on how a customer and a product stand to those few (up to
    ``most`` of each, with so many purchases that their pairs exceed
    ``rows_per_task``). Customers who stand alike share one list of the best
    products by that support alone, long enough to leave ``k`` whatever they
    bought. Only those products, and the ones with other support, are scored.
    """
    bought = materialize(transactions.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                         .select("customer_id", "product_id").distinct(), "bought")
    customers = most_common(bought, "customer_id", isqrt(rows_per_task), most)
    products = most_common(bought, "product_id", isqrt(rows_per_task), most)
    size = len(customers) + len(products)

    tastes, appeals = _tastes_and_appeals(bought, customers, products)
    tastes = materialize(tastes.withColumn("reach", _level(F.col("purchases") + k)), "tastes")
    appeals = materialize(appeals, "appeals")
    taste_groups = _numbered(tastes.select("taste", "reach").distinct(), "taste_no")
    appeal_groups = _numbered(appeals.where(F.exists("appeal", lambda n: n > 0)).groupBy("appeal")
                              .agg(F.min(F.struct("buyers", "product_id")).alias("first")), "appeal_no")
    place = F.row_number().over(Window.partitionBy("appeal_no").orderBy("buyers", "product_id"))
    sold = materialize(appeals.join(appeal_groups, "appeal", "left")
                       .select("product_id", "buyers", "appeal_no", _level(place).alias("level")), "sold")

    by_taste = (tastes.join(taste_groups, ["taste", "reach"])
                .join(_first_by_taste(taste_groups, appeal_groups, sold.where(F.col("appeal_no").isNotNull()), size), "taste_no")
                .select("customer_id", "product_id", F.lit(0).cast("long").alias("both"), "buyers", "appeal_no"))
    links = bought.where(~F.col("product_id").isin(products)).withColumnRenamed("product_id", "other_id")
    both = materialize(links.where(~F.col("customer_id").isin(customers)).join(bought, "customer_id")
                       .where(F.col("product_id") != F.col("other_id"))
                       .groupBy("other_id", "product_id").agg(F.count(F.lit(1)).alias("both")), "both")
    rows = (both.join(sold.select(F.col("product_id").alias("other_id"), "buyers"), "other_id")
            .agg(F.coalesce(F.sum("buyers"), F.lit(0))).first()[0])
    tasks = max(int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_TO_SCORE))
    related = (links.join(both.join(sold, "product_id"), "other_id")
               .select("customer_id", "product_id", "both", "buyers", "appeal_no"))
    own = bought.select("customer_id", "product_id", F.lit(0).cast("long").alias("both"), F.lit(0).cast("long").alias("buyers"),
                        F.lit(None).cast("long").alias("appeal_no"))  # no buyers: not to be recommended

    found = (related.unionByName(by_taste).unionByName(own).repartition(tasks, "customer_id").groupBy("customer_id", "product_id")
             .agg(F.sum("both").alias("both"), F.min("buyers").alias("buyers"), F.max("appeal_no").alias("appeal_no"))
             .where(F.col("buyers") > 0))
    support = (F.col("both") + F.coalesce(_product("taste", "appeal", size), F.lit(0))).cast("double")
    scored = (found.join(tastes.select("customer_id", "taste").hint("shuffle_hash"), "customer_id")
              .join(appeal_groups.select("appeal_no", "appeal"), "appeal_no", "left")
              .withColumn("support", support)
              .select("customer_id", "product_id", (F.col("support") * F.col("support") / F.col("buyers")).alias("score")))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id").asc()))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score"))


# Reference SQL (DuckDB, over the source tables).
PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM shop_transactions
                WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
     both_of AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS n
                 FROM bought a JOIN bought b ON a.customer_id = b.customer_id GROUP BY ALL),
     support AS (SELECT b.customer_id, o.p AS product_id, CAST(sum(o.n) AS DOUBLE) AS s
                 FROM bought b JOIN both_of o ON o.q = b.product_id GROUP BY ALL),
     scored AS (SELECT s.customer_id, s.product_id,
                       s.s * s.s / (SELECT count(*) FROM bought x WHERE x.product_id = s.product_id) AS score
                FROM support s ANTI JOIN bought USING (customer_id, product_id))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_id, score
FROM scored WINDOW w AS (PARTITION BY customer_id ORDER BY score DESC, product_id)
QUALIFY row_number() OVER w <= 10
"""
