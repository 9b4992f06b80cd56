"""Weekly demand forecasts for every product, from sums over its booking lines.

Most products sell a few units a year, so a product's own sales say little.
Each rate is therefore drawn towards the mean of its range (master category
and season) as far as the products of that range resemble each other
(Buehlmann credibility), but never by more than the rate's own standard error,
so bestsellers keep theirs (limited translation, Efron and Morris, 1972).
Recent days weigh more than old ones, and every range has a seasonal index per
month. All of this comes from grouped sums: no task holds a product's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.quality import paid, transaction_dedupe
from vitrine.session import materialize

RANGE = ["master_category", "season"]
FORECAST_SCHEMA = "product_id long, week_start date, expected_units double, deviation double"


def daily_units(transactions: DataFrame) -> DataFrame:
    """(product_id, day, units, squares) from paid booking lines, re-delivered copies left out.

    ``squares`` sums the lines' squared quantities, which tell how lumpy orders are.
    """
    quantity = F.col("quantity").cast("long")
    return (transaction_dedupe(transactions)
            .where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull() & F.col("quantity").isNotNull() & paid())
            .groupBy("product_id", F.to_date("created_at").alias("day"))
            .agg(F.sum(quantity).alias("units"), F.sum(quantity * quantity).alias("squares")))


def _ranges(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Every listed or sold product with its range; the least one if its listings differ, empty if it isn't listed."""
    def plain(c: str):
        return F.lower(F.trim(F.coalesce(F.col(c), F.lit(""))))

    listed = products.select(F.col("id").alias("product_id"), plain("masterCategory").alias("master_category"),
                             plain("season").alias("season"))
    listed = listed.groupBy("product_id").agg(F.min(F.struct(*RANGE)).alias("r")).select("product_id", "r.*")
    return (listed.join(daily.select("product_id").distinct(), "product_id", "full")
            .select("product_id", *[F.coalesce(c, F.lit("")).alias(c) for c in RANGE]))


def product_demand_forecast(transactions: DataFrame, products: DataFrame, weeks: int = 4, half_life_days: int = 365,
                            steady_units: int = 1000) -> DataFrame:
    """(product_id, week_start, expected_units, deviation) for the ``weeks`` after the last booking day.

    A day's weight halves every ``half_life_days``. ``steady_units`` of even sales
    are added to each range before its months are compared, so a range that
    sells little has no seasons. ``deviation`` is the standard deviation of the
    week's units: what to hold above ``expected_units`` follows from it. Both are 0
    in a range that never sold. Without any paid line there is no forecast.
    """
    spark = transactions.sparkSession
    daily = materialize(daily_units(transactions), "daily-units")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(last), "day") / F.lit(half_life_days))
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    months = days.groupBy(F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum(weight).alias("w"), F.sum(weight * weight).alias("w2"))
    coming = (spark.range(weeks * 7).select(F.date_add(F.lit(last), (F.col("id") + 1).cast("int")).alias("day"),
                                            F.floor(F.col("id") / 7).cast("int").alias("week"))
              .groupBy(F.month("day").alias("month"), "week").agg(F.count(F.lit(1)).alias("coming_days")))

    members = materialize(_ranges(products, daily), "product-ranges")
    sold = materialize(
        daily.join(members, "product_id").groupBy(*RANGE, "product_id", F.month("day").alias("month"))
        .agg(F.sum("units").alias("units"), F.sum("squares").alias("squares"),
             F.sum(F.col("units") * weight).alias("weighted")), "monthly-units")

    # seasonal index: units a day in a month against those of all days
    in_month = sold.groupBy(*RANGE, "month").agg(F.sum("units").alias("in_month"))
    total = members.select(*RANGE).distinct().join(
        sold.groupBy(*RANGE).agg(F.sum("units").alias("total"), F.try_divide(F.sum("squares"), F.sum("units")).alias("lumps")), RANGE, "left")
    even = F.col("days") / F.lit((last - first).days + 1)
    index = materialize(
        total.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(F.broadcast(months), "month", "left").join(in_month, [*RANGE, "month"], "left")
        .withColumn("index", F.coalesce((F.coalesce("in_month", F.lit(0)) + F.lit(steady_units) * even)
                                        / ((F.coalesce("total", F.lit(0)) + F.lit(steady_units)) * even), F.lit(1.0)))
        .select(*RANGE, "month", "index", "lumps", "w", "w2"), "seasonal-index")

    # units a week and product, had every month been like the average
    exposure = index.groupBy(*RANGE).agg((F.sum(F.col("w") * F.col("index")) / 7).alias("e"),
                                         (F.sum(F.col("w2") * F.col("index")) / 7).alias("e2"),
                                         F.coalesce(F.max("lumps"), F.lit(1.0)).alias("lumps"))
    rates = materialize(
        members.join(sold.groupBy("product_id").agg(F.sum("weighted").alias("weighted")), "product_id", "left")
        .join(exposure, RANGE).withColumn("rate", F.coalesce("weighted", F.lit(0.0)) / F.col("e"))
        .withColumn("noise", F.col("lumps") * F.col("e2") / (F.col("e") * F.col("e"))).drop("weighted", "e", "e2"), "rates")
    usual = rates.groupBy(*RANGE).agg(F.percentile_approx("rate", 0.99, 10_000).alias("high"))
    capped = F.least("rate", "high")
    prior = (rates.join(usual, RANGE).groupBy(*RANGE)
             .agg(F.avg("rate").alias("mean"), F.var_pop(capped).alias("spread"), F.avg(capped * F.col("noise")).alias("chance"))
             .select(*RANGE, "mean", F.greatest(F.col("spread") - F.col("chance"), F.lit(0.0)).alias("between"), "chance"))
    trust = F.coalesce(F.try_divide("between", F.col("between") + F.col("chance")), F.lit(0.0))
    drawn = trust * F.col("rate") + (1 - trust) * F.col("mean")
    known = (rates.join(prior, RANGE)
             .withColumn("weekly", F.greatest(drawn, F.col("rate") - F.sqrt(F.col("rate") * F.col("noise"))))
             .select("product_id", *RANGE, "weekly", "lumps", ((1 - trust) * F.col("between")).alias("unsure")))
    season = (index.join(F.broadcast(coming), "month").groupBy(*RANGE, "week")
              .agg((F.sum(F.col("index") * F.col("coming_days")) / 7).alias("level")))
    expected = F.col("weekly") * F.col("level")
    return (known.join(season, RANGE)
            .select("product_id", F.date_add(F.lit(last), F.col("week") * 7 + 1).alias("week_start"),
                    expected.alias("expected_units"),
                    F.sqrt(F.col("lumps") * expected + F.col("unsure") * F.col("level") * F.col("level")).alias("deviation")))
