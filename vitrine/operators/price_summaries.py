"""Price quantiles for any range of days, from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.quality import transaction_dedupe

#: Size of a summary; ranks are off by about 0.3% of the prices.
ACCURACY = 1000


def daily_prices(transactions: DataFrame) -> DataFrame:
    """(day, lines, prices): how many lines each UTC day has, and a KLL sketch of their unit prices in cents.

    Re-delivered lines count once, lines without a time not at all.
    """
    lines = transaction_dedupe(transactions).where(F.col("created_at").isNotNull())
    return lines.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("item_price").alias("lines"),
        F.kll_sketch_agg_bigint((F.col("item_price") * 100).cast("long"), ACCURACY).alias("prices")).where(F.col("lines") > 0)


def price_quantiles(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile price of each range (``last_day``, and how many ``days`` end with it).

    Only summaries are read: each range's are merged, tasks first merging those they hold.
    Ranges without prices are left out.
    """
    of_range = ranges.distinct().withColumn(
        "day", F.explode(F.sequence(F.date_sub("last_day", F.col("days") - 1), "last_day")))
    merged = daily.join(of_range, "day").groupBy("last_day", "days").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_bigint("prices").alias("prices"))
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return merged.select("last_day", "days", "lines", *[
        (F.kll_sketch_get_quantile_bigint("prices", F.lit(share)).cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias(name)
        for name, share in shares.items()])


def ranges_ending_daily(daily: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For every day with prices, the ranges of those lengths that end with it."""
    return daily.select(F.col("day").alias("last_day"), F.explode(F.lit(list(lengths))).alias("days"))
