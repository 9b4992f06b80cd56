"""Joins in which the rows of a very common key are spread over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

#: Common keys beyond this number, the least common ones, aren't split; so the list of them can always be broadcast.
MOST_KEYS = 100_000


def join_split(many: DataFrame, other: DataFrame, key: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Inner join on ``key``; rows of ``many`` with a key of over ``rows_per_task`` rows are dealt to several tasks.

    Common keys are counted first. Each of their rows in ``many`` gets one of
    so many parts, and the rows of ``other`` are repeated for every part. The
    result is that of a plain join. ``many`` should come from a table, whose rows
    are read in the same order again if a task is lost.
    """
    common = many.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)
    common = materialize(common.orderBy(F.col("_n").desc()).limit(MOST_KEYS).select(
        key, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_parts")), "common-keys")
    dealt = many.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(common), key, "left")
    dealt = dealt.withColumn("_part", F.coalesce(F.pmod("_row", "_parts"), F.lit(0)).cast("int")).drop("_row", "_parts")
    last = F.coalesce("_parts", F.lit(1)) - 1
    repeated = other.join(F.broadcast(common), key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), last)))
    return dealt.join(repeated.drop("_parts"), [key, "_part"]).drop("_part")
