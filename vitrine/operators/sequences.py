"""Ordered operations within a key that stay parallel when one key is huge.

A window partitioned by session or customer sends every row of a key to one
task; a crawler session or a very active customer can hold a large share of
all rows. These helpers split each key's rows into time buckets (the bucket
must grow with the order, e.g. the hour of the timestamp), do the ordered
work per (key, bucket) in parallel, and stitch the buckets together through a
small per-(key, bucket) summary table, whose size is the number of non-empty
buckets rather than the number of rows. The input is written once to the
shared folder first, since both the windowed rows and the summary read it.

``top_k_per_group`` likewise ranks within (group, salt) first and only then
within the group, so no task ever sees more than salts * k rows of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def time_bucket(ts_col: str, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long intervals since the epoch."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long")


def with_predecessor(df: DataFrame, key: list[str], order: list[str], carry: list[str],
                     bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: that column of the row before, within ``key``.

    Rows are ordered by ``order`` (ascending, which must also be the order of
    ``bucket``). The first row of a key gets nulls.
    """
    b = "_bucket"
    rows = materialize(df.withColumn(b, bucket), "predecessor")
    in_bucket = Window.partitionBy(*key, b).orderBy(*order)
    rows = rows.withColumn("_first_in_bucket", F.row_number().over(in_bucket) == 1)
    for c in carry:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(in_bucket))

    last_of_bucket = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in carry]))
    summary = rows.select(*key, b, *order, *carry).groupBy(*key, b).agg(last_of_bucket.alias("_last"))
    across = Window.partitionBy(*key).orderBy(b)
    summary = summary.withColumn("_prev_last", F.lag("_last").over(across)).select(*key, b, "_prev_last")

    stitched = rows.join(summary, [*key, b], "left")
    for c in carry:
        stitched = stitched.withColumn(
            f"prev_{c}",
            F.when(F.col("_first_in_bucket"), F.col(f"_prev_last._v_{c}")).otherwise(F.col(f"prev_{c}")))
    return stitched.drop(b, "_first_in_bucket", "_prev_last")


def with_running_count(df: DataFrame, key: list[str], order: list[str], flag: str, out: str,
                       bucket: Column) -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true up to and including this row, within ``key``."""
    b = "_bucket"
    rows = materialize(df.withColumn(b, bucket), "running-count")
    in_bucket = (Window.partitionBy(*key, b).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_cum", F.sum(F.col(flag).cast("long")).over(in_bucket))
    totals = rows.groupBy(*key, b).agg(F.sum(F.col(flag).cast("long")).alias("_n"))
    before = Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (rows.join(totals, [*key, b], "left")
            .withColumn(out, F.col("_offset") + F.col("_cum"))
            .drop(b, "_cum", "_offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    salt_of: Column | None = None, salts: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (which must be a total order), ranked 1..k.

    Ranking first within (group, salt) keeps the per-task work at salts * k
    rows for the final ranking even if one group holds most rows.
    """
    salt = (salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(salts)
    pre = (df.withColumn("_salt", salt)
           .withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
           .where(F.col("_local") <= k)
           .drop("_local", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def global_position(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None
                    ) -> DataFrame:
    """Add a 1-based position in the total order ``order`` without sending all rows to one task.

    Rows are range-partitioned by the order, numbered within each range, and
    offset by the sizes of the ranges before it (a table of one row per range).
    The ranged rows are stored once: ranges are drawn from a sample, and a
    second run could draw others.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).drop("_size")
    return (local.join(offsets, "_range")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_offset"))
