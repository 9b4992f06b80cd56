"""Bucketed sequence helpers against plain windows, with one dominant key spread over many buckets."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.sequences import (global_position, time_bucket, top_k_per_group, with_predecessor,
                                         with_running_count)


def _rows(seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(40)}"
        ts = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        if rng.random() < 0.05:  # exact time ties, broken by the id
            ts = base
        rows.append((key, ts, f"e{i:05d}", rng.choice(["A", "B", "C", None]), rng.random() < 0.3))
    return rows


def test_predecessor_matches_plain_lag(spark):
    df = spark.createDataFrame(_rows(1), "k string, ts timestamp, id string, v string, flag boolean")
    got = with_predecessor(df, ["k"], ["ts", "id"], ["v", "id"], time_bucket("ts", 3600))
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("k", "ts", "id", "v", "flag", F.lag("v").over(w).alias("prev_v"),
                     F.lag("id").over(w).alias("prev_id"))
    cols = ["k", "ts", "id", "v", "flag", "prev_v", "prev_id"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_running_count_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(2), "k string, ts timestamp, id string, v string, flag boolean")
    got = with_running_count(df, ["k"], ["ts", "id"], "flag", "n", time_bucket("ts", 1800))
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(F.col("flag").cast("long")).over(w))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_top_k_matches_plain_rank(spark):
    df = spark.createDataFrame(_rows(3), "k string, ts timestamp, id string, v string, flag boolean")
    order = [F.col("ts").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["k"], order, 5, salts=7)
    want = (df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
            .where("rank <= 5"))
    assert sorted(got.select("k", "id", "rank").collect()) == sorted(want.select("k", "id", "rank").collect())


def test_global_position_with_ties(spark):
    df = spark.createDataFrame(_rows(4), "k string, ts timestamp, id string, v string, flag boolean")
    got = global_position(df, [F.col("ts").asc(), F.col("id").asc()], partitions=5)
    want = df.withColumn("position", F.row_number().over(Window.orderBy("ts", "id")).cast("long"))
    assert sorted(got.select("id", "position").collect()) == sorted(want.select("id", "position").collect())
