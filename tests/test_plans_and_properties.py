"""Plan checks over every job, and properties: sampling repeats, gold ignores partitioning, time parsing."""

from __future__ import annotations

import inspect
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, normalised_rows
from vitrine.functions.times import EVENT_TS_SQL, parse_event_time
from vitrine.operators import gold, silver
from vitrine.plans import jobs
from vitrine.sources.tables import read_source

# Jobs that iterate, train models or write several tables are checked elsewhere.
ITERATIVE = {"product_view_rank_job", "customer_identity_clusters_job", "customer_kmeans_segments_job",
             "purchase_propensity_model_job", "payment_failure_model_job", "session_similarity_dedupe_job"}
# Jobs that need Python inside tasks: Unicode NFKC and the heavy-hitter summary.
PYTHON_ALLOWED = {"search_term_counts_job", "top_search_terms_daily_job", "approx_heavy_search_terms_job",
                  "search_to_booking_terms_job", "search_catalog_coverage_job"}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if name.endswith("_job") and not name.startswith("_") and name not in ITERATIVE)


def test_gold_does_not_depend_on_partitioning(spark, odd):
    ev = silver.silver_click_stream(read_source(spark, odd, "shop_click_events"))
    tx = silver.silver_transaction(read_source(spark, odd, "shop_transactions"))
    cu = silver.silver_customer(read_source(spark, odd, "shop_customers"))
    base = normalised_rows(gold.customer_engagement(ev, tx, cu).collect())
    reshuffled = normalised_rows(gold.customer_engagement(ev.repartition(13), tx.repartition(3, "customer_id"),
                                                          cu.repartition(5)).collect())
    assert base == reshuffled


def _time_texts(n: int, seed: int = 11):
    """Made-up event-time texts for the test: valid shapes, offsets, impossible dates and junk."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y, mo, d = rng.randint(1999, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        frac = rng.choice(["", f".{rng.randint(0, 999999):06d}", f".{rng.randint(0, 9)}", ".1234567"])
        sep = rng.choice([" ", "T", "  ", "t"])
        zone = rng.choice(["", "Z", f"+{rng.randint(0, 14):02d}:{rng.choice([0, 30, 45]):02d}",
                           f"-{rng.randint(0, 12):02d}:00", "+0700", " UTC"])
        text = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"
        out.append(rng.choice([text, text, text, "N/A", "", " " + text, text[:10], None]))
    return out


def test_event_time_parsing_agrees_with_sql(spark):
    texts = _time_texts(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, event_time string")
    got = {r.i: r.ts for r in df.select("i", parse_event_time("event_time").alias("ts")).collect()}
    con = duck("/nonexistent")
    con.execute("CREATE TABLE t (i BIGINT, event_time VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(texts)))
    want = dict(con.execute(f"SELECT i, {EVENT_TS_SQL} FROM t").fetchall())
    assert any(v is not None for v in want.values()) and any(v is None for v in want.values())
    assert got == want


def test_click_reports_read_only_their_columns(spark, sf0001):
    plan = jobs.session_funnel_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in read.split(",")} == {"session_id", "event_name", "event_id", "received_at"}
