"""The command line: one report written as Parquet, and a partial refresh."""

from __future__ import annotations

import os

from vitrine import cli
from vitrine.plans import jobs
from vitrine.plans.tables import LakeTables
from vitrine.sources.csv import read_csv_inferred


def test_report_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "funnel")
    assert cli.main(["report", "session_funnel", sf0001, out]) == 0
    rows = spark.read.parquet(out).orderBy("step_order").collect()
    assert [r.step for r in rows] == ["visit", "browse", "cart", "booking"]


def test_report_replaces_an_earlier_csv_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "funnel")
    for _ in range(2):
        assert cli.main(["report", "session_funnel", sf0001, out, "--csv", "--overwrite"]) == 0
    assert read_csv_inferred(spark, out).count() == 4


def test_refresh_runs_the_given_layers(spark, sf0001, scratch, capsys):
    assert cli.main(["refresh", sf0001, os.path.join(scratch, "lake"), "--layers", "sample"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 4 and all(line.startswith("sample/") and line.endswith("rebuilt") for line in lines)


def test_refresh_of_whole_tables_builds_complete_gold(spark, sf0001, scratch):
    root = os.path.join(scratch, "whole")
    assert cli.main(["refresh", sf0001, root, "--fraction", "1.0", "--bronze-files", "2"]) == 0
    got = LakeTables(spark, root).read("gold/product_transaction").count()
    assert got == jobs.gold_product_sales_job(spark, sf0001).count() > 0
