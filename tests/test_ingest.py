"""Sampling, bronze landing, CSV export and the catalogue feed jobs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import normalised_rows
from vitrine.operators import catalog
from vitrine.plans import layers
from vitrine.plans.tables import LakeTables
from vitrine.sources.csv import export_single_csv, read_csv_by_header, read_csv_inferred, write_csv
from vitrine.sources.tables import read_source


def _bag(df):
    return normalised_rows([tuple(r) for r in df.collect()])


def test_export_is_one_file_and_round_trips(spark, scratch):
    import datetime as dt
    from decimal import Decimal
    # made-up rows for the test: awkward text, nulls versus empty strings, microseconds
    df = spark.createDataFrame([
        (1, None, "", " pad ", 'q"u,o\nte', Decimal("0.07"), dt.datetime(2022, 1, 1, 1, 2, 3, 456789)),
        (2, "007", "ä 日本", "x", None, None, None),
    ], "id long, a string, b string, c string, d string, e decimal(18,2), t timestamp")
    target = os.path.join(scratch, "out", "table.csv")
    export_single_csv(df, target)
    assert [n for n in os.listdir(os.path.dirname(target)) if not n.startswith(".")] == ["table.csv"]
    text = open(target, encoding="utf-8").read()
    assert text.count("id,a,b,c,d,e,t") == 1
    back = read_csv_by_header(spark, target, df.schema)
    assert _bag(back) == _bag(df)


def test_csv_keeps_text_that_looks_like_the_null_marker(spark, scratch):
    # made-up rows for the test
    df = spark.createDataFrame([(None,), ("\\N",), ("\\\\N",), ("\\",), ("N",), ("",)], "a string")
    write_csv(df, scratch + "/t")
    assert _bag(read_csv_by_header(spark, scratch + "/t", df.schema)) == _bag(df)


def test_csv_binds_each_file_by_its_own_header(spark, scratch):
    # made-up rows for the test; the second file has another column order and an extra column
    write_csv(spark.createDataFrame([("x", "y")], "a string, b string"), scratch + "/in/1")
    write_csv(spark.createDataFrame([("q", "r", "s")], "b string, extra string, a string"), scratch + "/in/2")
    back = read_csv_by_header(spark, scratch + "/in/*", T.StructType().add("a", "string").add("b", "string"))
    assert sorted(tuple(r) for r in back.collect()) == [("s", "q"), ("x", "y")]


def test_overwritten_csv_folder_holds_only_the_new_rows(spark, scratch):
    write_csv(spark.range(50).repartition(5), scratch + "/t")
    write_csv(spark.range(3), scratch + "/t", mode="overwrite")
    back = read_csv_inferred(spark, scratch + "/t")
    assert sorted(r.id for r in back.collect()) == [0, 1, 2] and back.schema["id"].dataType == T.IntegerType()


def test_folder_split_keeps_empty_text_apart_from_null(spark, scratch):
    # made-up seasons for the test
    df = spark.createDataFrame([(1, ""), (2, None), (3, "="), (4, "=="), (5, "Summer")], "id long, season string")
    lake = LakeTables(spark, scratch)
    layers.land_bronze(lake, df, "t", split_by="season")
    back = lake.read("bronze/t")
    assert _bag(back) == _bag(df)
    assert [r.id for r in back.where("season = ''").collect()] == [1]
    assert len({name.split("/")[-2] for name in back.inputFiles()}) == 5


def test_feed_parse_and_quarantine_partition_the_body_lines(spark, odd):
    lines = read_source(spark, odd, "catalog_feed_lines")
    parsed = catalog.catalog_feed_parse(lines).select("file_name", "line_no")
    bad = catalog.catalog_feed_quarantine(lines).select("file_name", "line_no")
    body = lines.where((F.col("line_no") > 1) & (F.length("line") > 0)).select("file_name", "line_no")
    assert parsed.intersect(bad).count() == 0
    assert _bag(parsed.unionByName(bad)) == _bag(body)


def test_feed_parse_binds_by_header(spark):
    # made-up feed files for the test: reordered header with a byte-order mark, quotes, bad rows
    rows = [
        ("a.csv", "2024-01-01", 1, "﻿season,id,productDisplayName,year,imageLink"),
        ("a.csv", "2024-01-01", 2, 'Summer,7,"Tee, ""blue""",2019,x'),
        ("a.csv", "2024-01-01", 3, "Summer,8,Plain,,x"),
        ("a.csv", "2024-01-01", 4, "Summer,9,Too,many,2019,x"),
        ("a.csv", "2024-01-01", 5, "Summer,SKU-1,Name,2019,x"),
        ("a.csv", "2024-01-01", 6, "Summer,10,Name,20l5,x"),
        ("a.csv", "2024-01-01", 7, 'Summer,11,"open,2019,x'),
        ("a.csv", "2024-01-01", 8, ""),
    ]
    lines = spark.createDataFrame(rows, "file_name string, feed_date string, line_no long, line string") \
        .withColumn("feed_date", F.col("feed_date").cast("date"))
    parsed = {r.line_no: r for r in catalog.catalog_feed_parse(lines).collect()}
    assert set(parsed) == {2, 3}
    assert parsed[2].id == 7 and parsed[2].productDisplayName == 'Tee, "blue"' and parsed[2].year == 2019
    assert parsed[3].year is None and parsed[3].gender is None and parsed[3].season == "Summer"
    reasons = {r.line_no: r.reason for r in catalog.catalog_feed_quarantine(lines).collect()}
    assert reasons == {4: "field_count", 5: "bad_id", 6: "bad_year", 7: "field_count"}
    drift = catalog.feed_schema_drift(lines).collect()[0]
    assert drift.had_bom and drift.reordered and drift.extra == ["imageLink"]
    assert drift.missing == ["gender", "masterCategory", "subCategory", "articleType", "baseColour", "usage"]


def test_short_feed_lines_are_quarantined(spark):
    # made-up feed lines for the test
    lines = spark.createDataFrame([("f", "2023-01-01", 1, "gender,season,id"), ("f", "2023-01-01", 2, "Men,Fall"),
                                   ("f", "2023-01-01", 3, "Men"), ("f", "2023-01-01", 4, "Men,Fall,7")],
                                  "file_name string, feed_date string, line_no long, line string")
    assert [r.id for r in catalog.catalog_feed_parse(lines).collect()] == [7]
    rejected = catalog.catalog_feed_quarantine(lines).collect()
    assert sorted((r.line_no, r.reason) for r in rejected) == [(2, "field_count"), (3, "field_count")]


def test_catalog_upsert_replaces_and_is_idempotent(spark, odd):
    lines = read_source(spark, odd, "catalog_feed_lines")
    products = read_source(spark, odd, "shop_products")
    once = catalog.product_catalog_upsert(products, catalog.catalog_feed_parse(lines))
    twice = catalog.product_catalog_upsert(once, catalog.catalog_feed_parse(lines))
    assert _bag(once) == _bag(twice)
    fed = catalog.catalog_feed_parse(lines).select("id").distinct()
    per_id = once.join(fed, "id").groupBy("id").count()
    assert per_id.where("count > 1").count() == 0
    assert per_id.count() == fed.count()
    untouched = products.join(fed, "id", "left_anti")
    assert _bag(once.join(fed, "id", "left_anti")) == _bag(untouched)


def test_feed_parse_matches_python_csv(spark, odd):
    import csv

    lines = read_source(spark, odd, "catalog_feed_lines")
    rows = sorted(tuple(r) for r in lines.collect())
    headers = {}
    for file_name, _, line_no, line in rows:
        if line_no == 1:
            headers[file_name] = next(csv.reader([line.removeprefix("﻿")]))
    want = {}
    for file_name, feed_date, line_no, line in rows:
        if line_no <= 1 or line == "" or file_name not in headers:
            continue
        if line.count('"') % 2:
            continue
        fields = next(csv.reader([line]))
        header = headers[file_name]
        if len(fields) != len(header):
            continue
        values = dict(zip(header, fields))
        raw_id, raw_year = values.get("id"), values.get("year")
        if not raw_id or not raw_id.lstrip("-").isdigit() or raw_id.count("-") > 1 or raw_id.startswith("--"):
            continue
        if raw_year not in (None, "") and not raw_year.isdigit():
            continue
        want[(file_name, line_no)] = (int(raw_id), values.get("productDisplayName") or None,
                                      int(raw_year) if raw_year else None)
    got = {(r.file_name, r.line_no): (r.id, r.productDisplayName, r.year)
           for r in catalog.catalog_feed_parse(lines).collect()}
    assert got == want
