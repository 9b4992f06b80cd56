"""Supplier catalogue feeds: parse, validate, quarantine, detect header drift, upsert.

Feed files arrive as lines (file_name, feed_date, line_no, line); line 1 of a
file is its header. Lines are split once, joined to their file's header (one
row per file, a small side that grows by one row per file) and bound to the
product columns by header name in the JVM. Every body line ends up either in
the parsed rows or in quarantine with its first failing reason. Jobs that need
both store the result of ``check_feed_lines`` and take them from there, so
lines are split once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.csvline import split_csv_line

# Product columns of a feed file, in the catalogue's order.
PRODUCT_COLUMNS = ["id", "gender", "masterCategory", "subCategory", "articleType", "baseColour", "season",
                   "year", "usage", "productDisplayName"]
BOM = "﻿"


def feed_headers(lines: DataFrame) -> DataFrame:
    """Per file: header names (one leading BOM dropped) and whether a BOM was there."""
    head = lines.where(F.col("line_no") == 1)
    had_bom = F.col("line").startswith(BOM)
    text = F.when(had_bom, F.expr("substring(line, 2)")).otherwise(F.col("line"))
    return (head.select("file_name", "feed_date", had_bom.alias("had_bom"),
                        split_csv_line(text).getField("fields").alias("header")))


def check_feed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty body lines with their fields as text and the first reason they fail, or null."""
    body = lines.where((F.col("line_no") > 1) & (F.length("line") > 0))
    split = body.withColumn("_s", split_csv_line(F.col("line")))
    headers = feed_headers(lines).select("file_name", "header")
    rows = split.join(headers, "file_name", "left")

    def field(name):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("_s.fields"), pos))
        was_quoted = F.when(pos > 0, F.try_element_at(F.col("_s.quoted"), pos))
        return F.when((value == "") & ~was_quoted, F.lit(None)).otherwise(value)

    ok_shape = F.coalesce(F.col("_s.balanced") & (F.size("_s.fields") == F.size("header")), F.lit(False))
    raw_id, raw_year = field("id"), field("year")
    ok_id = raw_id.rlike(r"^-?[0-9]+$") & raw_id.try_cast("long").isNotNull()
    ok_year = raw_year.isNull() | (raw_year == "") | raw_year.rlike(r"^[0-9]+$")
    reason = (F.when(~ok_shape, "field_count")
              .when(~F.coalesce(ok_id, F.lit(False)), "bad_id")
              .when(~F.coalesce(ok_year, F.lit(False)), "bad_year"))
    values = [field(c).alias(c) for c in PRODUCT_COLUMNS]
    return rows.select("file_name", "feed_date", "line_no", "line", reason.alias("reason"), *values)


def valid_rows(checked: DataFrame) -> DataFrame:
    """The valid lines among checked ones, as typed product rows."""
    valid = checked.where(F.col("reason").isNull())
    typed = [F.col("id").cast("long").alias("id")] + [
        F.col(c).try_cast("int").alias(c) if c == "year" else F.col(c)
        for c in PRODUCT_COLUMNS if c != "id"]
    return valid.select("file_name", "feed_date", "line_no", *typed)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The lines among checked ones that failed, with the first reason."""
    return (checked.where(F.col("reason").isNotNull())
            .select("file_name", "feed_date", "line_no", "line", "reason"))


def catalog_feed_parse(lines: DataFrame) -> DataFrame:
    """Valid feed body lines as typed product rows, bound by each file's own header."""
    return valid_rows(check_feed_lines(lines))


def catalog_feed_quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty body lines that fail validation, with the first reason."""
    return rejected_lines(check_feed_lines(lines))


def feed_schema_drift(lines: DataFrame) -> DataFrame:
    """Per feed file: expected columns missing, unexpected ones, reordering, and a BOM."""
    expected = F.array(*[F.lit(c) for c in PRODUCT_COLUMNS])
    header = F.col("header")
    present_in_header_order = F.filter(header, lambda x: F.array_contains(expected, x))
    present_in_expected_order = F.filter(expected, lambda x: F.array_contains(header, x))
    return feed_headers(lines).select(
        "file_name", "feed_date",
        F.filter(expected, lambda x: ~F.array_contains(header, x)).alias("missing"),
        F.filter(header, lambda x: ~F.array_contains(expected, x)).alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        "had_bom")


def newest_feed_rows(parsed: DataFrame) -> DataFrame:
    """For each id, the feed row with the greatest (feed_date, file_name, line_no), with that position."""
    place = ["feed_date", "file_name", "line_no"]
    values = [c for c in PRODUCT_COLUMNS if c != "id"]
    newest = F.max(F.struct(*place, *values))
    return parsed.groupBy("id").agg(newest.alias("n")).select("id", *[f"n.{c}" for c in values + place])


def product_catalog_upsert(products: DataFrame, parsed: DataFrame) -> DataFrame:
    """Catalogue with the newest feed row of each fed id replacing all its listings; new ids added.

    Applying the same feed again gives the same catalogue.
    """
    newest = newest_feed_rows(parsed).select(*PRODUCT_COLUMNS)
    untouched = products.select(*PRODUCT_COLUMNS).join(newest.select("id"), "id", "left_anti")
    return untouched.unionByName(newest)


# Reference SQL (DuckDB) for the header drift report.
FEED_SCHEMA_DRIFT_SQL = """
WITH h AS (SELECT file_name, feed_date, starts_with(line, chr(65279)) AS had_bom,
                  string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ',')
                      AS header,
                  ['id', 'gender', 'masterCategory', 'subCategory', 'articleType', 'baseColour', 'season', 'year',
                   'usage', 'productDisplayName'] AS expected
           FROM catalog_feed_lines WHERE line_no = 1)
SELECT file_name, feed_date,
       list_filter(expected, lambda x: NOT list_contains(header, x)) AS missing,
       list_filter(header, lambda x: NOT list_contains(expected, x)) AS extra,
       list_filter(header, lambda x: list_contains(expected, x))
           <> list_filter(expected, lambda x: list_contains(header, x)) AS reordered,
       had_bom
FROM h
"""
