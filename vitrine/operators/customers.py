"""Master customer records: all sign-ups of one person as one row, and booking lines moved to it.

A person is a cluster of ``graph.customer_identity_clusters``, named by its
least customer id. Only ids that differ from their person's are looked up for
booking lines, so the join carries the repeated sign-ups, not the register.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import trimmed


def _from_newest(value: str) -> Column:
    """The value of the newest sign-up that has one; the least of them if several joined that day.

    Sign-ups without a join date count as the earliest.
    """
    age = F.coalesce(-F.unix_date("first_join_date"), F.lit(2**31 - 1))
    return F.min(F.when(F.col(value).isNotNull(), F.struct(age.alias("age"), F.col(value).alias("value"))))["value"]


def lines_by_person(transactions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Booking lines with registered customer ids replaced by their person's id, all else unchanged."""
    moved = (clusters.where(F.col("customer_id") != F.col("cluster_id"))
             .select("customer_id", F.col("cluster_id").alias("_person")))
    return (transactions.join(moved, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("_person", "customer_id")).select(*transactions.columns))


def customer_master(customers: DataFrame, clusters: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per person: ids, first join date, newest known details, bookings and the last booking's time.

    ``lines`` are those of ``lines_by_person``. Repeated register rows and
    lines change nothing.
    """
    rows = customers.withColumn("email", F.lower(trimmed(F.col("email")))).join(clusters, "customer_id")
    people = rows.groupBy(F.col("cluster_id").alias("person_id")).agg(
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
        F.min("first_join_date").alias("first_join_date"),
        *[_from_newest(c).alias(c) for c in ("email", "birthdate", "home_location")])
    booked = lines.groupBy(F.col("customer_id").alias("person_id")).agg(
        F.count_distinct("booking_id").alias("bookings"), F.max("created_at").alias("last_booked_at"))
    return people.join(booked, "person_id", "left").withColumn("bookings", F.coalesce("bookings", F.lit(0)))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables).
# --------------------------------------------------------------------------

CUSTOMER_MASTER_SQL = r"""
WITH RECURSIVE register AS (
    SELECT * REPLACE (lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email) FROM shop_customers),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM register a JOIN register b ON a.device_id = b.device_id OR a.email = b.email
    UNION SELECT customer_id, customer_id FROM register),
reach AS (
    SELECT one, other FROM links
    UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other),
person AS (SELECT one AS customer_id, min(other) AS person_id FROM reach GROUP BY one),
signups AS (SELECT person_id, register.* FROM register JOIN person USING (customer_id)),
ranked AS (
    SELECT person_id, customer_id, first_join_date, email, birthdate, home_location,
           row_number() OVER (PARTITION BY person_id ORDER BY email IS NULL, first_join_date DESC NULLS LAST, email) AS e,
           row_number() OVER (PARTITION BY person_id
                              ORDER BY birthdate IS NULL, first_join_date DESC NULLS LAST, birthdate) AS b,
           row_number() OVER (PARTITION BY person_id
                              ORDER BY home_location IS NULL, first_join_date DESC NULLS LAST, home_location) AS h
    FROM signups),
booked AS (
    SELECT person_id, count(DISTINCT booking_id) AS bookings, max(created_at) AS last_booked_at
    FROM shop_transactions JOIN person USING (customer_id) GROUP BY person_id)
SELECT ranked.person_id, list_sort(list(DISTINCT customer_id)) AS customer_ids, min(first_join_date) AS first_join_date,
       max(email) FILTER (e = 1) AS email, max(birthdate) FILTER (b = 1) AS birthdate,
       max(home_location) FILTER (h = 1) AS home_location,
       coalesce(any_value(bookings), 0) AS bookings, any_value(last_booked_at) AS last_booked_at
FROM ranked LEFT JOIN booked USING (person_id)
GROUP BY ranked.person_id
"""
