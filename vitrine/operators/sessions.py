"""Click-stream analytics: funnels, session summaries, time series, sequences.

Most reports first reduce click events to one row per event_id (the first
delivery, see ``quality.click_event_dedupe``) and then aggregate per session;
partial aggregation keeps a crawler session that holds a large share of all
events from landing on one task. Ordered work within a session (transitions,
view sequences, visits) goes through the bucketed helpers in
``vitrine.operators.sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.times import EVENT_TS_SQL, epoch_second, parse_event_time
from vitrine.operators.quality import click_event_dedupe
from vitrine.operators.sequences import time_bucket, with_predecessor, with_running_count
from vitrine.session import materialize

FUNNEL_STEPS = ("visit", "browse", "cart", "booking")


def _events(events: DataFrame, need_session: bool = True, need_time: bool = False) -> DataFrame:
    """De-duplicated events with the parsed time as ``ts``."""
    out = click_event_dedupe(events).withColumn("ts", parse_event_time("event_time"))
    if need_session:
        out = out.where(F.col("session_id").isNotNull())
    if need_time:
        out = out.where(F.col("ts").isNotNull())
    return out


def _has(name: str):
    return F.bool_or(F.col("event_name") == F.lit(name))


def event_time_parse(events: DataFrame) -> DataFrame:
    """Every event with its time text, parsed UTC timestamp, whole epoch second and a parsed flag."""
    ts = parse_event_time("event_time")
    return events.select("event_id", F.col("event_time").alias("event_time_text"), ts.alias("event_ts"),
                         epoch_second(ts).alias("epoch_second"), ts.isNotNull().alias("parsed"))


def _session_steps(ev: DataFrame) -> DataFrame:
    return (ev.groupBy("session_id")
            .agg(F.bool_or(F.col("event_name").isin("SEARCH", "ITEM_DETAIL")).alias("browse"),
                 _has("ADD_TO_CART").alias("cart"), _has("BOOKING").alias("booking")))


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching each funnel step: visit, browse (search or detail view), cart, booking."""
    totals = (_session_steps(_events(events))
              .agg(F.count(F.lit(1)).alias("visit"), F.count_if("browse").alias("browse"),
                   F.count_if("cart").alias("cart"), F.count_if("booking").alias("booking")))
    steps = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step_order"), F.lit(s).alias("step"), F.col(s).alias("sessions"))
        for i, s in enumerate(FUNNEL_STEPS)])).alias("s")
    return (totals.select(steps, F.col("visit").alias("_visits")).select("s.*", "_visits")
            .select("step_order", "step", "sessions",
                    F.try_divide(F.col("sessions").cast("double"), F.col("_visits").cast("double"))
                    .alias("share_of_visits")))


def funnel_by_traffic_source(events: DataFrame) -> DataFrame:
    """The session funnel by normalised traffic source and UTC day of the session's first event."""
    per_session = (_events(events)
                   .groupBy("session_id")
                   .agg(F.to_date(F.min("ts")).alias("day"),
                        F.collect_set(F.upper(F.trim(F.col("traffic_source")))).alias("sources"),
                        F.bool_or(F.col("event_name").isin("SEARCH", "ITEM_DETAIL")).alias("browse"),
                        _has("ADD_TO_CART").alias("cart"), _has("BOOKING").alias("booking"))
                   .where(F.col("day").isNotNull()))
    return (per_session.select("day", F.explode("sources").alias("traffic_source"), "browse", "cart", "booking")
            .groupBy("day", "traffic_source")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if("browse").alias("browsing"),
                 F.count_if("cart").alias("carts"), F.count_if("booking").alias("bookings"))
            .withColumn("conversion", F.col("bookings") / F.col("visits")))


def abandoned_cart_sessions(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessions that added to cart but neither booked in the app nor have a booking line."""
    cart = F.col("event_name") == "ADD_TO_CART"
    per_session = (_events(events)
                   .groupBy("session_id")
                   .agg(F.count_if(cart).alias("cart_events"), _has("BOOKING").alias("booked"),
                        F.sum(F.when(cart, F.col("quantity").cast("long"))).alias("cart_quantity"),
                        F.sum(F.when(cart, F.col("quantity").cast("decimal(10,0)") * F.col("item_price")))
                        .cast("decimal(38,2)").alias("cart_value"),
                        F.max("ts").alias("last_event_at"))
                   .where((F.col("cart_events") > 0) & ~F.col("booked")))
    booked_sessions = transactions.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    return (per_session.join(booked_sessions, "session_id", "left_anti")
            .select("session_id", "cart_events", "cart_quantity", "cart_value", "last_event_at"))


def session_event_summary(events: DataFrame) -> DataFrame:
    """One row per session: size, span, event mix, traffic sources and whether it booked."""
    return (_events(events)
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_at"), F.max("ts").alias("last_at"),
                 F.count_if(F.col("event_name") == "CLICK").alias("clicks"),
                 F.count_if(F.col("event_name") == "SEARCH").alias("searches"),
                 F.count_if(F.col("event_name") == "ADD_TO_CART").alias("carts"),
                 F.coalesce(_has("BOOKING"), F.lit(False)).alias("booked"),
                 F.array_sort(F.collect_set("traffic_source")).alias("sources"))
            .select("session_id", "events", "first_at", "last_at",
                    ((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000))
                    .alias("duration_seconds"),
                    "clicks", "searches", "carts", "booked", "sources"))


def product_view_to_cart_rate(events: DataFrame) -> DataFrame:
    """Per product: detail views, cart additions, and the share of viewing sessions that carted it."""
    per_session = (_events(events, need_session=False)
                   .where(F.col("product_id").isNotNull())
                   .groupBy("product_id", "session_id")
                   .agg(F.count_if(F.col("event_name") == "ITEM_DETAIL").alias("v"),
                        F.count_if(F.col("event_name") == "ADD_TO_CART").alias("c")))
    in_session = F.col("session_id").isNotNull()
    return (per_session.groupBy("product_id")
            .agg(F.sum("v").alias("views"), F.sum("c").alias("carts"),
                 F.count_if(in_session & (F.col("v") > 0)).alias("view_sessions"),
                 F.count_if(in_session & (F.col("v") > 0) & (F.col("c") > 0)).alias("converted_sessions"))
            .where((F.col("views") + F.col("carts")) > 0)
            .withColumn("view_to_cart", F.try_divide(F.col("converted_sessions").cast("double"),
                                                     F.col("view_sessions").cast("double"))))


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Events and sessions per UTC hour, event name and normalised traffic source."""
    return (_events(events, need_session=False, need_time=True)
            .groupBy(F.date_trunc("hour", "ts").alias("hour"), "event_name",
                     F.upper(F.trim(F.col("traffic_source"))).alias("traffic_source"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions")))


def daily_active_sessions(events: DataFrame) -> DataFrame:
    """Active and booking sessions per UTC day, every day of the range, with a 7-day trailing total.

    The day table has one row per calendar day, so its single ordered window
    is bounded by the date range, not by the data; it is written once because
    both the date range and the counts read it.
    """
    per_day = materialize(
        _events(events, need_time=True)
        .groupBy(F.to_date("ts").alias("day"), "session_id")
        .agg(_has("BOOKING").alias("booked"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_sessions"), F.count_if("booked").alias("booking_sessions")),
        "daily-sessions")
    days = (per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return (days.join(per_day, "day", "left")
            .select("day", F.coalesce("active_sessions", F.lit(0)).alias("active_sessions"),
                    F.coalesce("booking_sessions", F.lit(0)).alias("booking_sessions"))
            .withColumn("active_7d", F.sum("active_sessions").over(trailing)))


def late_event_report(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per arrival day: events, unreadable event times, late arrivals and the worst delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return (_events(events, need_session=False)
            .groupBy(F.to_date("received_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("ts").isNull()).alias("unparsed"),
                 F.count_if(delay > F.lit(threshold_seconds * 1_000_000)).alias("late"),
                 (F.max(delay) / F.lit(1_000_000)).alias("max_delay_seconds")))


def approx_distinct_sessions_daily(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sessions per UTC day (HyperLogLog++, relative standard deviation ``rsd``).

    Re-delivered copies carry the same session_id, so they do not move the
    estimate; no de-duplication shuffle is needed.
    """
    ts = parse_event_time("event_time")
    return (events.where(F.col("session_id").isNotNull())
            .withColumn("ts", ts).where(F.col("ts").isNotNull())
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_estimate")))


# --------------------------------------------------------------------------
# ordered sequences within a session
# --------------------------------------------------------------------------

def event_transition_counts(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often each event type directly follows each other one within a session."""
    ev = _events(events, need_time=True).select("session_id", "ts", "event_id", "event_name")
    steps = with_predecessor(ev, ["session_id"], ["ts", "event_id"], ["event_name"],
                             time_bucket("ts", bucket_seconds))
    counts = (steps.where(F.col("prev_event_name").isNotNull())
              .groupBy(F.col("prev_event_name").alias("from_event"), F.col("event_name").alias("to_event"))
              .agg(F.count(F.lit(1)).alias("transitions")))
    out_of = F.sum("transitions").over(Window.partitionBy("from_event"))
    return counts.select("from_event", "to_event", "transitions", (F.col("transitions") / out_of).alias("share"))


def viewed_next_pairs(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often one product's detail view is directly followed by another's in the same session."""
    views = (_events(events, need_time=True)
             .where((F.col("event_name") == "ITEM_DETAIL") & F.col("product_id").isNotNull())
             .select("session_id", "ts", "event_id", "product_id"))
    steps = with_predecessor(views, ["session_id"], ["ts", "event_id"], ["product_id"],
                             time_bucket("ts", bucket_seconds))
    return (steps.where(F.col("prev_product_id").isNotNull() & (F.col("prev_product_id") != F.col("product_id")))
            .groupBy(F.col("prev_product_id").alias("from_product"), F.col("product_id").alias("to_product"))
            .agg(F.count(F.lit(1)).alias("steps")))


def sessions_from_time_gaps(events: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Split sessions into visits wherever more than ``gap_minutes`` pass between consecutive events."""
    ev = _events(events, need_time=True).select("session_id", "ts", "event_id")
    bucket = time_bucket("ts", bucket_seconds)
    with_prev = with_predecessor(ev, ["session_id"], ["ts", "event_id"], ["ts"], bucket)
    starts = with_prev.withColumn(
        "_start", F.col("prev_ts").isNull()
        | ((F.unix_micros("ts") - F.unix_micros("prev_ts")) > F.lit(gap_minutes * 60 * 1_000_000)))
    numbered = with_running_count(starts, ["session_id"], ["ts", "event_id"], "_start", "visit_no", bucket)
    return (numbered.groupBy("session_id", F.col("visit_no").cast("int").alias("visit_no"))
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                 F.count(F.lit(1)).alias("events")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the source tables).
# --------------------------------------------------------------------------

_DEDUPED_SQL = f"""
ev AS (SELECT *, {EVENT_TS_SQL} AS ts
       FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
             FROM shop_click_events) WHERE rn = 1)
"""

EVENT_TIME_PARSE_SQL = f"""
SELECT event_id, event_time AS event_time_text, ts AS event_ts,
       CAST(epoch_us(ts) // 1000000 AS BIGINT) AS epoch_second, ts IS NOT NULL AS parsed
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM shop_click_events)
"""

SESSION_FUNNEL_SQL = f"""
WITH {_DEDUPED_SQL},
     s AS (SELECT session_id, bool_or(event_name IN ('SEARCH', 'ITEM_DETAIL')) AS browse,
                  bool_or(event_name = 'ADD_TO_CART') AS cart, bool_or(event_name = 'BOOKING') AS booking
           FROM ev WHERE session_id IS NOT NULL GROUP BY session_id),
     t AS (SELECT count(*) AS visit, count(*) FILTER (WHERE browse) AS browse,
                  count(*) FILTER (WHERE cart) AS cart, count(*) FILTER (WHERE booking) AS booking FROM s)
SELECT 1 AS step_order, 'visit' AS step, visit AS sessions, visit / visit AS share_of_visits FROM t
UNION ALL SELECT 2, 'browse', browse, browse / visit FROM t
UNION ALL SELECT 3, 'cart', cart, cart / visit FROM t
UNION ALL SELECT 4, 'booking', booking, booking / visit FROM t
"""

FUNNEL_BY_TRAFFIC_SOURCE_SQL = f"""
WITH {_DEDUPED_SQL},
     s AS (SELECT session_id, CAST(min(ts) AS DATE) AS day,
                  bool_or(event_name IN ('SEARCH', 'ITEM_DETAIL')) AS browse,
                  bool_or(event_name = 'ADD_TO_CART') AS cart, bool_or(event_name = 'BOOKING') AS booking
           FROM ev WHERE session_id IS NOT NULL GROUP BY session_id),
     src AS (SELECT DISTINCT session_id, upper(trim(traffic_source)) AS traffic_source
             FROM ev WHERE session_id IS NOT NULL AND traffic_source IS NOT NULL)
SELECT day, traffic_source, count(*) AS visits, count(*) FILTER (WHERE browse) AS browsing,
       count(*) FILTER (WHERE cart) AS carts, count(*) FILTER (WHERE booking) AS bookings,
       count(*) FILTER (WHERE booking) / count(*) AS conversion
FROM s JOIN src USING (session_id) WHERE day IS NOT NULL
GROUP BY day, traffic_source
"""

ABANDONED_CART_SESSIONS_SQL = f"""
WITH {_DEDUPED_SQL}
SELECT session_id, count(*) FILTER (WHERE event_name = 'ADD_TO_CART') AS cart_events,
       CAST(sum(quantity) FILTER (WHERE event_name = 'ADD_TO_CART') AS BIGINT) AS cart_quantity,
       CAST(sum(quantity * item_price) FILTER (WHERE event_name = 'ADD_TO_CART') AS DECIMAL(38,2)) AS cart_value,
       max(ts) AS last_event_at
FROM ev
WHERE session_id IS NOT NULL
  AND session_id NOT IN (SELECT session_id FROM shop_transactions WHERE session_id IS NOT NULL)
GROUP BY session_id
HAVING count(*) FILTER (WHERE event_name = 'ADD_TO_CART') > 0
   AND NOT coalesce(bool_or(event_name = 'BOOKING'), false)
"""

SESSION_EVENT_SUMMARY_SQL = f"""
WITH {_DEDUPED_SQL}
SELECT session_id, count(*) AS events, min(ts) AS first_at, max(ts) AS last_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000 AS duration_seconds,
       count(*) FILTER (WHERE event_name = 'CLICK') AS clicks,
       count(*) FILTER (WHERE event_name = 'SEARCH') AS searches,
       count(*) FILTER (WHERE event_name = 'ADD_TO_CART') AS carts,
       coalesce(bool_or(event_name = 'BOOKING'), false) AS booked,
       coalesce(list_sort(list_distinct(list(traffic_source))), []) AS sources
FROM ev WHERE session_id IS NOT NULL GROUP BY session_id
"""

PRODUCT_VIEW_TO_CART_RATE_SQL = f"""
WITH {_DEDUPED_SQL},
     p AS (SELECT product_id, session_id, count(*) FILTER (WHERE event_name = 'ITEM_DETAIL') AS v,
                  count(*) FILTER (WHERE event_name = 'ADD_TO_CART') AS c
           FROM ev WHERE product_id IS NOT NULL GROUP BY product_id, session_id)
SELECT product_id, CAST(sum(v) AS BIGINT) AS views, CAST(sum(c) AS BIGINT) AS carts,
       count(*) FILTER (WHERE session_id IS NOT NULL AND v > 0) AS view_sessions,
       count(*) FILTER (WHERE session_id IS NOT NULL AND v > 0 AND c > 0) AS converted_sessions,
       CASE WHEN count(*) FILTER (WHERE session_id IS NOT NULL AND v > 0) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE session_id IS NOT NULL AND v > 0 AND c > 0)
                 / count(*) FILTER (WHERE session_id IS NOT NULL AND v > 0) END AS view_to_cart
FROM p GROUP BY product_id HAVING sum(v) + sum(c) > 0
"""

HOURLY_EVENT_VOLUME_SQL = f"""
WITH {_DEDUPED_SQL}
SELECT date_trunc('hour', ts) AS hour, event_name, upper(trim(traffic_source)) AS traffic_source,
       count(*) AS events, count(DISTINCT session_id) AS sessions
FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_ACTIVE_SESSIONS_SQL = f"""
WITH {_DEDUPED_SQL},
     s AS (SELECT CAST(ts AS DATE) AS day, session_id, bool_or(event_name = 'BOOKING') AS booked
           FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT day, count(*) AS active_sessions, count(*) FILTER (WHERE booked) AS booking_sessions
           FROM s GROUP BY day),
     r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT r.day, coalesce(d.active_sessions, 0) AS active_sessions,
       coalesce(d.booking_sessions, 0) AS booking_sessions,
       CAST(sum(coalesce(d.active_sessions, 0)) OVER (ORDER BY r.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS active_7d
FROM r LEFT JOIN d USING (day)
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_DEDUPED_SQL}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, count(*) AS events,
       count(*) FILTER (WHERE ts IS NULL) AS unparsed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000 AS max_delay_seconds
FROM ev GROUP BY 1
"""

EVENT_TRANSITION_COUNTS_SQL = f"""
WITH {_DEDUPED_SQL},
     o AS (SELECT lag(event_name) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS from_event,
                  event_name AS to_event
           FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT from_event, to_event, count(*) AS transitions FROM o WHERE from_event IS NOT NULL GROUP BY 1, 2)
SELECT from_event, to_event, transitions, transitions / sum(transitions) OVER (PARTITION BY from_event) AS share
FROM c
"""

VIEWED_NEXT_PAIRS_SQL = f"""
WITH {_DEDUPED_SQL},
     o AS (SELECT lag(product_id) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS from_product,
                  product_id AS to_product
           FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL AND event_name = 'ITEM_DETAIL'
                     AND product_id IS NOT NULL)
SELECT from_product, to_product, count(*) AS steps FROM o
WHERE from_product IS NOT NULL AND from_product <> to_product GROUP BY 1, 2
"""

SESSIONS_FROM_TIME_GAPS_SQL = f"""
WITH {_DEDUPED_SQL},
     o AS (SELECT session_id, ts, event_id,
                  lag(ts) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS prev_ts
           FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL),
     f AS (SELECT *, CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000
                          THEN 1 ELSE 0 END AS s FROM o),
     n AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY ts, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no FROM f)
SELECT session_id, CAST(visit_no AS INTEGER) AS visit_no, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS events
FROM n GROUP BY session_id, visit_no
"""


def cart_to_booking_latency(events: DataFrame) -> DataFrame:
    """Per session that booked in the app: first cart addition, first booking, and minutes between.

    Only sessions whose first cart addition precedes their first booking are
    reported; the gap measures how long shoppers take to check out.
    """
    cart = F.min(F.when(F.col("event_name") == "ADD_TO_CART", F.col("ts")))
    booking = F.min(F.when(F.col("event_name") == "BOOKING", F.col("ts")))
    return (_events(events, need_time=True)
            .groupBy("session_id").agg(cart.alias("first_cart_at"), booking.alias("first_booking_at"))
            .where(F.col("first_cart_at") < F.col("first_booking_at"))
            .withColumn("minutes_to_book",
                        (F.unix_micros("first_booking_at") - F.unix_micros("first_cart_at")) / F.lit(60_000_000)))


CART_TO_BOOKING_LATENCY_SQL = f"""
WITH {_DEDUPED_SQL}
SELECT session_id, first_cart_at, first_booking_at,
       (epoch_us(first_booking_at) - epoch_us(first_cart_at)) / 60000000 AS minutes_to_book
FROM (SELECT session_id, min(ts) FILTER (WHERE event_name = 'ADD_TO_CART') AS first_cart_at,
             min(ts) FILTER (WHERE event_name = 'BOOKING') AS first_booking_at
      FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id)
WHERE first_cart_at < first_booking_at
"""


def booking_attribution(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bookings and their value credited to the traffic source that brought the session in.

    A booking session's source is the normalised (trimmed, upper-cased)
    traffic_source of its first event with a readable time and a source, ties
    broken by event_id; a booking is a distinct booking_id with a session, its
    value the greatest total_amount. Bookings whose session has no such event
    are credited to null. The first event is a per-session minimum, so a hot
    session is reduced by partial aggregation.
    """
    touch = (_events(events, need_time=True).where(F.col("traffic_source").isNotNull())
             .groupBy("session_id")
             .agg(F.min(F.struct("ts", "event_id", F.upper(F.trim("traffic_source")).alias("source")))
                  .alias("first"))
             .select("session_id", F.col("first.source").alias("traffic_source")))
    bookings = (transactions.where(F.col("session_id").isNotNull())
                .groupBy("booking_id", "session_id").agg(F.max("total_amount").alias("value")))
    return (bookings.join(touch, "session_id", "left")
            .groupBy("traffic_source")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("value").cast("decimal(38,2)").alias("revenue")))


BOOKING_ATTRIBUTION_SQL = f"""
WITH {_DEDUPED_SQL},
     t AS (SELECT session_id, arg_min(upper(trim(traffic_source)), (ts, event_id)) AS traffic_source
           FROM ev WHERE session_id IS NOT NULL AND ts IS NOT NULL AND traffic_source IS NOT NULL
           GROUP BY session_id),
     b AS (SELECT booking_id, session_id, max(total_amount) AS value FROM shop_transactions
           WHERE session_id IS NOT NULL GROUP BY booking_id, session_id)
SELECT t.traffic_source, count(*) AS bookings, CAST(sum(b.value) AS DECIMAL(38,2)) AS revenue
FROM b LEFT JOIN t USING (session_id) GROUP BY t.traffic_source
"""
