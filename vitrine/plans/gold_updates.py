"""Gold tables kept current from newly arrived booking lines and click events.

Instead of the history itself, what the gold tables need of it is stored: sums,
counts and extremes by product, customer and session. Each batch of arrivals
adds a small part of its own, and the tables are put together from the parts.
Old click events are therefore never read again, however long the history is.

Customer engagement multiplies booking lines by the events of their session, so
a new event changes what old lines count for, and the reverse. For the sessions
that a batch touches, what their customers counted before is taken off and what
they count now is added; all other sessions are left alone.

All parts of a batch become visible in one commit, which also remembers the
batch by its content: rows that arrive again as the same batch change nothing,
and an update that stopped part way is simply run again. After ``most_parts``
batches the parts are merged into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.times import epoch_second, parse_event_time
from vitrine.operators import gold, silver
from vitrine.plans.tables import LakeTables, read_committed
from vitrine.session import apply_settings, run_folder
from vitrine.sources.tables import read_sources

STATE = "state/gold"

#: Stored measures that don't add up but have an extreme; all others are sums.
EXTREMES = {"price_min": F.min, "price_max": F.max, "first_order_date": F.min, "last_order_date": F.max,
            "first_second": F.min, "last_second": F.max}
KEYS = {"product_lines": ["product_id"], "customer_lines": ["customer_id"], "sessions": ["session_id"],
        "session_lines": ["session_id", "customer_id"], "engagement": ["customer_id"]}


def merge_parts(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key from the parts of several batches."""
    return rows.groupBy(*key).agg(*[EXTREMES.get(c, F.sum)(c).alias(c) for c in rows.columns if c not in key])


def session_measures(events: DataFrame, traffic_source: str = "MOBILE") -> DataFrame:
    """Per session: its first and last second over all events, and sums over those of one traffic source.

    Each sum comes with the number of its terms that aren't null, as it is null itself without any.
    """
    here = F.col("traffic_source") == F.lit(traffic_source)
    quantity, second = F.col("cart_quantity").cast("long"), epoch_second(parse_event_time("event_time"))
    terms = {"quantity": quantity,
             "added": F.when(F.col("event_name") == "ADD_TO_CART", quantity).otherwise(0),
             "booked": F.when(F.col("event_name") == "BOOKING", quantity).otherwise(0)}
    sums = [f(F.when(here, term)).alias(f"{name}_{kind}") for name, term in terms.items()
            for kind, f in (("sum", F.sum), ("n", F.count))]
    return (events.where(F.col("session_id").isNotNull()).groupBy("session_id")
            .agg(F.min(second).alias("first_second"), F.max(second).alias("last_second"),
                 F.count_if(here).alias("events"), F.count_if(here & (F.col("event_name") == "CLICK")).alias("clicks"), *sums))


def engagement_measures(session_lines: DataFrame, sessions: DataFrame, sign: int = 1) -> DataFrame:
    """Per customer: the sums of the join of booking lines to their sessions' events."""
    weight = (F.col("lines") * sign).cast("decimal(20,0)")
    duration = F.col("last_second") - F.col("first_second")
    rows = weight * F.col("events")
    measures = {"events": rows, "clicks": weight * F.col("clicks"),
                "duration_sum": rows * F.coalesce(duration, F.lit(0)), "duration_n": F.when(duration.isNotNull(), rows).otherwise(0)}
    measures |= {f"{name}_{kind}": weight * F.coalesce(f"{name}_{kind}", F.lit(0))
                 for name in ("quantity", "added", "booked") for kind in ("sum", "n")}
    return (session_lines.join(sessions, "session_id").groupBy("customer_id")
            .agg(*[F.sum(measure).cast("decimal(38,0)").alias(name) for name, measure in measures.items()]))


def engagement_of_measures(sums: DataFrame, customers: DataFrame) -> DataFrame:
    """The gold engagement table from the measures of all lines by customer."""
    listings = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))

    def total(name: str):
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") * F.col("k")).cast("long")

    return (sums.where("events > 0").join(listings, "customer_id").select(
        "customer_id", (F.col("events") * F.col("k")).cast("long").alias("total_sessions"),
        gold.ratio(F.col("duration_sum"), F.col("duration_n")).alias("avg_session_time_seconds"),
        (F.col("clicks") * F.col("k")).cast("long").alias("total_clicks"),
        gold.ratio(F.col("quantity_sum"), F.col("quantity_n")).alias("avg_quantity_per_session"),
        total("added").alias("total_added_to_cart"), total("booked").alias("total_booked"),
        (total("added") - total("booked")).alias("abandoned_carts")))


def content_of(rows: DataFrame) -> str:
    """Number of rows and a sum of their hashes, which don't depend on their order."""
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1] or 0}"


class GoldUpdates:
    """The gold tables of a lake, brought up to date one batch of arrivals at a time."""

    def __init__(self, lake: LakeTables, most_parts: int = 16):
        self.lake, self.most_parts = lake, most_parts

    def _stored(self, record: dict | None, name: str) -> DataFrame | None:
        folders = record["parts"][name] if record else []
        return self.lake.spark.read.parquet(*folders) if folders else None

    def _store(self, name: str, rows: DataFrame) -> str:
        """Write a part; decimals get one type, so that parts and their sums can be read together."""
        folder = self.lake.new_data_dir(f"{STATE}/{name}")
        rows.select(*[F.col(f.name).cast(T.DecimalType(38, f.dataType.scale)) if isinstance(f.dataType, T.DecimalType)
                      else F.col(f.name) for f in rows.schema]).write.parquet(folder)
        return folder

    def _engagement_change(self, record: dict | None, parts: dict[str, str]) -> DataFrame:
        """What the sessions of a batch count for now, less what they did before."""
        read = self.lake.spark.read.parquet
        new = {name: read(parts[name]) for name in ("sessions", "session_lines")}
        old = {name: self._stored(record, name) for name in new}
        if record is None:
            return engagement_measures(new["session_lines"], new["sessions"])
        touched = new["sessions"].select("session_id").union(new["session_lines"].select("session_id")).distinct()
        before = {name: merge_parts(rows.join(touched, "session_id", "left_semi"), KEYS[name]) for name, rows in old.items()}
        now = {name: merge_parts(rows.unionByName(new[name]), KEYS[name]) for name, rows in before.items()}
        change = engagement_measures(now["session_lines"], now["sessions"]).unionByName(
            engagement_measures(before["session_lines"], before["sessions"], -1))
        return merge_parts(change, ["customer_id"])

    def apply(self, lines: DataFrame, events: DataFrame, products: DataFrame, customers: DataFrame) -> bool:
        """Add silver booking lines and click events to the gold tables; False if that batch was in them already.

        The first batch may be the whole history.
        """
        record, batch = self.lake.latest(STATE), f"{content_of(lines)} {content_of(events)}"
        new = record is None or batch not in record["applied"]
        if new:
            with_session = lines.where(F.col("session_id").isNotNull() & F.col("customer_id").isNotNull())
            parts = {name: self._store(name, rows) for name, rows in {
                "product_lines": gold.line_measures_by_product(lines),
                "customer_lines": gold.line_measures_by_customer(lines),
                "sessions": session_measures(events),
                "session_lines": with_session.groupBy("session_id", "customer_id").agg(F.count(F.lit(1)).alias("lines")),
            }.items()}
            parts["engagement"] = self._store("engagement", self._engagement_change(record, parts))
            folders = {name: [*(record["parts"][name] if record else []), folder] for name, folder in parts.items()}
            if len(folders["sessions"]) > self.most_parts:
                folders = {name: [self._store(name, merge_parts(self.lake.spark.read.parquet(*all_parts), KEYS[name]))]
                           for name, all_parts in folders.items()}
            record = self.lake.commit(STATE, {"parts": folders, "applied": [*(record["applied"] if record else []), batch]})
        self._write_tables(record, products, customers)
        return new

    def _write_tables(self, record: dict, products: DataFrame, customers: DataFrame) -> None:
        """Put the gold tables together from the parts, but for those that have them all already."""
        tables = {"product_transaction": ("product_lines", lambda rows: gold.sales_of_measures(rows, products)),
                  "user_transaction_product": ("customer_lines", lambda rows: gold.orders_of_measures(rows, customers)),
                  "user_stream_click": ("engagement", lambda rows: engagement_of_measures(rows, customers))}
        for table, (part, build) in tables.items():
            version = f"{STATE} {record['sequence']}"
            if (self.lake.latest(f"gold/{table}") or {}).get("fingerprint") != version:
                self.lake.write(build(merge_parts(self._stored(record, part), KEYS[part])), f"gold/{table}", fingerprint=version)


#: Reported name, key, row count and value of each gold table.
REPORTED = {"product_transaction": ("gold_product_sales", "product_id", "total_sales_count", "total_revenue"),
            "user_transaction_product": ("gold_customer_orders", "customer_id", "total_orders", "total_spent"),
            "user_stream_click": ("gold_customer_engagement", "customer_id", "total_sessions", "avg_session_time_seconds")}


def gold_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, row_count, value): a row for each row of the gold tables."""
    return reduce(DataFrame.unionByName, [
        tables[table].select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.col(count).alias("row_count"),
                             F.col(value).alias("value")) for table, (name, key, count, value) in REPORTED.items()])


def gold_incremental_update_job(spark: SparkSession, sf_dir: str, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Build the gold tables up to ``cutoff`` (UTC), then update them with all that arrived later.

    Returns each gold row after the update, with the number of rows it counted before.
    """
    apply_settings(spark)
    lake = LakeTables(spark, run_folder(spark, "gold-updates"))
    products, customers, lines, events = read_sources(spark, sf_dir, "shop_products", "shop_customers", "shop_transactions",
                                                      "shop_click_events")
    dimensions = silver.silver_product(products), silver.silver_customer(customers)
    at = F.lit(f"{cutoff}+00:00").cast("timestamp")
    late_line, late_event = (F.coalesce(F.col(time) >= at, F.lit(False)) for time in ("created_at", "received_at"))
    updates = GoldUpdates(lake)
    updates.apply(silver.silver_transaction(lines.where(~late_line)), silver.silver_click_stream(events.where(~late_event)),
                  *dimensions)
    before = gold_rows({table: read_committed(spark, lake.latest(f"gold/{table}")) for table in REPORTED})
    updates.apply(silver.silver_transaction(lines.where(late_line)), silver.silver_click_stream(events.where(late_event)),
                  *dimensions)
    now = gold_rows({table: lake.read(f"gold/{table}") for table in REPORTED})
    before = before.select("table_name", "id", F.col("row_count").alias("rows_before"))
    return now.join(before, ["table_name", "id"], "left").select(
        "table_name", "id", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "row_count", "value")
