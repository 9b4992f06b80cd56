"""Erase customers from the lake: their register rows, booking lines and click events.

What an erasure removes is worked out first, from the tables as they are, and
stored with the receipts. Then each table is rewritten without the erased rows.
A run that stopped part way is repeated with the same request name: it takes the
stored plan and rewrites only the tables that are left.

Older versions of the tables still hold the erased rows. Those that the same
``LakeTables`` wrote are removed; ``older_versions`` names the others, which an
operator has to remove to complete the erasure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.tables import LakeTables

REGISTER, LINES, EVENTS = "shop_customers", "shop_transactions", "shop_click_events"


def plan_erasure(lake: LakeTables, ids: DataFrame, folder: str) -> None:
    """Store the sessions to erase and, last, a receipt for each listed customer under ``folder``."""
    listed = ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    lines = lake.read(LINES).select("customer_id", "session_id").join(listed, "customer_id", "left_semi")
    lake.write(lines.where(F.col("session_id").isNotNull()).distinct(), f"{folder}/sessions")
    sessions = lake.read(f"{folder}/sessions")
    in_session = lake.read(EVENTS).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    counts = [lake.read(REGISTER).groupBy("customer_id").agg(F.count(F.lit(1)).alias("register_rows")),
              lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("booking_lines")),
              sessions.join(in_session, "session_id").groupBy("customer_id").agg(F.sum("n").alias("click_events"))]
    receipts = listed
    for count in counts:
        receipts = receipts.join(count, "customer_id", "left")
    lake.write(receipts.fillna(0), f"{folder}/receipts")


def erase_customers(lake: LakeTables, ids: DataFrame, request: str) -> DataFrame:
    """Erase the customers listed in ``ids`` (customer_id) from the lake's three tables; returns the receipts.

    A receipt gives the rows erased for a customer, zeros included. An event in a
    session that several of them booked in counts for each. Null ids match nothing.
    """
    folder = f"erasures/{request}"
    if lake.latest(f"{folder}/receipts") is None:
        plan_erasure(lake, ids, folder)
    receipts = lake.read(f"{folder}/receipts")
    erased = {EVENTS: lake.read(f"{folder}/sessions").select("session_id").distinct(),
              LINES: receipts.select("customer_id"), REGISTER: receipts.select("customer_id")}
    for table, keys in erased.items():
        if lake.latest(table).get("fingerprint") != folder:
            kept = lake.read(table)
            lake.write(kept.join(keys, keys.columns, "left_anti").select(*kept.columns), table, fingerprint=folder)
        lake.remove_own_older_versions(table)
    return receipts
