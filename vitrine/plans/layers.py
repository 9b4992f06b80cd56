"""Layer jobs: land bronze, conform silver, build gold, each as committed lake tables.

Every job reads its inputs from the previous layer's committed tables and
commits its output atomically (see ``vitrine.plans.tables``). Table names are
``<layer>/<table>``.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame

from vitrine.operators import gold, silver
from vitrine.plans.tables import LakeTables
from vitrine.schemas import SILVER_TABLES

# Gold table name -> (builder, silver inputs in call order).
GOLD_TABLES = {
    "product_transaction": (gold.product_sales, ("transaction", "product")),
    "user_transaction_product": (gold.customer_orders, ("transaction", "customer")),
    "user_stream_click": (gold.customer_engagement, ("click_stream", "transaction", "customer")),
}


def fingerprint(*parts) -> str:
    """A stable digest of a job's parameters and input versions."""
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:20]


def input_version(lake: LakeTables, name: str) -> str | None:
    """The data folder of a table's committed version, or None if it was never committed."""
    record = lake.latest(name)
    return record["data"] if record else None


def land_bronze(lake: LakeTables, df: DataFrame, table: str, files: int | None = 4,
                split_by: str | None = None, fingerprint_: str | None = None) -> dict:
    """Land a table in bronze: either ``files`` round-robin files or one folder per ``split_by`` value.

    Versions that the same ``lake`` landed before are removed.
    """
    record = lake.write(df, f"bronze/{table}", files=None if split_by else files,
                        partition_by=[split_by] if split_by else None, fingerprint=fingerprint_)
    lake.remove_own_older_versions(f"bronze/{table}")
    return record


def conform_silver(lake: LakeTables, silver_name: str, source: DataFrame,
                   fingerprint_: str | None = None) -> dict:
    """Conform one source (or bronze) table and commit it as ``silver/<name>``.

    The product table keeps ``season`` as a folder split so that season
    filters prune whole folders.
    """
    _, _, split = SILVER_TABLES[silver_name]
    df = silver.conform_table(source, silver_name)
    return lake.write(df, f"silver/{silver_name}", partition_by=[split] if split else None,
                      fingerprint=fingerprint_)


def build_gold(lake: LakeTables, gold_name: str, fingerprint_: str | None = None, **params) -> dict:
    """Build one gold table from the committed silver tables and commit it."""
    builder, inputs = GOLD_TABLES[gold_name]
    frames = [lake.read(f"silver/{name}") for name in inputs]
    return lake.write(builder(*frames, **params), f"gold/{gold_name}", fingerprint=fingerprint_)
