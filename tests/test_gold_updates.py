"""Gold tables after updates against a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.operators import gold, silver
from vitrine.plans.gold_updates import GoldUpdates, gold_incremental_update_job, gold_rows
from vitrine.plans.tables import LakeTables
from vitrine.sources.tables import read_sources


def _silver(spark, folder):
    products, customers, lines, events = read_sources(spark, folder, "shop_products", "shop_customers", "shop_transactions",
                                                      "shop_click_events")
    return (silver.silver_transaction(lines), silver.silver_click_stream(events), silver.silver_product(products),
            silver.silver_customer(customers))


def _rebuilt(lines, events, products, customers):
    return {"product_transaction": gold.product_sales(lines, products),
            "user_transaction_product": gold.customer_orders(lines, customers),
            "user_stream_click": gold.customer_engagement(events, lines, customers)}



def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batches_in_any_order_equal_a_rebuild(spark, odd, scratch):
    lines, events, products, customers = (df.persist() for df in _silver(spark, odd))
    lake = LakeTables(spark, scratch)
    updates = GoldUpdates(lake, most_parts=2)
    # lines and events of one session arrive in different batches
    of_line, of_event = F.pmod(F.xxhash64(*lines.columns), F.lit(3)), F.pmod(F.xxhash64(*events.columns), F.lit(3))
    for batch in (2, 0, 1):
        assert updates.apply(lines.where(of_line == batch), events.where(of_event == (batch + 1) % 3), products, customers)
    assert not updates.apply(lines.where(of_line == 0), events.where(of_event == 1), products, customers)
    for table, want in _rebuilt(lines, events, products, customers).items():
        assert _rows(lake.read(f"gold/{table}")) == _rows(want)


def test_stopped_update_is_completed_by_running_it_again(spark, sf0001, scratch, monkeypatch):
    lines, events, products, customers = _silver(spark, sf0001)
    lake = LakeTables(spark, scratch)
    updates = GoldUpdates(lake)
    monkeypatch.setattr(GoldUpdates, "_write_tables", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        updates.apply(lines, events, products, customers)
    monkeypatch.undo()
    assert not updates.apply(lines, events, products, customers)
    assert _rows(lake.read("gold/user_stream_click")) == _rows(gold.customer_engagement(events, lines, customers))


@pytest.mark.parametrize("cutoff", ["2022-05-01 00:00:00", "2023-07-01 00:00:00"])
def test_job_equals_a_rebuild_for_any_cutoff(spark, sf001, cutoff):
    got = gold_incremental_update_job(spark, sf001, cutoff)
    assert _rows(got.drop("rows_before")) == _rows(gold_rows(_rebuilt(*_silver(spark, sf001))))
    assert got.where("rows_before > row_count").count() == 0 < got.where("rows_before < row_count").count()
