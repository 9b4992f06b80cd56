"""The full refresh: layers in order, whole sources at fraction 1 give the direct gold tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vitrine.operators import gold
from vitrine.plans.refresh import RefreshSettings, refresh
from vitrine.plans.tables import LakeTables
from vitrine.sources.csv import write_csv
from vitrine.sources.tables import read_source


def test_refresh_at_fraction_one_equals_direct_gold(spark, odd, scratch):
    settings = RefreshSettings(fractions={t: 1.0 for t in RefreshSettings().fractions})
    report = refresh(spark, odd, scratch, settings)
    assert [layer for layer, *_ in report] == ["sample"] * 4 + ["bronze"] * 4 + ["silver"] * 4 + ["gold"] * 3
    counts = {(layer, t): n for layer, t, n, _ in report}
    for source, silver_name in (("shop_products", "product"), ("shop_customers", "customer"),
                                ("shop_transactions", "transaction"), ("shop_click_events", "click_stream")):
        assert counts[("silver", silver_name)] == read_source(spark, odd, source).count()
    lake = LakeTables(spark, scratch)
    assert_same_rows(lake.read("gold/product_transaction"), gold.GOLD_PRODUCT_SALES_SQL, odd)
    assert_same_rows(lake.read("gold/user_transaction_product"), gold.GOLD_CUSTOMER_ORDERS_SQL, odd)
    assert_same_rows(lake.read("gold/user_stream_click"), gold.GOLD_CUSTOMER_ENGAGEMENT_SQL, odd)


def test_sources_may_be_csv(spark, sf0001, scratch):
    for name in RefreshSettings().fractions:
        write_csv(read_source(spark, sf0001, name), f"{scratch}/csv/{name}.csv")
    settings = RefreshSettings(fractions={t: 1.0 for t in RefreshSettings().fractions})
    from_csv = refresh(spark, scratch + "/csv", scratch + "/lake", settings)
    assert from_csv == refresh(spark, sf0001, scratch + "/lake2", settings)


def test_default_fractions_sample_the_big_tables(spark, sf001, scratch):
    report = {(layer, t): n for layer, t, n, _ in refresh(spark, sf001, scratch, RefreshSettings(),
                                                          run_layers=("sample",))}
    events = read_source(spark, sf001, "shop_click_events").count()
    assert report[("sample", "shop_products")] == read_source(spark, sf001, "shop_products").count()
    assert 0 < report[("sample", "shop_click_events")] < events * 0.02


def test_uncommitted_write_is_invisible(spark, odd, scratch):
    lake = LakeTables(spark, scratch)
    lake.write(read_source(spark, odd, "shop_customers"), "bronze/customers")
    read_source(spark, odd, "shop_products").write.parquet(lake.new_data_dir("bronze/customers"))
    assert lake.read("bronze/customers").columns == read_source(spark, odd, "shop_customers").columns


def test_files_are_filled_evenly_without_a_shuffle(spark, scratch):
    """Shuffled rows are several times larger than columns, and the task of a file takes all of its rows."""
    lake = LakeTables(spark, scratch)
    rows = spark.range(0, 400, 1, 10).selectExpr("id", "if(id % 3 = 0, null, concat(' ', id)) AS label")
    dealt = lake._dealt(rows, 4, lake.new_data_dir("bronze/t"))
    assert "Exchange" not in dealt._jdf.queryExecution().executedPlan().toString()
    data = lake.write(rows, "bronze/t", files=4)["data"]
    per_file = spark.read.parquet(data).groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 4 and all(95 <= r["count"] <= 105 for r in per_file)
    assert set(lake.read("bronze/t").collect()) == set(rows.collect())
    assert lake.write(rows.where("id < 0"), "bronze/t", files=4) and lake.read("bronze/t").count() == 0
