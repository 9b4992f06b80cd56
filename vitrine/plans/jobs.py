"""Runnable jobs: each takes a session and the folder of source tables.

Jobs that the shop runs as layer steps write committed lake tables under a
fresh run folder inside the cluster's shared folder (``spark.checkpoint.dir``)
and return the table read back; read-only reports return their DataFrame
directly. All read the whole source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import (customers, demand, gold, graph, joins, models, price_summaries, quality,
                               recommendations, sales, sessions, silver, text)
from vitrine.plans import layers
from vitrine.plans.tables import LakeTables
from vitrine.session import apply_settings, run_folder
from vitrine.sources.tables import read_source

SILVER_SOURCES = {
    "product": "shop_products",
    "customer": "shop_customers",
    "transaction": "shop_transactions",
    "click_stream": "shop_click_events",
}


def _lake(spark: SparkSession, label: str) -> LakeTables:
    apply_settings(spark)
    return LakeTables(spark, run_folder(spark, label))


def _silver_job(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, f"silver-{name}")
    layers.conform_silver(lake, name, read_source(spark, sf_dir, SILVER_SOURCES[name]))
    return lake.read(f"silver/{name}")


def silver_product_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the product catalogue to silver, split by season, and read it back."""
    return _silver_job(spark, sf_dir, "product")


def silver_customer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the customer register to silver and read it back."""
    return _silver_job(spark, sf_dir, "customer")


def silver_transaction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform booking lines to silver and read them back."""
    return _silver_job(spark, sf_dir, "transaction")


def silver_click_stream_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform click events to silver and read them back."""
    return _silver_job(spark, sf_dir, "click_stream")


def _gold_job(spark: SparkSession, sf_dir: str, gold_name: str) -> DataFrame:
    lake = _lake(spark, f"gold-{gold_name}")
    _, inputs = layers.GOLD_TABLES[gold_name]
    for name in inputs:
        layers.conform_silver(lake, name, read_source(spark, sf_dir, SILVER_SOURCES[name]))
    layers.build_gold(lake, gold_name)
    return lake.read(f"gold/{gold_name}")


def gold_product_sales_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summer product sales: silver from source, then the gold table, read back."""
    return _gold_job(spark, sf_dir, "product_transaction")


def gold_customer_orders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer order summary: silver from source, then the gold table, read back."""
    return _gold_job(spark, sf_dir, "user_transaction_product")


def gold_customer_engagement_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mobile engagement per customer: silver from source, then the gold table, read back."""
    return _gold_job(spark, sf_dir, "user_stream_click")


def session_duration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seconds from each session's first click event to its last."""
    apply_settings(spark)
    return gold.session_duration(read_source(spark, sf_dir, "shop_click_events"))


def product_sales_by_season_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product sales measures for every season value at once."""
    apply_settings(spark)
    tx = silver.silver_transaction(read_source(spark, sf_dir, "shop_transactions"))
    products = silver.silver_product(read_source(spark, sf_dir, "shop_products"))
    return gold.product_sales_by_season(tx, products)


def filter_season_job(spark: SparkSession, sf_dir: str, season: str = "Summer") -> DataFrame:
    """Catalogue listings of one season, matched exactly."""
    apply_settings(spark)
    return joins.filter_season(read_source(spark, sf_dir, "shop_products"), season)


def filter_traffic_source_job(spark: SparkSession, sf_dir: str, source: str = "MOBILE") -> DataFrame:
    """Click events from one traffic source, matched exactly."""
    apply_settings(spark)
    return joins.filter_traffic_source(read_source(spark, sf_dir, "shop_click_events"), source)


def join_transaction_product_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking lines with the attributes of every listing of their product."""
    apply_settings(spark)
    return joins.transaction_product(read_source(spark, sf_dir, "shop_transactions"),
                                     read_source(spark, sf_dir, "shop_products"))


def join_transaction_customer_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking lines of known customers with their city and country."""
    apply_settings(spark)
    return joins.transaction_customer(read_source(spark, sf_dir, "shop_transactions"),
                                      read_source(spark, sf_dir, "shop_customers"))


def join_session_duration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every click event with the duration of its session."""
    apply_settings(spark)
    return joins.events_with_session_duration(read_source(spark, sf_dir, "shop_click_events"))


def join_transaction_events_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every booking line paired with every click event of its session."""
    apply_settings(spark)
    return joins.transaction_events(read_source(spark, sf_dir, "shop_transactions"),
                                    read_source(spark, sf_dir, "shop_click_events"))


# --------------------------------------------------------------------------
# data quality
# --------------------------------------------------------------------------

def _src(spark: SparkSession, sf_dir: str, *names: str):
    apply_settings(spark)
    frames = [read_source(spark, sf_dir, n) for n in names]
    return frames[0] if len(frames) == 1 else frames


def transaction_dedupe_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking lines without re-delivered copies, committed as a table and read back."""
    lake = _lake(spark, "transaction-dedupe")
    lake.write(quality.transaction_dedupe(_src(spark, sf_dir, "shop_transactions")), "clean/transaction")
    return lake.read("clean/transaction")


def click_event_dedupe_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per click event id, the first delivery."""
    return quality.click_event_dedupe(_src(spark, sf_dir, "shop_click_events"))


def customer_duplicate_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer ids listed more than once, with row and distinct-version counts."""
    return quality.customer_duplicate_report(_src(spark, sf_dir, "shop_customers"))


def duplicate_event_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click event ids delivered more than once, with versions and arrival spread."""
    return quality.duplicate_event_report(_src(spark, sf_dir, "shop_click_events"))


def orphan_booking_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking lines whose customer or product is missing or unknown."""
    return quality.orphan_booking_lines(*_src(spark, sf_dir, "shop_transactions", "shop_customers",
                                              "shop_products"))


def booking_total_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each booking's stated total against its de-duplicated lines, fee and promo."""
    return quality.booking_total_check(_src(spark, sf_dir, "shop_transactions"))


def source_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of the four source tables."""
    names = ("shop_products", "shop_customers", "shop_transactions", "shop_click_events")
    return quality.source_profile(dict(zip(names, _src(spark, sf_dir, *names))))


def products_never_sold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue products that no booking line refers to."""
    return quality.products_never_sold(*_src(spark, sf_dir, "shop_products", "shop_transactions"))


def sessions_without_events_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Booking sessions with booking lines but no click event."""
    return quality.sessions_without_events(*_src(spark, sf_dir, "shop_transactions", "shop_click_events"))


# --------------------------------------------------------------------------
# sales and customers
# --------------------------------------------------------------------------

def product_monthly_sales_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly product sales, committed split by month folders and read back."""
    lake = _lake(spark, "product-monthly-sales")
    lake.write(sales.product_monthly_sales(_src(spark, sf_dir, "shop_transactions")),
               "gold/product_monthly_sales", partition_by=["month"])
    return lake.read("gold/product_monthly_sales")


def category_season_pivot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units per master category, one column per normalised season."""
    return sales.category_season_pivot(*_src(spark, sf_dir, "shop_transactions", "shop_products"))


def revenue_cube_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line revenue over all combinations of gender, category and season, with subtotals."""
    return sales.revenue_cube(*_src(spark, sf_dir, "shop_transactions", "shop_products"))


def top_products_per_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten products with the highest paid revenue in each master category."""
    return sales.top_products_per_category(*_src(spark, sf_dir, "shop_transactions", "shop_products"))


def approx_price_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price of paid lines per category."""
    return sales.approx_price_quantiles(*_src(spark, sf_dir, "shop_transactions", "shop_products"))


def customer_rfm_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each customer with paid bookings."""
    return sales.customer_rfm(_src(spark, sf_dir, "shop_transactions"))


def customer_cohort_retention_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers of each first-booking month who book again in later months."""
    return sales.customer_cohort_retention(_src(spark, sf_dir, "shop_transactions"))


def payment_failure_rate_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of bookings whose payment failed, per payment method."""
    return sales.payment_failure_rate(_src(spark, sf_dir, "shop_transactions"))


def promo_code_usage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promo code applications in the app, redemptions in bookings and discounts given."""
    return sales.promo_code_usage(*_src(spark, sf_dir, "shop_transactions", "shop_click_events"))


def basket_size_distribution_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of bookings by how many distinct products they contain."""
    return sales.basket_size_distribution(_src(spark, sf_dir, "shop_transactions"))


def repeat_purchase_gaps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer booking with the previous one and the hours between them."""
    return sales.repeat_purchase_gaps(_src(spark, sf_dir, "shop_transactions"))


def shipment_geo_grid_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings and value per one-degree cell of shipment location."""
    return sales.shipment_geo_grid(_src(spark, sf_dir, "shop_transactions"))


def co_purchased_pairs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products bought in the same booking, with the booking count."""
    return sales.co_purchased_pairs(_src(spark, sf_dir, "shop_transactions"))


def customer_city_revenue_rollup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line revenue by country and city, with country subtotals and a total."""
    return sales.customer_city_revenue_rollup(*_src(spark, sf_dir, "shop_transactions", "shop_customers"))


def customer_age_band_spend_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line revenue and buyers by the customer's age band at purchase."""
    return sales.customer_age_band_spend(*_src(spark, sf_dir, "shop_transactions", "shop_customers"))


# --------------------------------------------------------------------------
# click stream
# --------------------------------------------------------------------------

def event_time_parse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every click event's time text parsed to a UTC instant and epoch second."""
    return sessions.event_time_parse(_src(spark, sf_dir, "shop_click_events"))


def session_funnel_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions reaching each funnel step: visit, browse, cart, booking."""
    return sessions.session_funnel(_src(spark, sf_dir, "shop_click_events"))


def funnel_by_traffic_source_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The session funnel per traffic source and day of the session's first event."""
    return sessions.funnel_by_traffic_source(_src(spark, sf_dir, "shop_click_events"))


def abandoned_cart_sessions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions that added to cart but neither booked in the app nor have booking lines."""
    return sessions.abandoned_cart_sessions(*_src(spark, sf_dir, "shop_click_events", "shop_transactions"))


def session_event_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One summary row per session: size, span, event mix, sources, booked."""
    return sessions.session_event_summary(_src(spark, sf_dir, "shop_click_events"))


def product_view_to_cart_rate_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: views, cart additions and the share of viewing sessions that carted it."""
    return sessions.product_view_to_cart_rate(_src(spark, sf_dir, "shop_click_events"))


def hourly_event_volume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events and sessions per UTC hour, event name and traffic source."""
    return sessions.hourly_event_volume(_src(spark, sf_dir, "shop_click_events"))


def daily_active_sessions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active and booking sessions per day, with a seven-day trailing total."""
    return sessions.daily_active_sessions(_src(spark, sf_dir, "shop_click_events"))


def late_event_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per arrival day: events, unreadable times, late arrivals and the worst delay."""
    return sessions.late_event_report(_src(spark, sf_dir, "shop_click_events"))


def approx_distinct_sessions_daily_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct sessions per day from a HyperLogLog sketch."""
    return sessions.approx_distinct_sessions_daily(_src(spark, sf_dir, "shop_click_events"))


def event_transition_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each event type directly follows each other one in a session."""
    return sessions.event_transition_counts(_src(spark, sf_dir, "shop_click_events"))


def viewed_next_pairs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often one product's detail view is directly followed by another's."""
    return sessions.viewed_next_pairs(_src(spark, sf_dir, "shop_click_events"))


def sessions_from_time_gaps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions split into visits at gaps of more than thirty minutes."""
    return sessions.sessions_from_time_gaps(_src(spark, sf_dir, "shop_click_events"))


# --------------------------------------------------------------------------
# text and search
# --------------------------------------------------------------------------

def word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Space-token counts over the search text of all click events."""
    return text.word_count(_src(spark, sf_dir, "shop_click_events"), "search_keywords")


def search_term_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised search terms with occurrences and distinct searches."""
    return text.search_term_counts(_src(spark, sf_dir, "shop_click_events"))


def top_search_terms_daily_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty most searched terms on each day."""
    return text.top_search_terms_daily(_src(spark, sf_dir, "shop_click_events"))


def approx_heavy_search_terms_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search terms above a thousandth of all occurrences, from bounded-memory summaries."""
    return text.approx_heavy_search_terms(_src(spark, sf_dir, "shop_click_events"))


# --------------------------------------------------------------------------
# graphs
# --------------------------------------------------------------------------

def customer_identity_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer ids grouped into people through shared devices or e-mails."""
    return graph.customer_identity_clusters(_src(spark, sf_dir, "shop_customers"))


def customer_master_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the master customer table and the booking lines moved to master customers; returns the former."""
    register, transactions = _src(spark, sf_dir, "shop_customers", "shop_transactions")
    lake = _lake(spark, "customer-master")
    lake.write(graph.customer_identity_clusters(register), "silver/customer_person")
    clusters = lake.read("silver/customer_person")
    lake.write(customers.lines_by_person(transactions, clusters), "silver/transaction_by_person")
    lines = lake.read("silver/transaction_by_person")
    lake.write(customers.customer_master(register, clusters, lines), "gold/customer_master")
    return lake.read("gold/customer_master")


def product_view_rank_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products ranked by PageRank over the viewed-next graph."""
    return graph.product_view_rank(sessions.viewed_next_pairs(_src(spark, sf_dir, "shop_click_events")))


# --------------------------------------------------------------------------
# models
# --------------------------------------------------------------------------

def customer_kmeans_segments_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buying customers segmented by k-means on recency, frequency and spend."""
    return models.customer_kmeans_segments(_src(spark, sf_dir, "shop_transactions"))


def purchase_propensity_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per session, the modelled probability of booking from its events before booking."""
    return models.purchase_propensity(*_src(spark, sf_dir, "shop_click_events", "shop_transactions"))


def payment_failure_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per booking, the modelled probability that its payment fails."""
    return models.payment_failure(_src(spark, sf_dir, "shop_transactions"))


def session_similarity_dedupe_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-identical sessions (scripted traffic) found with MinHash buckets."""
    return models.similar_sessions(_src(spark, sf_dir, "shop_click_events"))


# --------------------------------------------------------------------------
# further reports
# --------------------------------------------------------------------------

def cart_to_booking_latency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minutes from the first cart addition to the booking, per session that booked in the app."""
    return sessions.cart_to_booking_latency(_src(spark, sf_dir, "shop_click_events"))


def co_purchase_lift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Co-purchased product pairs with their lift over independent purchase."""
    return sales.co_purchase_lift(_src(spark, sf_dir, "shop_transactions"))


def booking_attribution_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings and value per first-touch traffic source of the booking session."""
    return sessions.booking_attribution(*_src(spark, sf_dir, "shop_click_events", "shop_transactions"))


def customer_lifetime_value_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paid value per cohort and month since first booking, with the running value per customer."""
    return sales.customer_lifetime_value(_src(spark, sf_dir, "shop_transactions"))


def repeat_customer_share_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each month's paid bookings made by customers who had booked before."""
    return sales.repeat_customer_share(_src(spark, sf_dir, "shop_transactions"))


def search_to_booking_terms_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search terms that led to bookings, with the bookings and sessions they led to."""
    return text.search_to_booking_terms(*_src(spark, sf_dir, "shop_click_events", "shop_transactions"))


def search_catalog_coverage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many catalogue products match each phrase that shoppers search for."""
    return text.search_catalog_coverage(*_src(spark, sf_dir, "shop_click_events", "shop_products"))


def product_demand_forecast_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units that each product is expected to sell in each of the coming four weeks."""
    return demand.product_demand_forecast(*_src(spark, sf_dir, "shop_transactions", "shop_products"))


def product_recommendations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten products to recommend to each buying customer."""
    return recommendations.product_recommendations(_src(spark, sf_dir, "shop_transactions"))


def price_quantiles_any_period_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a price summary per day, then answer the 7, 30 and 365 days up to every day from the summaries."""
    lake = _lake(spark, "price-summaries")
    lake.write(price_summaries.daily_prices(_src(spark, sf_dir, "shop_transactions")), "gold/daily_prices")
    daily = lake.read("gold/daily_prices")
    return price_summaries.price_quantiles(daily, price_summaries.ranges_ending_daily(daily))
