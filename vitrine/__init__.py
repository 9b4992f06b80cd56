"""vitrine: batch and streaming analytics for an online fashion shop, built on Spark.

The library turns the shop's raw source tables (products, customers, booking
lines and click events, plus supplier catalogue feeds) into a layered lake:
sample -> bronze -> silver -> gold, and offers the analytic, data-quality,
sessionisation, approximate, graph and model jobs that run over those tables.

Every transform is a function from DataFrames to a DataFrame, planned by
Catalyst; only the layout and refresh code in ``vitrine.plans`` touches paths.
"""

__all__ = ["session", "schemas"]
