"""Read the source tables with their declared schemas.

A source folder holds one table per name, as Parquet (``<folder>/<name>.parquet``)
or, where that is missing, as CSV with headers (``<folder>/<name>.csv``, a file
or a folder of files). Declared schemas keep types stable and let Parquet prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import SOURCE_SCHEMAS
from vitrine.session import exists, join_path
from vitrine.sources.csv import read_csv_by_header


def source_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a source table lies: its Parquet form if there is one, else its CSV form if there is one."""
    parquet, csv = join_path(folder, f"{name}.parquet"), join_path(folder, f"{name}.csv")
    return csv if not exists(spark, parquet) and exists(spark, csv) else parquet


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, read with its declared schema."""
    path = source_path(spark, folder, name)
    if path.endswith(".csv"):
        return read_csv_by_header(spark, path, SOURCE_SCHEMAS[name])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def read_sources(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, folder, name) for name in names]
