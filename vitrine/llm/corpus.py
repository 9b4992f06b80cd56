"""Shared pieces of the corpus jobs: tables, files written by tasks, and bounded training samples."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import apply_settings, join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_settings(spark)
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path in it, for tasks that write or read files of their own."""
    return fs.FileSystem.from_uri(uri)


def in_sample(rows: DataFrame, key: str, size: int) -> Column:
    """Whether a row is one of about ``size`` (all, if there are fewer), chosen by a hash of ``key``.

    The choice depends only on the keys and on their number, not on how the
    table is split into files.
    """
    total = rows.count()
    if total <= size:
        return F.lit(True)
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32)) < int(size / total * (1 << 32))


def bounded_sample(rows: DataFrame, key: str, size: int, parts: int = 8) -> DataFrame:
    """The rows ``in_sample``, for fitting a model."""
    return rows.where(in_sample(rows, key, size)).repartition(parts)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of one stays small beside its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in parts of up to ``size`` characters, cut after white space where there is any."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(" ", start, start + size), text.rfind("\n", start, start + size)) + 1 or start + size
        yield text[start:end]
        start = end
    yield text[start:]
