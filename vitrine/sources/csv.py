"""Lossless CSV: write, export as one file, and read back by header name.

Spark's default CSV options lose data (microseconds, outer spaces, the
difference between null and empty text, embedded newlines). The options here
round-trip every value: quotes are escaped by doubling, white space is kept,
null is written as the marker ``\\N`` while an empty string is written as
``""``, and timestamps carry microseconds and an explicit offset. Text that
looks like the marker gets one more backslash, taken off on reading. Reading
with ``multiLine`` keeps quoted newlines; each file is then read by one task,
so large tables should be written as many files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import join_path

NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _escape_marker(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _restore_marker(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\\\+N\z"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as lossless CSV part files with a header each; mode "overwrite" replaces the folder."""
    texts = {f.name: _escape_marker(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)}
    df.withColumns(texts).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def export_single_csv(df: DataFrame, target: str) -> str:
    """Write ``df`` as exactly one CSV file with one header line at ``target``.

    Rows are gathered into one partition after the (parallel) upstream work,
    written to a uniquely named staging folder beside the target, and the
    single part file is then renamed into place, so concurrent exports never
    collide and readers never see a partial file. The staging folder, which
    this call created, is removed afterwards. An existing target is an error.
    """
    spark = df.sparkSession
    target_path, fs = _fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    parent = target_path.getParent().toString()
    staging = join_path(parent, f".{target_path.getName()}.staging-{uuid.uuid4().hex}")
    write_csv(df.repartition(1), staging)
    staging_path, _ = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path)
             if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(".csv")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the export into place at {target}")
    fs.delete(staging_path, True)
    return target


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files behind a path (a file, a folder or a glob), grouped by their first line.

    Only that line of each file is read. Files without any line are left out.
    """
    def first_line(name: str) -> str | None:
        file_path, fs = _fs(spark, name)
        java = spark.sparkContext._jvm.java.io
        reader = java.BufferedReader(java.InputStreamReader(fs.open(file_path), "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    names = sorted(unquote(name) for name in spark.read.text(path).inputFiles())
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for name, header in zip(names, pool.map(first_line, names)):
            if header is not None:
                groups.setdefault(header, []).append(name)
    return groups


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with headers, binding columns by header name, typed by ``schema``.

    Columns may come in any order, which may differ from file to file, and
    extra ones are dropped; a declared column missing from a header fails
    analysis. A field that does not parse as its declared type becomes null.
    """
    def typed(field: T.StructField) -> Column:
        text = F.col(f"`{field.name}`")
        value = _restore_marker(text) if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
        return value.alias(field.name)

    parts = [spark.read.options(**READ_OPTIONS).csv(names).select(*map(typed, schema.fields))
             for names in _files_by_header(spark, path).values()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def read_csv_inferred(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV (a file, a folder of part files or a glob) with a header, inferring column types.

    Inference costs an extra pass over the data, so it belongs at ingestion;
    later layers read declared schemas. ``mode`` is Spark's parse mode: short
    rows are padded with nulls and surplus fields dropped in PERMISSIVE mode.
    """
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").option("mode", mode).csv(path)
