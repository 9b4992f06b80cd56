"""Lake tables that are replaced atomically.

A table lives in ``<root>/<name>/``. Each write goes to a new data folder
``data-<stamp>-<id>/`` and becomes visible only when a commit record
``_commits/<seq>.json`` naming that folder is created; records are created
with create-if-absent, so two writers cannot commit the same sequence number.
Readers take the highest record, so they see either the old or the new table,
never a half-written one. A write that dies before its record leaves an
orphan data folder that no reader ever looks at, which is how interrupted
output is discarded.

The record also stores the write's column order, layout and an input
fingerprint, which lets a resumed refresh skip tables whose inputs did not
change.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import join_path


def folder_value(text: Column) -> Column:
    """Text as a folder split stores it: Spark writes null and empty text alike, so empty text becomes ``=``.

    Values made of ``=`` alone get one more, which keeps all values distinct.
    """
    return F.when(text.rlike(r"\A=*\z"), F.concat(text, F.lit("="))).otherwise(text)


def value_of_folder(text: Column) -> Column:
    """The text that ``folder_value`` stored; filters on it still prune folders."""
    return F.when(text.rlike(r"\A=+\z"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def _split_texts(schema: T.StructType, partition_by: list[str]) -> list[str]:
    return [c for c in partition_by if isinstance(schema[c].dataType, T.StringType)]


class LakeTables:
    """Commit and read tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    # -- paths -------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return join_path(self.root, name)

    def _commit_dir(self, name: str) -> str:
        return join_path(self.table_dir(name), "_commits")

    def new_data_dir(self, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        folder = join_path(self.table_dir(name), f"data-{stamp}-{uuid.uuid4().hex[:10]}")
        self._own.add(folder)
        return folder

    # -- commit records ----------------------------------------------------
    def latest(self, name: str) -> dict | None:
        """The newest commit record of a table, or None if it was never committed."""
        folder = self._Path(self._commit_dir(name))
        if not self._fs.exists(folder):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(folder)
                       if s.getPath().getName().endswith(".json"))
        if not names:
            return None
        stream = self._fs.open(self._Path(join_path(self._commit_dir(name), names[-1])))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = []
            line = reader.readLine()
            while line is not None:
                text.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        record = json.loads("\n".join(text))
        record["sequence"] = int(names[-1].split(".")[0])
        return record

    def commit(self, name: str, record: dict) -> dict:
        """Commit a record written by another table layout (see ``vitrine.streaming.keyed``)."""
        return self._commit(name, record)

    def _commit(self, name: str, record: dict) -> dict:
        previous = self.latest(name)
        seq = (previous["sequence"] + 1) if previous else 0
        path = self._Path(join_path(self._commit_dir(name), f"{seq:012d}.json"))
        out = self._fs.create(path, False)  # fails if another writer took this number
        try:
            out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        record = dict(record)
        record["sequence"] = seq
        return record

    # -- write and read ----------------------------------------------------
    def write(self, df: DataFrame, name: str, fmt: str = "parquet", files: int | None = None,
              partition_by: list[str] | None = None, fingerprint: str | None = None,
              options: dict | None = None, notes: dict | None = None) -> dict:
        """Write ``df`` as the new version of ``name`` and commit it.

        ``files`` spreads rows round-robin over that many files; ``partition_by``
        splits the table into one folder per value. ``notes`` are kept in the
        commit record.
        """
        data_dir = self.new_data_dir(name)
        out = df.withColumns({c: folder_value(F.col(c)) for c in _split_texts(df.schema, partition_by or [])})
        dealt_dir = self.new_data_dir(name) if files else None
        out = self._dealt(out, files, dealt_dir) if files else out
        writer = out.write.mode("errorifexists").format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(data_dir)
        if dealt_dir:
            self._fs.delete(self._Path(dealt_dir), True)
        record = {
            "table": name,
            "data": data_dir,
            "format": fmt,
            "columns": df.columns,
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by or [],
            "fingerprint": fingerprint,
            "options": options or {},
        } | (notes or {})
        return self._commit(name, record)

    def _dealt(self, df: DataFrame, files: int, folder: str) -> DataFrame:
        """The rows of ``df`` in ``files`` partitions, dealt round-robin by way of ``folder``.

        A file is written by one task, which reads all its rows. Compressed by
        column and in their old order they are a third of what they are in a shuffle.
        """
        turn = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(files)).cast("int")
        df.withColumn("_file", turn).write.option("compression", "zstd").partitionBy("_file").parquet(folder)
        dealt = self.spark.read.schema(T.StructType([*df.schema, T.StructField("_file", T.IntegerType())])).parquet(folder)
        shares = [dealt.where(F.col("_file") == i).drop("_file") for i in range(files)]
        return reduce(DataFrame.unionAll, shares).coalesce(files)

    def read(self, name: str, schema=None) -> DataFrame:
        """The committed version of a table, columns in their written order."""
        record = self.latest(name)
        if record is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return read_committed(self.spark, record, schema)

    # -- older versions ----------------------------------------------------
    def older_versions(self, name: str) -> list[str]:
        """Data folders of a table that its committed version doesn't use: older ones, and those of writes that failed."""
        current = (self.latest(name) or {}).get("data", "").rsplit("/", 1)[-1]
        folder = self._Path(self.table_dir(name))
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(join_path(self.table_dir(name), n) for n in names if n.startswith("data-") and n != current)

    def remove_own_older_versions(self, name: str) -> None:
        """Remove the older versions that this object wrote; nobody may be reading them any more."""
        for folder in self.older_versions(name):
            if folder in self._own:
                self._fs.delete(self._Path(folder), True)

    def row_count(self, name: str) -> int:
        return self.read(name).count()


def read_committed(spark: SparkSession, record: dict, schema=None) -> DataFrame:
    reader = spark.read.format(record["format"])
    for key, value in record.get("options", {}).items():
        reader = reader.option(key, value)
    if schema is None and record.get("schema"):
        schema = T.StructType.fromJson(record["schema"])
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(record["data"])
    texts = _split_texts(df.schema, record.get("partition_by", []))
    return df.select(*[value_of_folder(F.col(c)).alias(c) if c in texts else c for c in record["columns"]])
