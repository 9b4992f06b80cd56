"""Full and resumable refresh: source -> sample -> bronze -> silver -> gold, in one run.

Layers run in order and each reads the previous layer's committed tables, so
a layer never sees stale or half-written input. Every table write is an
atomic commit (``vitrine.plans.tables``) that records a fingerprint of its
inputs: the source files' sizes and times, the parameters, and the versions
of the upstream tables. Resuming a stopped run skips every table whose
committed fingerprint matches and rebuilds the rest from scratch; the data of
a write that never committed is never read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.operators.sampling import bernoulli_sample
from vitrine.plans import layers
from vitrine.plans.tables import LakeTables
from vitrine.session import apply_settings, join_path
from vitrine.sources.csv import read_csv_by_header, write_csv
from vitrine.sources.tables import read_source, source_path

LAYERS = ("sample", "bronze", "silver", "gold")

# Sample fractions per source table (products and customers whole, a tenth of booking lines,
# a hundredth of click events) and the sampling seed.
DEFAULT_FRACTIONS = {"shop_products": 1.0, "shop_customers": 1.0, "shop_click_events": 0.01,
                     "shop_transactions": 0.1}
DEFAULT_SEED = 42

# Bronze layout per source table: products split into season folders, the others in 4 files.
DEFAULT_BRONZE = {"shop_products": ("split", "season"), "shop_customers": ("files", 4),
                  "shop_click_events": ("files", 4), "shop_transactions": ("files", 4)}

SILVER_OF = {"shop_products": "product", "shop_customers": "customer", "shop_transactions": "transaction",
             "shop_click_events": "click_stream"}

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("rebuilt", T.BooleanType()),
])


@dataclass
class RefreshSettings:
    fractions: dict = field(default_factory=lambda: dict(DEFAULT_FRACTIONS))
    seed: int = DEFAULT_SEED
    bronze: dict = field(default_factory=lambda: dict(DEFAULT_BRONZE))


def source_fingerprint(spark: SparkSession, path: str) -> list:
    """Names, sizes and modification times of the files behind a source path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        s = files.next()
        out.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
    return sorted(out)


def refresh(spark: SparkSession, source_dir: str, root: str, settings: RefreshSettings | None = None,
            run_layers=LAYERS, resume: bool = False) -> list[tuple]:
    """Rebuild the given layers in order under ``root``; returns (layer, table, rows, rebuilt) rows.

    With ``resume``, a table whose committed fingerprint equals the one this
    run would write is kept as it is.
    """
    apply_settings(spark)
    settings = settings or RefreshSettings()
    lake = LakeTables(spark, root)
    report = []

    def step(layer: str, table: str, fp: str, build) -> None:
        name = f"{layer}/{table}"
        current = lake.latest(name)
        rebuilt = not (resume and current is not None and current.get("fingerprint") == fp)
        if rebuilt:
            build(fp)
        report.append((layer, table, lake.read(name).count(), rebuilt))

    sources = list(DEFAULT_FRACTIONS)
    if "sample" in run_layers:
        for t in sources:
            fraction = settings.fractions[t]
            fp = layers.fingerprint("sample", t, fraction, settings.seed,
                                    source_fingerprint(spark, source_path(spark, source_dir, t)))
            step("sample", t, fp, lambda fp_, t=t, fraction=fraction: lake.write(
                bernoulli_sample(read_source(spark, source_dir, t), fraction, settings.seed),
                f"sample/{t}", fingerprint=fp_))
    if "bronze" in run_layers:
        for t in sources:
            kind, arg = settings.bronze[t]
            fp = layers.fingerprint("bronze", t, kind, arg, layers.input_version(lake, f"sample/{t}"))
            step("bronze", t, fp, lambda fp_, t=t, kind=kind, arg=arg: layers.land_bronze(
                lake, lake.read(f"sample/{t}"), t,
                files=arg if kind == "files" else None, split_by=arg if kind == "split" else None,
                fingerprint_=fp_))
    if "silver" in run_layers:
        for t in sources:
            name = SILVER_OF[t]
            fp = layers.fingerprint("silver", name, layers.input_version(lake, f"bronze/{t}"))
            step("silver", name, fp, lambda fp_, t=t, name=name: layers.conform_silver(
                lake, name, lake.read(f"bronze/{t}"), fingerprint_=fp_))
    if "gold" in run_layers:
        for gold_name, (_, inputs) in layers.GOLD_TABLES.items():
            fp = layers.fingerprint("gold", gold_name,
                                    [layers.input_version(lake, f"silver/{i}") for i in inputs])
            step("gold", gold_name, fp, lambda fp_, g=gold_name: layers.build_gold(lake, g, fingerprint_=fp_))
    return report


def refresh_to_csv(spark: SparkSession, source_dir: str, root: str, settings: RefreshSettings | None = None,
                   resume: bool = False) -> list[tuple]:
    """``refresh``, then write each gold table as a CSV folder ``<root>/csv/<table>``, replacing it whole."""
    report = refresh(spark, source_dir, root, settings, resume=resume)
    lake = LakeTables(spark, root)
    for table in layers.GOLD_TABLES:
        write_csv(lake.read(f"gold/{table}"), join_path(root, "csv", table), "overwrite")
    return report


def read_gold_csv(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The gold tables from the CSV folders of ``refresh_to_csv``."""
    lake = LakeTables(spark, root)
    return {table: read_csv_by_header(spark, join_path(root, "csv", table), lake.read(f"gold/{table}").schema)
            for table in layers.GOLD_TABLES}


def report_frame(spark: SparkSession, report: list[tuple], with_rebuilt: bool) -> DataFrame:
    df = spark.createDataFrame(report, REPORT_SCHEMA)
    return df if with_rebuilt else df.drop("rebuilt")
