"""Command line for scheduled runs, e.g. ``spark-submit vitrine/cli.py refresh s3://shop/raw s3://shop/lake``.

Commands:

- ``refresh SOURCE ROOT [--resume] [--layers sample,bronze,silver,gold]`` rebuilds the lake
  layers in order (with ``--resume``, only tables whose inputs changed or that never committed);
- ``report NAME SOURCE OUTPUT`` runs one report job (a ``*_job`` function of
  ``vitrine.plans.jobs`` or ``vitrine.plans.ingest``, named without the suffix) over the whole
  source tables and writes its result to OUTPUT, as Parquet or with ``--csv`` as CSV files;
  ``--overwrite`` replaces an earlier result.
"""

from __future__ import annotations

import argparse
import sys

from vitrine.plans import ingest, jobs
from vitrine.plans.refresh import DEFAULT_BRONZE, DEFAULT_FRACTIONS, DEFAULT_SEED, LAYERS, RefreshSettings, refresh
from vitrine.session import build_session
from vitrine.sources.csv import write_csv


def _job(name: str):
    for module in (jobs, ingest):
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report: {name}")


def _settings(args: argparse.Namespace) -> RefreshSettings:
    """The sampling and file counts of one refresh; later fractions override earlier ones."""
    fractions, bronze = dict(DEFAULT_FRACTIONS), dict(DEFAULT_BRONZE)
    for given in args.fraction:
        table, _, share = given.rpartition("=")
        if table and table not in fractions:
            raise SystemExit(f"unknown table: {table}")
        fractions.update({name: float(share) for name in ([table] if table else fractions)})
    if args.bronze_files:
        bronze.update({name: ("files", args.bronze_files) for name, (kind, _) in bronze.items() if kind == "files"})
    return RefreshSettings(fractions, args.seed, bronze)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild the lake layers in order")
    r.add_argument("source")
    r.add_argument("root")
    r.add_argument("--resume", action="store_true")
    r.add_argument("--layers", default=",".join(LAYERS))
    r.add_argument("--fraction", action="append", default=[], metavar="TABLE=SHARE",
                   help="share of a source table to sample, or of all tables if only a number is given")
    r.add_argument("--seed", type=int, default=DEFAULT_SEED, help="sampling seed")
    r.add_argument("--bronze-files", type=int, help="files of each bronze table that isn't split by a column")
    p = sub.add_parser("report", help="run one report over the source tables")
    p.add_argument("name")
    p.add_argument("source")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true", help="write CSV files with headers")
    p.add_argument("--overwrite", action="store_true", help="replace OUTPUT if it exists")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"vitrine-{args.command}")
    if args.command == "refresh":
        rows = refresh(spark, args.source, args.root, _settings(args),
                       run_layers=tuple(args.layers.split(",")), resume=args.resume)
        for layer, table, count, rebuilt in rows:
            print(f"{layer}/{table}\t{count}\t{'rebuilt' if rebuilt else 'kept'}")
    else:
        result, mode = _job(args.name)(spark, args.source), "overwrite" if args.overwrite else "errorifexists"
        if args.csv:
            write_csv(result, args.output, mode)
        else:
            result.write.mode(mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
