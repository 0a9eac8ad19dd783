"""Command line: run the warehouse refresh or one report.

    python -m starforge refresh --extracts DIR [--store DIR] [--as-of TS] [--keep-rejects]
    python -m starforge report NAME --source DIR --out DIR
    python -m starforge list

``refresh`` loads the CSV extracts in DIR (``<table>.csv``) through bronze,
silver and gold, writes the quality report and prints the audit.  ``report``
runs one query over the raw Parquet tables in ``--source`` and writes its
result as Parquet to ``--out``.  The master and other settings come from the
usual ``spark-submit`` options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starforge import AS_OF_DEFAULT
from starforge.plans import approx, gold, integrity, loads, quality, reports, segments, silver
from starforge.sources.warehouse import TableStore, default_store

REPORT_MODULES = (silver, gold, quality, reports, integrity, approx, segments)
NOT_REPORTS = {"silver_frames", "star_from_sources", "build_star", "enrich_sales", "default_store",
               "quality_report_frame", "stamp_load_time"}


def _reports() -> dict:
    """Every function of the plan modules called as ``(spark, source_dir)``."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and name not in NOT_REPORTS
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]):
                found[name] = fn
    found["parse_landing_lines"] = loads.parse_landing_lines
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load extracts through bronze, silver and gold")
    refresh.add_argument("--extracts", required=True)
    refresh.add_argument("--store", help="warehouse folder (default: under spark.checkpoint.dir)")
    refresh.add_argument("--as-of", default=AS_OF_DEFAULT)
    refresh.add_argument("--keep-rejects", action="store_true",
                         help="load well-formed records and keep malformed ones aside")
    report = sub.add_parser("report", help="run one report over raw Parquet tables")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_reports()))
        return 0
    spark = SparkSession.builder.appName(f"starforge-{args.command}").getOrCreate()
    if args.command == "refresh":
        store = TableStore(spark, args.store) if args.store else default_store(spark)
        audit = loads.warehouse_refresh(spark, args.extracts, store, args.as_of, args.keep_rejects)
        audit.show(50, truncate=False)
        return 0 if all(r["status"] == "ok" for r in audit.collect()) else 1
    queries = _reports()
    if args.name not in queries:
        parser.error(f"unknown report {args.name!r}; see 'python -m starforge list'")
    queries[args.name](spark, args.source).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
