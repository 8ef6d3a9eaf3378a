"""Command line: run one job over a folder of input tables and write its result as Parquet.

    spark-submit --py-files creatorlake.zip creatorlake/cli.py qualified_creators \\
        hdfs:///data/creators hdfs:///out/qualified --as-of 2026-01-01T00:00:00

(or ``python -m creatorlake …`` with a local Spark). Jobs are looked up by name
in the plan and streaming modules. Jobs that write keep their tables in the warehouse
(``spark.creatorlake.warehouse``), where the next job finds them: loads use the registry
that the last discovery wrote, and an incremental load goes on from the last one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging

from pyspark.sql import SparkSession

from creatorlake.plans import discovery, erasure, extracts, loads, reports, trends
from creatorlake.sources.store import TableStore, warehouse_root
from creatorlake.streaming import captures as streams

MODULES = (discovery, erasure, extracts, loads, reports, trends, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creatorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output", help="folder for the result (must not exist)")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"creatorlake-{args.job}").getOrCreate()
    job = find_job(args.job)
    kwargs = {}
    if args.as_of is not None and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    if "store" in inspect.signature(job).parameters:
        kwargs["store"] = TableStore(spark, warehouse_root(spark, run_scoped=False), seed_dir=args.tables_dir)
    job(spark, args.tables_dir, **kwargs).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
