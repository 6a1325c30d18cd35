"""Run one job from the command line and write its result.

    python -m tickertide JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--partition-by COL]

JOB is a function name from tickertide.jobs.{ingest,quality,landing,models,monitor,reports},
for example stock_mentions or top_tickers.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs import ingest, landing, models, monitor, quality, reports

_MODULES = (models, reports, monitor, ingest, quality, landing)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in the job modules."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickertide", description="Run one tickertide job.")
    parser.add_argument("job", help="job name, e.g. stock_mentions")
    parser.add_argument("tables_dir", help="folder holding the Parquet tables (raw_posts.parquet, ...)")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--partition-by", default=None, help="column to partition the output by")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"tickertide-{args.job}").getOrCreate()
    writer = job(spark, args.tables_dir).write.mode("overwrite").format(args.format)
    if args.partition_by:
        writer = writer.partitionBy(args.partition_by)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
