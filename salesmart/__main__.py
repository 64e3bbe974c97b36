"""Command line: run a job of :mod:`salesmart.jobs` on a folder of extracts.

    python -m salesmart star_schema_refresh /data/erp/2024-12-31
    python -m salesmart kpis /data/erp/2024-12-31 --show 20

The session comes from the usual Spark configuration (``spark-submit`` or
``spark-defaults.conf``); ``spark.checkpoint.dir`` names the shared folder
that jobs write to.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from salesmart import jobs
from salesmart.streaming import jobs as stream_jobs


def job_names() -> list[str]:
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__]
    names += [n for n in dir(stream_jobs) if n.startswith("stream_")]
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run a salesmart job on a folder of ERP extracts.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding erp_customers, erp_materials, erp_orders and erp_fulfillment as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job, None) or getattr(stream_jobs, args.job)
    result = fn(spark, args.source_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
