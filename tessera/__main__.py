"""Run one job from the command line or with spark-submit.

    python -m tessera rides:daily_trip_counts /data/current --show 20
    spark-submit --py-files tessera.zip tessera/__main__.py taxi:top_zone_routes /data/current --out /data/reports/routes

The job is named as ``<module>:<function>`` under ``tessera.plans``; it is
called with the session and the data folder. With ``--out`` the result is
written as Parquet (replacing an earlier one); otherwise its first rows are
shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(spec: str):
    module, _, name = spec.partition(":")
    if not name:
        raise SystemExit(f"name a job as <module>:<function>, got {spec!r}")
    return getattr(importlib.import_module(f"tessera.plans.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>:<function> under tessera.plans, e.g. rides:daily_trip_counts")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
