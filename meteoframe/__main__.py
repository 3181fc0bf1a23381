"""Run one job from the command line and store its result as Parquet.

    python -m meteoframe gold_jobs.monthly_city_climate /data/weather /out/monthly_climate
    python -m meteoframe pipeline.land_snapshot /data/weather /out/landed --set run_date=2024-07-15

The job is named by its module under ``meteoframe.plans`` and its function;
the session comes from the usual ``spark-submit`` configuration.  ``--set``
gives the job's own parameters; a job for one run date takes today's (UTC)
unless told otherwise.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m meteoframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under meteoframe.plans, e.g. pipeline.rebuild_all_layers")
    parser.add_argument("data_dir", help="folder holding weather_records, snapshot_files and city_zones")
    parser.add_argument("output", help="folder to write the job's result to (Parquet)")
    parser.add_argument("--set", metavar="NAME=VALUE", action="append", default=[], help="a parameter of the job")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"meteoframe.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"meteoframe {args.job}").getOrCreate()
    given = dict(x.split("=", 1) for x in args.set)
    if "run_date" in inspect.signature(job).parameters:
        given.setdefault("run_date", datetime.now(timezone.utc).strftime("%Y-%m-%d"))
    job(spark, args.data_dir, **given).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
