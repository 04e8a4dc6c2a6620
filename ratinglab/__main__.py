"""Run one job from the command line and write its rows as Parquet.

    python -m ratinglab business.business_features_fixed /data/tables /data/out/features
    python -m ratinglab models.forest_regression /data/tables /data/out/predictions --cores 8

The job is ``ratinglab.plans.<module>.<function>``, called with ``(spark, tables_dir)``. Without
``--cores`` the session is taken from the environment (for example ``spark-submit``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ratinglab.session import local_session
from ratinglab.sources.sinks import sink_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ratinglab", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function below ratinglab.plans, e.g. tips.noun_counts_all")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_path", help="where to write the job's rows (must not exist)")
    parser.add_argument("--cores", type=int, default=None, help="run on a local master with this many cores")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ratinglab.plans.{module_name}"), function_name)
    spark = local_session(cores=args.cores) if args.cores else SparkSession.builder.getOrCreate()
    sink_parquet(job(spark, args.tables_dir), args.out_path)


if __name__ == "__main__":
    main()
