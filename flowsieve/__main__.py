"""Run one job from the command line, for ``spark-submit`` or ``python -m flowsieve``.

    python -m flowsieve training.detect_attacks_forest /data/captures --out /results/metrics

The job is named ``module.function`` within ``flowsieve.plans`` (for example
``captures.clean_flows`` or ``evaluation.roc_curve``). Its result is written as Parquet to
``--out``, replacing nothing (the folder must not exist), or shown when ``--out`` is omitted.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as module.function, e.g. training.detect_attacks_forest, not {name!r}")
    job = getattr(importlib.import_module(f"flowsieve.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in flowsieve.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowsieve", description="Run one flowsieve job on a data folder.")
    parser.add_argument("job", help="module.function within flowsieve.plans")
    parser.add_argument("data_dir", help="folder holding the capture files and other tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"flowsieve {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
