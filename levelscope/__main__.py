"""Runs one job from the command line, for ``spark-submit`` or ``python -m levelscope``.

    python -m levelscope churn_d7_report /data/tables --param day=2026-12-30 --out /data/out/churn

NAME is a job of :mod:`levelscope.plans.jobs` without its ``_job`` suffix.
``--param key=value`` passes a job argument (ISO dates become dates, whole
numbers become integers). With ``--out`` the result is written there as
Parquet, replacing what is there; without it, its row count is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from levelscope.plans import jobs


def _value(text: str) -> object:
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    try:
        return int(text)
    except ValueError:
        return text


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n, f in vars(jobs).items() if n.endswith("_job") and callable(f))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m levelscope", description="Runs one levelscope job.")
    parser.add_argument("name", help="job name, one of: " + ", ".join(job_names()))
    parser.add_argument("tables", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE", help="job argument")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    job = getattr(jobs, f"{args.name}_job", None)
    if job is None:
        parser.error(f"unknown job {args.name!r}")
    params = {}
    for item in args.param:
        key, sep, text = item.partition("=")
        if not sep or key not in inspect.signature(job).parameters:
            parser.error(f"{args.name} takes no argument {key!r}")
        params[key] = _value(text)

    from pyspark.sql import SparkSession

    from levelscope.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"levelscope-{args.name}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.tables, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.name}: written to {args.out}")
    else:
        print(f"{args.name}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
