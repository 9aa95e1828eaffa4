"""Run a job from the command line.

    python -m clvforge list
    python -m clvforge run invoice_features --tables /data/clv [--show 20] [--out /data/out/features]
    python -m clvforge predict --lines lines.csv --customers customers.csv --out /data/run --cutoff-date 2011-07-08

With spark-submit, pass this module's path as the application. The session
comes from the submitting environment; derived tables, models and ledgers go
under ``spark.checkpoint.dir``, which must be set to a shared folder.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import importlib
import inspect

from clvforge.config import ClvConfig

JOB_MODULES = [
    "clvforge.plans.batch_jobs",
    "clvforge.plans.report_jobs",
    "clvforge.plans.feed_jobs",
    "clvforge.plans.model_jobs",
    "clvforge.plans.btyd_jobs",
    "clvforge.plans.incremental_jobs",
    "clvforge.plans.monthly",
    "clvforge.plans.history_jobs",
    "clvforge.plans.end_to_end",
    "clvforge.plans.named_tables",
]


def jobs() -> dict:
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                found[attr[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def _add_config_options(parser: argparse.ArgumentParser) -> None:
    """One option for every field of ``ClvConfig``, with its default."""
    for field in dataclasses.fields(ClvConfig):
        option, default = "--" + field.name.replace("_", "-"), field.default
        if isinstance(default, bool):
            parser.add_argument(option, action=argparse.BooleanOptionalAction, default=default)
        else:
            read = dt.date.fromisoformat if isinstance(default, dt.date) else type(default)
            parser.add_argument(option, type=read, default=default, help=f"default {default}")


def config_from_options(args: argparse.Namespace) -> ClvConfig:
    return ClvConfig(**{field.name: getattr(args, field.name) for field in dataclasses.fields(ClvConfig)})


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clvforge", description="Customer-lifetime-value jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", help="also write the result as Parquet to this new folder")
    predict = sub.add_parser("predict", help="from a CSV of invoice lines to a CSV of predicted lifetime values")
    predict.add_argument("--lines", required=True, help="invoice lines as CSV without a header")
    predict.add_argument("--customers", required=True, help="customers to score as CSV with a header")
    predict.add_argument("--out", required=True, help="folder for the tables, the model and the predictions")
    _add_config_options(predict)
    args = parser.parse_args(argv)

    if args.command == "predict":
        from pyspark.sql import SparkSession

        from clvforge.plans import csv_run

        spark = SparkSession.builder.appName("clvforge-predict").getOrCreate()
        csv_run.csv_to_predictions(spark, args.lines, args.customers, args.out, config_from_options(args))
        return

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clvforge-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    elif not args.out:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
