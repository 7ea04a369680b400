"""Run one job from the command line.

    python -m tablelab <job> <tables_folder> [--output PATH] [--show N] [--master local[8]]

Without ``--output`` the first rows are printed; with it the result is written as parquet.
``python -m tablelab --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["profiling", "preparation", "correlation", "reports", "modeling", "search", "pipelines", "changefeed", "plans", "auto", "market"]


def jobs() -> dict:
    """Public functions of the query modules that take (spark, sf_dir) and return a DataFrame."""
    out = {}
    for name in MODULES:
        mod = importlib.import_module(f"tablelab.queries.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "sf_dir"] and str(sig.return_annotation) == "DataFrame":
                out[attr] = fn
    return out


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tablelab")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    from pyspark.sql import SparkSession

    from tablelab.session import RECOMMENDED_CONF, ensure_checkpoint_dir

    builder = SparkSession.builder.appName(f"tablelab-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
