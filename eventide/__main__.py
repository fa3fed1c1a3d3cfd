"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files eventide.zip -m eventide JOB TABLES_DIR OUT_DIR
    python -m eventide JOB TABLES_DIR OUT_DIR

JOB is the name of a function in ``eventide.plans`` (for example
``user_behavior_window_batch`` or ``name_window_lateness_job``); TABLES_DIR
holds the input tables as ``<name>.parquet``; OUT_DIR must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventide.plans import actions, custom, feed, members, payments, quality, tokens

_MODULES = (feed, actions, tokens, members, payments, quality, custom)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="eventide", description="Run one windowed-analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    known[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
