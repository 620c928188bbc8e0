"""Run one analysis from the command line and write its result.

    python -m meterlens monthly_usage_job /data/tables /data/results/monthly --format csv

The analysis name is any public function of ``meterlens.plans.queries``;
``--param name=value`` passes its optional parameters (integers are converted).
"""

from __future__ import annotations

import argparse
import inspect

from meterlens.plans import queries
from meterlens.sources.sinks import write_table


def available() -> dict:
    """Public analyses taking (spark, tables_dir)."""
    found = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    analyses = available()
    parser = argparse.ArgumentParser(prog="python -m meterlens", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", choices=sorted(analyses))
    parser.add_argument("tables_dir", help="folder holding meter_feed.parquet, meters.parquet and sites.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], help="optional parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master when running outside spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"meterlens-{args.analysis}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    result = analyses[args.analysis](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    write_table(result, args.output, fmt=args.format)


if __name__ == "__main__":
    main()
