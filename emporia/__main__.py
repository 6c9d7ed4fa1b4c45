"""Run one analysis from the command line and write its result as Parquet.

    python -m emporia --list
    python -m emporia sales_monthly /data/export /data/out/sales_monthly
    spark-submit --py-files emporia.zip emporia/__main__.py sales_monthly /data/export /data/out/sales_monthly
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from emporia.plans import approx, behaviour, churn, clean, cohorts, cube, customers, eda, facts, maintenance, marts, operations, outliers, products, quality, reports, sales
from emporia.streaming import latest_reviews, monthly_revenue

MODULES = [behaviour, churn, cube, clean, facts, sales, customers, products, operations, quality, eda, outliers, cohorts, marts, approx, maintenance, reports, latest_reviews, monthly_revenue]


def analyses() -> dict:
    """Public functions taking (spark, source, ...) in the analysis modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "source"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="emporia")
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("source", nargs="?", help="folder holding the seven raw tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    args = parser.parse_args()
    found = analyses()
    if args.list or not args.analysis:
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.builder.appName(f"emporia-{args.analysis}").getOrCreate()
    df = found[args.analysis](spark, args.source)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
