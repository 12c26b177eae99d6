"""Command line: run one query over a folder of raw tables and print or save its result.

    python -m trilha QUERY FOLDER [--show N] [--output PATH]

QUERY is any query of ``trilha.plans.queries`` (for instance ``run_all_layers``,
``reload_silver`` or ``q1_top_agencies_by_cost``); FOLDER holds the raw tables
``raw_viagem.parquet``, ``raw_pagamento.parquet``, ``raw_passagem.parquet``,
``raw_trecho.parquet`` and ``raw_files.parquet``. The Spark settings come from
the environment (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trilha.plans import queries


def available() -> list[str]:
    """Names of the runnable queries: public functions of ``queries`` taking (spark, folder)."""
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trilha", description="Run one travel-spending query or job.")
    parser.add_argument("query", help="query or job name, one of: " + ", ".join(available()))
    parser.add_argument("folder", help="folder holding the raw tables as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new path instead of printing")
    args = parser.parse_args(argv)
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}")
    spark = SparkSession.builder.appName(f"trilha {args.query}").getOrCreate()
    result = getattr(queries, args.query)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
