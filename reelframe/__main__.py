"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files reelframe.zip -m reelframe query kpi_board --tables /data/films --out /data/out/kpi
    python -m reelframe full-run --tables /data/films --out /data/runs/2027-01-10
    python -m reelframe list

The session comes from spark-submit (or a local one); spark.checkpoint.dir
should name a shared folder for the iterative and streaming jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelframe.plans import jobs, queries
from reelframe.sources import tables


def available_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    q = sub.add_parser("query", help="run one query and write it as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    q.add_argument("--out", required=True, help="output folder (must not exist)")
    f = sub.add_parser("full-run", help="log -> raw -> clean -> published results, resumable")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True, help="run folder; an existing one is resumed")
    args = parser.parse_args(argv)

    known = available_queries()
    if args.command == "list":
        print("\n".join(sorted(known)))
        return
    spark = SparkSession.builder.appName(f"reelframe-{args.command}").getOrCreate()
    if args.command == "query":
        if args.name not in known:
            parser.error(f"unknown query {args.name}; see 'list'")
        known[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    else:
        clean = jobs.full_run(spark, tables.fetch_requests(spark, args.tables), tables.api_responses(spark, args.tables), args.out)
        print(f"clean catalogue: {clean.count()} films")


if __name__ == "__main__":
    main()
