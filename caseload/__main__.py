"""Command line: run named reports over a tables folder and write each result as Parquet.

    python -m caseload --tables hdfs:///data/incidents --out hdfs:///reports top_precincts weapon_crimes_by_station
    python -m caseload --tables /data/incidents --list

Each report is written whole to ``<out>/<name>.parquet``, replacing earlier output of
the same report. Without report names the four headline reports run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caseload.plans import (
    addresses, cases, closure_model, codes, income, leads, precincts, quality, series, stations, trends, victims, weekly,
)

# Every report of these modules can be run by the name of its function. Jobs that manage their
# own output (ingest, upserts, streaming) are called from Python instead.
REPORTS = {
    name: report
    for module in (addresses, cases, closure_model, codes, income, leads, precincts, quality, series, stations, trends, victims, weekly)
    for name, report in vars(module).items()
    if inspect.isfunction(report) and report.__module__ == module.__name__ and not name.startswith("_")
    # A report needs the session and the tables folder and nothing else.
    and [p.name for p in inspect.signature(report).parameters.values() if p.default is p.empty] == ["spark", "tables_dir"]
}

HEADLINE = ("victim_age_groups", "top_precincts", "income_per_person", "weapon_crimes_by_station")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m caseload", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="folder receiving one Parquet table per report")
    parser.add_argument("--list", action="store_true", help="list the report names and exit")
    parser.add_argument("reports", nargs="*", help="report names (default: the four headline reports)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(REPORTS)))
        return 0
    unknown = [r for r in args.reports if r not in REPORTS]
    if unknown:
        parser.error(f"unknown reports: {', '.join(unknown)}")
    if not args.out:
        parser.error("--out is required to run reports")

    from pyspark.sql import SparkSession

    from caseload.sources import write_table

    spark = SparkSession.builder.appName("caseload").getOrCreate()
    for name in args.reports or HEADLINE:
        path = write_table(REPORTS[name](spark, args.tables), args.out, name)
        print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
