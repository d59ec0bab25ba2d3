"""Command-line entry points for the scheduled jobs.

    python -m memberlake load --source-parquet PATH --warehouse PATH [--quarantine PATH]
    python -m memberlake load --jdbc-url URL --source-table T --warehouse PATH \\
        [--jdbc-option user=... --jdbc-option password=...] [--slices N] \\
        [--original-names] [--column NAME=OURS]
    python -m memberlake ingest --drops ROOT --warehouse PATH --target PATH --checkpoint PATH
    python -m memberlake backfill --archive PATH --serving PATH [--rows 100]
    python -m memberlake reseed --archive PATH --serving PATH [--rows 100]
    python -m memberlake report consultants|modalities|absent --serving PATH \\
        [--from DATE] [--to DATE] [--rows 100] [--output PATH]

``load`` is the daily incremental load: strict (fails before writing on invalid date
text) unless ``--quarantine`` names a table for rows with bad date text. ``ingest``
processes every drop file that has arrived since the last run. ``report`` shows a ranking of
members last seen in the period, or those absent longest; with ``--output`` it writes all of
its rows as a new Parquet table. The session comes from
the cluster's configuration (``spark-submit``), including ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from memberlake.operators import load, reports
from memberlake.schema import RAW_COLUMNS, RAW_SCHEMA, SOURCE_NAMES
from memberlake.sources import jdbc
from memberlake.streaming import ingest


# Reports of members last seen between two dates, by name.
REPORTS = {
    "consultants": lambda members, args: reports.consultant_ranking(members, args.start, args.end),
    "modalities": lambda members, args: reports.modality_ranking(members, args.start, args.end),
    "absent": lambda members, args: reports.longest_absent(
        members if args.end is None else members.where(F.col("last_visit_date") <= F.lit(args.end)), args.start, args.rows
    ),
}


def _options(pairs: list[str], name: str = "--jdbc-option") -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"{name} needs key=value, got {pair!r}")
        out[key] = value
    return out


def _column_names(args: argparse.Namespace) -> dict[str, str]:
    """Database column names mapped to ours; single columns override the original names."""
    names = _options(args.column, "--column")
    if unknown := set(names.values()).difference(RAW_COLUMNS):
        raise SystemExit(f"--column knows no {', '.join(sorted(unknown))}; columns are {', '.join(RAW_COLUMNS)}")
    return (SOURCE_NAMES if args.original_names else {}) | names


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="memberlake")
    sub = p.add_subparsers(dest="job", required=True)

    ld = sub.add_parser("load", help="daily incremental load of new members into the warehouse")
    src = ld.add_mutually_exclusive_group(required=True)
    src.add_argument("--source-parquet", help="raw member table as Parquet")
    src.add_argument("--jdbc-url", help="JDBC URL of the operational database")
    ld.add_argument("--source-table", default="members", help="raw member table in the database")
    ld.add_argument("--jdbc-option", action="append", default=[], help="connection option key=value")
    ld.add_argument("--slices", type=int, default=64, help="parallel member-code slices of the database read")
    ld.add_argument(
        "--original-names", action="store_true", help=f"the database table has the columns {', '.join(SOURCE_NAMES)}"
    )
    ld.add_argument("--column", action="append", default=[], help="database column and our name for it, NAME=OURS")
    ld.add_argument("--warehouse", required=True, help="warehouse table path (created when absent)")
    ld.add_argument("--quarantine", help="table for rows with invalid date text; strict load when absent")

    ing = sub.add_parser("ingest", help="load drop files that arrived since the last run")
    ing.add_argument("--drops", required=True, help="drop root holding inbox/<day>/<file>.csv")
    ing.add_argument("--warehouse", required=True)
    ing.add_argument("--target", required=True, help="folder for the stream's classified rows")
    ing.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    ing.add_argument("--files-per-batch", type=int, default=None)

    for name, text in (("backfill", "append the next rows to the serving table"), ("reseed", "replace the serving table")):
        sp = sub.add_parser(name, help=text)
        sp.add_argument("--archive", required=True, help="archive table path")
        sp.add_argument("--serving", required=True, help="serving table path")
        sp.add_argument("--rows", type=int, default=100)

    rep = sub.add_parser("report", help="a report of members last seen in a period")
    rep.add_argument("report", choices=REPORTS)
    rep.add_argument("--serving", required=True, help="serving table path")
    rep.add_argument("--from", dest="start", type=dt.date.fromisoformat, help="first day, yyyy-mm-dd")
    rep.add_argument("--to", dest="end", type=dt.date.fromisoformat, help="last day, yyyy-mm-dd")
    rep.add_argument("--rows", type=int, default=100, help="rows to show, and members in the list of absent ones")
    rep.add_argument("--output", help="path of a new Parquet table for the report")
    return p


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    rows = REPORTS[args.report](spark.read.parquet(args.serving), args).orderBy("position")
    if args.output:
        rows.write.parquet(args.output)
        return spark.read.parquet(args.output).count()
    rows.show(args.rows, truncate=False)
    return rows.count()


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run one job; returns the number of rows it appended, wrote or reported."""
    args = parser().parse_args(argv)
    if args.job == "load":
        if args.source_parquet:
            source = spark.read.schema(RAW_SCHEMA).parquet(args.source_parquet)
        else:
            source = jdbc.read_member_table(
                spark, args.jdbc_url, args.source_table, _options(args.jdbc_option), args.slices,
                column_names=_column_names(args),
            )
        if args.quarantine:
            done = load.incremental_load_with_quarantine(spark, source, args.warehouse, args.quarantine)
        else:
            done = load.incremental_load(spark, source, args.warehouse)
        return done.count()
    if args.job == "ingest":
        ingest.ingest_drops(spark, args.drops, args.warehouse, args.target, args.checkpoint, args.files_per_batch)
        return ingest.appended_rows(spark, args.target).count()
    if args.job == "report":
        return _report(spark, args)
    archive = spark.read.parquet(args.archive)
    if args.job == "backfill":
        return load.backfill_next_batch(spark, archive, args.serving, args.rows).count()
    return load.reseed_snapshot(spark, archive, args.serving, args.rows).count()


def main() -> None:
    spark = SparkSession.builder.appName("memberlake").getOrCreate()
    rows = run(spark, sys.argv[1:])
    print(f"{rows} rows")


if __name__ == "__main__":
    main()
