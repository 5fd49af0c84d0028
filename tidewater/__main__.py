"""Command line: list the jobs or run one over a table folder.

    python -m tidewater list
    python -m tidewater run sales_report --tables /data/tables --output /out/sales --format parquet
    python -m tidewater run top_products_by_state --tables /data/tables --show 20

Jobs are the ``<name>_job(spark, folder)`` functions of the library's modules.  Work on databases and
landing folders has commands of its own:

    python -m tidewater copy-table custs --driver D --source jdbc:... --target jdbc:... --column custid
    python -m tidewater export-tables custs:custid txns:txnid --driver D --source jdbc:... --output /out
    python -m tidewater ingest-landing custs --driver D --target jdbc:... --landing /in --archive /done --ledger /state

Users and passwords come from SOURCE_DB_USER, SOURCE_DB_PASSWORD, TARGET_DB_USER and TARGET_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = (
    "tidewater.functions.dates", "tidewater.functions.nested", "tidewater.functions.numbers",
    "tidewater.functions.registered", "tidewater.operators.aggregates", "tidewater.operators.cleaning",
    "tidewater.operators.joins", "tidewater.operators.ordering", "tidewater.operators.records",
    "tidewater.plans.cleansing", "tidewater.plans.headcount", "tidewater.plans.history", "tidewater.plans.landing", "tidewater.plans.log_entries",
    "tidewater.plans.profiles", "tidewater.plans.quality", "tidewater.plans.sales", "tidewater.plans.shopping", "tidewater.plans.warehouse",
    "tidewater.plans.school", "tidewater.sources.catalog", "tidewater.sources.writes", "tidewater.streaming.jobs",
)


def discover_jobs() -> dict:
    """Every ``*_job`` function of the job modules, by name without the suffix."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module_name:
                jobs[name[: -len("_job")]] = fn
    return jobs


def add_database_commands(sub) -> None:
    """Commands whose input or output is a database."""
    copy = sub.add_parser("copy-table", help="copy a table to another database, which must not have it yet")
    copy.add_argument("table")
    copy.add_argument("--column", help="numeric column whose ranges are copied in parallel")
    export = sub.add_parser("export-tables", help="export tables as CSV folders")
    export.add_argument("tables", nargs="+", metavar="table:column", help="table and the numeric column that splits it")
    export.add_argument("--output", required=True, help="folder that gets one folder per table")
    ingest = sub.add_parser("ingest-landing", help="load the customer files of a landing folder and archive them")
    ingest.add_argument("table")
    for name, text in (("landing", "folder of new files"), ("archive", "folder for loaded files"), ("ledger", "folder that keeps the progress")):
        ingest.add_argument(f"--{name}", required=True, help=text)
    for command in (copy, export, ingest):
        command.add_argument("--driver", required=True, help="class name of the JDBC driver")
        command.add_argument("--partitions", type=int, default=8, help="parallel reads of a table")
        command.add_argument("--master", help="Spark master, when not set by the launcher")
    for command in (copy, export):
        command.add_argument("--source", required=True, help="JDBC address to read")
    for command in (copy, ingest):
        command.add_argument("--target", required=True, help="JDBC address to write")


def run_database_command(spark, args: argparse.Namespace) -> None:
    from tidewater.plans.landing import ingest_landing_files
    from tidewater.sources import jdbc
    from tidewater.streaming.sinks import jdbc_batch_sink

    source, target = (jdbc.jdbc_properties(args.driver, f"{side}_DB_USER", f"{side}_DB_PASSWORD") for side in ("SOURCE", "TARGET"))
    if args.command == "copy-table":
        jdbc.copy_table(spark, args.source, args.table, source, args.target, args.table, target, args.column, args.partitions)
    elif args.command == "export-tables":
        specs = [jdbc.ExportSpec(*table.rsplit(":", 1), args.partitions) for table in args.tables]
        jdbc.export_tables(spark, args.source, specs, args.output, source).show(len(specs), truncate=False)
    else:
        sink = jdbc_batch_sink(args.target, args.table, target, "ingest-landing")
        ingest_landing_files(spark, args.landing, args.archive, args.ledger, sink)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one <table>.parquet per table")
    run.add_argument("--output", help="write the result here (otherwise show it)")
    run.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", help="Spark master, when not set by the launcher")
    add_database_commands(sub)
    args = parser.parse_args(argv)
    from tidewater.session import build_session

    if args.command not in ("list", "run"):
        run_database_command(build_session(f"tidewater-{args.command}", master=args.master), args)
        return
    jobs = discover_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = build_session(f"tidewater-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
