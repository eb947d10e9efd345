"""Command-line interface. See `python -m bankmart --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from bankmart import catalog
from bankmart.bank import Bank
from bankmart.plans.dashboard import register_views
from bankmart.plans.warehouse_run import summarize_load, run_warehouse
from bankmart.session import build_session
from bankmart.sources.scratch import scratch_scope
from bankmart.sources.store import TableStore
from bankmart.warehouse.progress import compact_warehouse
from bankmart.warehouse.publish import publish


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("bankmart").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bankmart", description="A retail bank's warehouse and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="merge new deliveries into a warehouse and rebuild its star schema"
    )
    load_parser.add_argument("feed_dir")
    load_parser.add_argument("warehouse_dir")
    load_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day up to which ages count (default: today)",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a faulty table instead of quarantining rows",
    )
    load_parser.add_argument(
        "--reapply",
        action="store_true",
        help="also ingest the deliveries seen by earlier runs",
    )
    load_parser.add_argument(
        "--incremental",
        action="store_true",
        help="judge and write only the rows that are affected",
    )
    load_parser.add_argument(
        "--iso-times",
        action="store_true",
        help="also accept transaction times in other ISO forms",
    )
    load_parser.set_defaults(command=_load)

    publish_parser = subparsers.add_parser(
        "publish", help="write a warehouse's star schema as plain Parquet"
    )
    publish_parser.add_argument("warehouse_dir")
    publish_parser.add_argument("destination")
    publish_parser.set_defaults(command=_publish)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite each table of a warehouse as one folder"
    )
    compact_parser.add_argument("warehouse_dir")
    compact_parser.set_defaults(command=_compact)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list a warehouse's folders that are no longer needed"
    )
    superseded_parser.add_argument("warehouse_dir")
    superseded_parser.set_defaults(command=_list_superseded)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a warehouse or an export"
    )
    run_parser.add_argument("job", choices=catalog.get_all_jobs(), metavar="job")
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the reporting date, for jobs that have one",
    )
    run_parser.add_argument(
        "--output-dir", help="where a job that maintains tables keeps them"
    )
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", help="run a Spark SQL statement on a warehouse or an export"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    for query_parser in (run_parser, sql_parser):
        query_parser.add_argument("data_dir")
        query_parser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    return parser


def _load(arguments: argparse.Namespace) -> int:
    spark = build_session()
    with scratch_scope(spark):
        report = run_warehouse(
            spark,
            arguments.feed_dir,
            arguments.warehouse_dir,
            arguments.as_of,
            strict=arguments.strict,
            reapply=arguments.reapply,
            incremental=arguments.incremental,
            iso_times=arguments.iso_times,
        )
    summarize_load(TableStore(spark, arguments.warehouse_dir)).orderBy(
        "table_name"
    ).show(truncate=False)
    return 0 if report.all_loaded else 1


def _publish(arguments: argparse.Namespace) -> None:
    print(publish(build_session(), arguments.warehouse_dir, arguments.destination))


def _compact(arguments: argparse.Namespace) -> None:
    compact_warehouse(TableStore(build_session(), arguments.warehouse_dir))


def _list_superseded(arguments: argparse.Namespace) -> None:
    for folder in TableStore(build_session(), arguments.warehouse_dir).superseded():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, job in catalog.get_area_jobs(area).items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.get_all_jobs()[arguments.job]
    options = {
        name: value
        for name in ("as_of", "output_dir")
        if (value := getattr(arguments, name))
    }
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} takes no {' or '.join(sorted(unsupported_options))}"
        )
    spark = build_session()
    with scratch_scope(spark):
        _save_or_show(job(spark, arguments.data_dir, **options), arguments.save)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    register_views(Bank(spark, arguments.data_dir))
    _save_or_show(spark.sql(arguments.statement), arguments.save)


def _save_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=False)
