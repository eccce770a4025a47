"""The command line: ``python -m chartledger <command>``. Any scheduler can call it."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.catalog import all_queries
from chartledger.ingestion.entry_files import ENTRY_FILES
from chartledger.ingestion.feeds import FEED_FILES
from chartledger.ingestion.guard import is_day_loaded
from chartledger.models import dashboard
from chartledger.models.history import LATEST_SELECTOR
from chartledger.plans.daily import BuildMode, DailyRun
from chartledger.plans.warehouse import Build
from chartledger.session import build_session, clone_session
from chartledger.sources.files import read_folder
from chartledger.sources.schemas import RAW_ENTRIES_SCHEMA, to_ddl
from chartledger.sources.scratch import tidy_scratch

Options = argparse.Namespace


def _create_daily_run(spark: SparkSession, options: Options) -> DailyRun:
    base = (
        spark.read.schema(to_ddl(RAW_ENTRIES_SCHEMA)).parquet(options.base)
        if options.base
        else None
    )
    return DailyRun(spark, options.root, base, options.database)


def _output_results(rows: DataFrame, options: Options) -> int:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
    return 0


def _report_build(build: Build, options: Options) -> int:
    _output_results(
        build.verdicts.rows.orderBy("published", "country", "chart_type"), options
    )
    return 1 if build.held_charts else 0


def daily(spark: SparkSession, options: Options) -> int:
    """Take a landing folder through to the published marts; exits with 1 if a chart was held back."""
    return _report_build(
        _create_daily_run(spark, options).run(
            read_folder(spark, options.folder), options.mode
        ),
        options,
    )


def build(spark: SparkSession, options: Options) -> int:
    """Rebuild, check and publish the models; exits with 1 if a chart was held back."""
    return _report_build(
        _create_daily_run(spark, options).publish(options.mode), options
    )


def normalize(spark: SparkSession, options: Options) -> int:
    """Turn a folder of feed documents into entry files, which ``load`` picks up."""
    files = read_folder(spark, options.folder)
    chosen = FEED_FILES.newest(files) if options.newest else files
    return _output_results(
        _create_daily_run(spark, options).entry_folder.add(chosen), options
    )


def load(spark: SparkSession, options: Options) -> int:
    """Append a folder of entry files to the raw table, at most one per chart and reporting day."""
    installation = _create_daily_run(spark, options)
    files = (
        read_folder(spark, options.folder)
        if options.folder
        else installation.entry_folder.files()
    )
    chosen = ENTRY_FILES.newest(files) if options.newest else files
    return _output_results(installation.intake.raw.load_entry_files(chosen), options)


def loaded(spark: SparkSession, options: Options) -> int:
    """Say whether the raw table holds a chart on a reporting day; exits with 1 if it doesn't."""
    raw = _create_daily_run(spark, options).intake.raw.read()
    found = is_day_loaded(raw, options.country, options.chart_type, options.day)
    print("loaded" if found else "not loaded")
    return 0 if found else 1


def page(spark: SparkSession, options: Options) -> int:
    """Show a dashboard page from the published tables."""
    warehouse = _create_daily_run(spark, options).warehouse
    pages = {
        "top": lambda: dashboard.get_current_top_tracks(warehouse.momentum.read()),
        "explorer": lambda: dashboard.explore_snapshot(
            warehouse.fact_around(options.selector), options.selector
        ),
        "selectors": lambda: dashboard.list_selector_choices(warehouse.fact.read()),
        "trends": lambda: dashboard.compute_daily_trends(warehouse.fact.read()),
    }
    return _output_results(pages[options.name](), options)


def sql(spark: SparkSession, options: Options) -> int:
    """Run a SQL statement in which the six models have their plain names."""
    client, options.database = clone_session(spark), options.database or "charts"
    _create_daily_run(client, options)
    client.catalog.setCurrentDatabase(options.database)
    return _output_results(client.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> int:
    """Run a named query on a data folder."""
    return _output_results(
        all_queries()[options.name](spark, options.data_dir), options
    )


def _build_parser() -> argparse.ArgumentParser:
    shown, rooted, folder, newest, mode = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    shown.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")
    rooted.add_argument(
        "--root", required=True, help="the folder that holds all tables"
    )
    rooted.add_argument(
        "--base",
        help="Parquet raw entries from before the root existed; they are only read",
    )
    rooted.add_argument(
        "--database",
        help="keep the raw and the published tables under their names in this database",
    )
    folder.add_argument("folder", help="the folder of files to read")
    newest.add_argument(
        "--newest", action="store_true", help="take only each storefront's newest file"
    )
    mode.add_argument(
        "--mode",
        type=BuildMode,
        choices=BuildMode,
        default=BuildMode.FULL,
        help=BuildMode.__doc__,
    )

    parser = argparse.ArgumentParser(
        prog="chartledger", description="Ranked-chart analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            command.__name__, parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(daily, folder, rooted, mode, shown)
    add(build, rooted, mode, shown)
    add(normalize, folder, rooted, newest, shown)
    loader = add(load, rooted, newest, shown)
    loader.add_argument(
        "folder",
        nargs="?",
        help="the folder of entry files; by default that of the normalizer",
    )
    add(sql, rooted, shown).add_argument("statement")
    lookup = add(loaded, rooted)
    lookup.add_argument("country")
    lookup.add_argument("chart_type")
    lookup.add_argument("day", type=date.fromisoformat)
    pages = add(page, rooted, shown)
    pages.add_argument("name", choices=("top", "explorer", "selectors", "trends"))
    pages.add_argument(
        "--selector",
        default=LATEST_SELECTOR,
        help="the explorer's day, such as 'Mar 9, 2026'",
    )
    queries = add(query, shown)
    queries.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    queries.add_argument("data_dir")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    with tidy_scratch(spark):
        return options.command(spark, options)
