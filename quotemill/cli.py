"""The command line: ``python -m quotemill <command>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.distributions import register_sql_functions
from quotemill.operators.calendar import FIRST_DAY, LAST_DAY, date_dimension
from quotemill.plans import tables
from quotemill.plans.daily import publish_daily_reports, run_daily
from quotemill.plans.daily_study import run_daily_study
from quotemill.plans.feed_audit import audit_stored_feeds
from quotemill.plans.ingestion import ingest_source
from quotemill.plans.loading import LOADED_FEEDS, import_history
from quotemill.plans.monthly import MonthlyInputs, publish_monthly_reports, run_monthly
from quotemill.plans.platform import run_platform
from quotemill.plans.quality_log import recheck_quality
from quotemill.plans.run import Run
from quotemill.plans.sheet_intake import run_sheet_intake
from quotemill.plans.study import run_study_on_stored_data
from quotemill.plans.validation import audit_stored_layers, count_stored_table_rows
from quotemill.queries.catalog import available_queries
from quotemill.session import build_session
from quotemill.sources.inputs import read_input, read_input_if_present
from quotemill.sources.landing import list_landing, build_file_inventory
from quotemill.sources.warehouse import Warehouse, publish
from quotemill.streaming.bars import (
    start_raw_table_refresh,
    start_refresh,
    read_raw_bars_stream,
)
from quotemill.streaming.files import start_file_load
from quotemill.streaming.triggers import HOURLY

Options = argparse.Namespace

ARGUMENTS = {
    "name": {
        "choices": sorted(available_queries()),
        "metavar": "NAME",
        "help": "see below",
    },
    "statement": {"help": "a Spark SQL query"},
    "path": {"help": "a CSV file, or a folder of them"},
    "--feed": {
        "required": True,
        "choices": LOADED_FEEDS,
        "help": "the layout of the files",
    },
    "--key": {
        "required": True,
        "help": "the symbol or series that the files are about",
    },
    "--data": {"required": True, "help": "folder of the Parquet input tables"},
    "--warehouse": {
        "required": True,
        "help": "folder in which the jobs keep their tables",
    },
    "--landing": {"required": True, "help": "folder in which CSV files arrive"},
    "--raw": {
        "help": "append-only Parquet folder of raw bars (default: the raw table)"
    },
    "--every": {
        "nargs": "?",
        "const": HOURLY,
        "help": f"keep running at an interval ({HOURLY} if none is given) instead of stopping",
    },
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": (FIRST_DAY, LAST_DAY),
        "metavar": ("FIRST", "LAST"),
        "help": f"the days of the date dimension (default: {FIRST_DAY} {LAST_DAY})",
    },
    "--files-per-batch": {"type": int, "help": "the most files to take into one batch"},
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one ready-made query over the input tables."""
    return available_queries()[options.name](spark, options.data)


def _start_run(spark: SparkSession, options: Options) -> Run:
    """Begin a run. Raw tables among the inputs are taken into the warehouse the first time."""
    run = Run(Warehouse(spark, options.warehouse))
    for table in (tables.RAW_BARS, tables.RAW_MACRO, tables.SHEET_LINES):
        import_history(
            run, table, read_input_if_present(spark, options.data, table.name)
        )
    return run


def daily(spark: SparkSession, options: Options) -> DataFrame:
    """Run the daily job."""
    pairs = read_input(spark, options.data, "asset_pairs")
    calendar = date_dimension(spark, *options.calendar)
    return run_daily(
        _start_run(spark, options), options.landing, pairs, calendar=calendar
    )


def _load_monthly_inputs(spark: SparkSession, options: Options) -> MonthlyInputs:
    return MonthlyInputs(
        landing=options.landing,
        pairs=read_input(spark, options.data, "asset_pairs"),
        events=read_input(spark, options.data, "market_events"),
        rules=read_input(spark, options.data, "advice_rules"),
    )


def monthly(spark: SparkSession, options: Options) -> DataFrame:
    """Run the monthly job."""
    return run_monthly(
        _start_run(spark, options), _load_monthly_inputs(spark, options)
    ).sort("logged_at")


def platform(spark: SparkSession, options: Options) -> DataFrame:
    """Load once, then run the refresh, audit, monthly and study jobs."""
    return run_platform(
        _start_run(spark, options),
        _load_monthly_inputs(spark, options),
        read_input(spark, options.data, "supply_exports"),
        calendar=date_dimension(spark, *options.calendar),
    )


def audit(spark: SparkSession, options: Options) -> DataFrame:
    """Audit the stored bars and quote sheets."""
    pairs = read_input(spark, options.data, "asset_pairs")
    return audit_stored_feeds(_start_run(spark, options).warehouse, pairs).scorecard()


def sheets(spark: SparkSession, options: Options) -> DataFrame:
    """Load newly landed research sheets, then audit and repair all stored ones."""
    pairs = read_input(spark, options.data, "asset_pairs")
    return run_sheet_intake(_start_run(spark, options), options.landing, pairs)


def study(spark: SparkSession, options: Options) -> DataFrame:
    """Run the monthly study of every pair."""
    inputs = (
        read_input(spark, options.data, name)
        for name in ("supply_exports", "asset_pairs")
    )
    return run_study_on_stored_data(
        _start_run(spark, options).warehouse, *inputs
    ).findings()


def compare(spark: SparkSession, options: Options) -> DataFrame:
    """Run the daily study of every pair against equities and the dollar."""
    warehouse = _start_run(spark, options).warehouse
    stored = map(warehouse.read, (tables.RAW_BARS, tables.SHEET_LINES))
    pairs = read_input(spark, options.data, "asset_pairs")
    return run_daily_study(warehouse, *stored, pairs).findings


def recheck(spark: SparkSession, options: Options) -> DataFrame:
    """Check the raw bars for blank dates and non-positive closes, and log the result."""
    run = _start_run(spark, options)
    return recheck_quality(run, run.warehouse.read(tables.RAW_BARS))


def validate(spark: SparkSession, options: Options) -> DataFrame:
    """Show where the stored facts are out of step with staging. Changes nothing."""
    return audit_stored_layers(Warehouse(spark, options.warehouse)).sort(
        "status", "symbol"
    )


def sizes(spark: SparkSession, options: Options) -> DataFrame:
    """Count the rows of every stored table."""
    return count_stored_table_rows(Warehouse(spark, options.warehouse))


def inventory(spark: SparkSession, options: Options) -> DataFrame:
    """List every file under a folder with its size, checksum and arrival time."""
    return build_file_inventory(list_landing(spark, options.landing))


def ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load a file or folder under its own name, given its feed and its symbol or series."""
    run = Run(Warehouse(spark, options.warehouse))
    return ingest_source(run, options.path, options.feed, options.key)


def load(spark: SparkSession, options: Options) -> None:
    """Load newly landed price, macro and sheet files into the raw layer."""
    warehouse = Warehouse(spark, options.warehouse)
    job = start_file_load(
        options.landing, warehouse, options.every, options.files_per_batch
    )
    job.awaitTermination()


def refresh(spark: SparkSession, options: Options) -> None:
    """Bring staging, the fact table and the quality log up to date with new raw bars."""
    warehouse = Warehouse(spark, options.warehouse)
    calendar = date_dimension(spark, *options.calendar)
    if options.raw:
        raw = read_raw_bars_stream(spark, options.raw, options.files_per_batch)
        start_refresh(raw, warehouse, options.every, calendar).awaitTermination()
    else:
        start_raw_table_refresh(warehouse, options.every, calendar).awaitTermination()


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run SQL over a warehouse's tables and report views."""
    warehouse = Warehouse(spark, options.warehouse)
    pairs = publish("asset_pairs", read_input(spark, options.data, "asset_pairs"))
    stored = {
        table: publish(name, warehouse.read(table))
        for name, table in tables.TABLES_BY_NAME.items()
        if warehouse.exists(table)
    }
    if tables.DAILY_FACT in stored:
        dimension = stored.get(tables.DATE_DIMENSION, date_dimension(spark))
        publish_daily_reports(stored[tables.DAILY_FACT], pairs, dimension)
    if tables.RECOMMENDATIONS in stored:
        publish_monthly_reports(warehouse, pairs)
    register_sql_functions(spark)
    return spark.sql(options.statement)


def superseded(spark: SparkSession, options: Options) -> None:
    """Print the warehouse folders that no table needs any more."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in tables.TABLES_BY_NAME.values():
        for folder in warehouse.superseded(table):
            print(folder)


COMMANDS: dict[Callable[[SparkSession, Options], DataFrame | None], tuple[str, ...]] = {
    query: ("name", "--data", "--out"),
    daily: ("--data", "--landing", "--warehouse", "--calendar", "--out"),
    monthly: ("--data", "--landing", "--warehouse", "--out"),
    platform: ("--data", "--landing", "--warehouse", "--calendar", "--out"),
    audit: ("--data", "--warehouse", "--out"),
    sheets: ("--data", "--landing", "--warehouse", "--out"),
    study: ("--data", "--warehouse", "--out"),
    compare: ("--data", "--warehouse", "--out"),
    recheck: ("--data", "--warehouse", "--out"),
    validate: ("--warehouse", "--out"),
    sizes: ("--warehouse", "--out"),
    inventory: ("--landing", "--out"),
    ingest: ("path", "--feed", "--key", "--warehouse", "--out"),
    load: ("--landing", "--warehouse", "--every", "--files-per-batch"),
    refresh: ("--warehouse", "--raw", "--calendar", "--every", "--files-per-batch"),
    sql: ("statement", "--data", "--warehouse", "--out"),
    superseded: ("--warehouse",),
}


def _format_query_list() -> str:
    queries = available_queries()
    return "\n".join(
        ["queries:", *(f"  {name}\n    {queries[name].__doc__}" for name in queries)]
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command, and show or store its result."""
    parser = argparse.ArgumentParser(prog="quotemill")
    subparsers = parser.add_subparsers(required=True)
    for command, names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in names:
            subparser.add_argument(name, **ARGUMENTS[name])
    options = parser.parse_args(arguments)
    result = options.command(build_session(), options)
    if result is None:
        return
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(50, truncate=60)
