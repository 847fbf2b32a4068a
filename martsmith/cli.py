"""Ingest sources; build, test and query the warehouse; or run a single job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martsmith.jobs import JOBS
from martsmith.operators.rows import row_counts
from martsmith.plans import landing
from martsmith.plans.builds import LOADED_FROM, build_report, load_coverage
from martsmith.plans.rules import STRICT_CHECKS, WAREHOUSE_CHECKS
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.plans.warehouse import Warehouse
from martsmith.scratch import cached
from martsmith.session import create_session
from martsmith.sources.csv_files import read_lookup
from martsmith.sources.database import Connection
from martsmith.sources.shop_schema import DATABASE_NAMES, REGION_COUNTRY_MAP, SOURCES
from martsmith.streaming.feeds import TriggerConfig

_MAX_DISPLAY_ROWS = 100
_CHECK_SETS = {"standard": WAREHOUSE_CHECKS, "strict": STRICT_CHECKS, "none": ()}

# Option parsers, keyed by the type of the job parameter's default value.
_OPTION_PARSERS: dict[type, Callable[[str], object]] = {
    type(None): str,
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    TriggerConfig: TriggerConfig,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martsmith").setLevel(logging.INFO)
    return options.command(SparkSession.getActiveSession() or create_session(), options)


def _extract(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy the tables of the shop's database into the warehouse's landing layer."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    connection = Connection(options.url, properties)
    landing_tables = {
        name: landing.extract_table(
            spark,
            connection,
            options.warehouse_dir,
            name,
            options.schema,
            options.connections,
        )
        for name in DATABASE_NAMES
    }
    _output_result(row_counts(landing_tables), options)
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load CSV exports of one source table into the warehouse's landing layer."""
    args = options.location, options.warehouse_dir, options.table, options.load_time
    df = landing.load_exports(
        spark, *args, line_breaks_in_values=not options.one_line_rows
    )
    _output_result(row_counts({options.table: df}), options)
    return 0


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build and test all models in order."""
    warehouse = _open_warehouse(spark, options)
    results = warehouse.build(_CHECK_SETS[options.checks])
    if options.publish:
        warehouse.publish_to_catalog()
    _output_result(build_report(warehouse, results), options)
    return int(any(result.status != "passed" for result in results))


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> int:
    """Update the customer history snapshot without building other models."""
    warehouse = _open_warehouse(spark, options)
    warehouse.materialize("customers_snapshot")
    versions_per_run = (
        warehouse.read("customers_snapshot").groupBy("valid_from").count()
    )
    _output_result(versions_per_run.orderBy("valid_from", ascending=False), options)
    return 0


def _test(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run every declared check on a built warehouse."""
    with cached(
        _open_warehouse(spark, options).test(_CHECK_SETS[options.checks])
    ) as report_df:
        _output_result(
            report_df.orderBy("passed", "model", "column_name", "check_name"), options
        )
        return int(not report_df.where("NOT passed").isEmpty())


def _list_violations(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the rows that fail one check."""
    df = _open_warehouse(spark, options).violations(
        options.target, options.check, STRICT_CHECKS
    )
    _output_result(df, options)
    return 0


def _list_key_gaps(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reconcile a mart with its source and list missing, extra and duplicate keys."""
    coverage_df = load_coverage(_open_warehouse(spark, options), options.mart)
    _output_result(coverage_df.where("finding IS NOT NULL OR repeated"), options)
    return 0


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Query the built models by name, or query the source and marts schemas."""
    warehouse = _open_warehouse(spark, options)
    warehouse.register_views()
    # A metastore is shared with other users, so only a build may publish to it.
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        warehouse.publish_to_catalog()
    _output_result(spark.sql(options.query), options)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one job."""
    job = JOBS[options.job]
    kwargs = {
        param.name: getattr(options, param.name) for param in _get_job_options(job)
    }
    _output_result(job(spark, options.source_dir, **kwargs), options)
    return 0


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    overrides = {}
    if options.region_map:
        spec = REGION_COUNTRY_MAP
        overrides[spec.name] = read_lookup(spark, options.region_map, spec)
    dirs = options.source_dir, options.warehouse_dir
    shop = Shop(spark, *dirs, run_time=options.run_time, overrides=overrides)
    return Warehouse(shop, replay_extracts=options.replay_extracts)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [param for param in parameters if type(param.default) in _OPTION_PARSERS]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martsmith", description=__doc__)
    parser.set_defaults(run_time=RUN_TIME, replay_extracts=False, region_map=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _configure_subcommand(subparser, command, arg_names)

    run_parser = subparsers.add_parser("run", help=_run.__doc__)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = job_subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _configure_subcommand(subparser, _run, ["source_dir"])
        for param in _get_job_options(job):
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            parse = _OPTION_PARSERS[type(default)]
            subparser.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )
    return parser


def _configure_subcommand(
    parser: argparse.ArgumentParser, command: Callable, arg_names: Sequence[str]
) -> None:
    parser.set_defaults(command=command)
    for name in (*arg_names, "--output"):
        parser.add_argument(name, **_ARGUMENTS[name])


_DIR_ARGUMENTS = ("source_dir", "warehouse_dir")
_RUN_ARGUMENTS = (*_DIR_ARGUMENTS, "run_time", "--replay-extracts")

_COMMANDS = {
    "extract": (
        _extract,
        ["url", "warehouse_dir", "--schema", "--properties", "--connections"],
    ),
    "load": (
        _load,
        ["table", "location", "warehouse_dir", "load_time", "--one-line-rows"],
    ),
    "build": (_build, [*_RUN_ARGUMENTS, "--region-map", "--checks", "--publish"]),
    "snapshot": (_snapshot, _RUN_ARGUMENTS),
    "test": (_test, [*_DIR_ARGUMENTS, "--checks"]),
    "violations": (_list_violations, [*_DIR_ARGUMENTS, "target", "check"]),
    "gaps": (_list_key_gaps, [*_DIR_ARGUMENTS, "mart"]),
    "sql": (_sql, [*_DIR_ARGUMENTS, "query"]),
}

_ARGUMENTS: dict[str, dict] = {
    "source_dir": {
        "help": "folder with one <table>.parquet per source table, or a landing layer"
    },
    "warehouse_dir": {"help": "folder of the warehouse"},
    "run_time": {"type": datetime.fromisoformat, "help": "when the sources were read"},
    "url": {"help": "JDBC URL of the shop's database"},
    "table": {
        "choices": SOURCES,
        "metavar": "table",
        "help": "name of the source table",
    },
    "location": {"help": "CSV file, or folder of them"},
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "value for omitted time columns",
    },
    "target": {"help": "model.column"},
    "check": {"help": "name of the check, such as unique"},
    "mart": {"choices": LOADED_FROM, "help": "what to compare with its source"},
    "query": {"help": "a Spark SQL query"},
    "--schema": {"help": "database schema that holds the tables"},
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as the user",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel reads of each table",
    },
    "--one-line-rows": {
        "action": "store_true",
        "help": "no value spans lines, so split big files",
    },
    "--replay-extracts": {
        "action": "store_true",
        "help": "take in archived customer extracts",
    },
    "--region-map": {"help": "CSV file to use as the country-to-region map"},
    "--checks": {
        "choices": _CHECK_SETS,
        "default": "standard",
        "help": "which checks to run",
    },
    "--publish": {
        "action": "store_true",
        "help": "point the catalog's views at the new tables",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
}
