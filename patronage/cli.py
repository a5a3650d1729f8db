"""The command line, for a scheduler or `spark-submit`."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.parsing import Forms
from patronage.models.marketplace import Marketplace
from patronage.plans import lineage
from patronage.plans.build import BuildFailed, BuildResult, Checks, build_models
from patronage.plans.comparison import compare_marts
from patronage.plans.erasure import erase_persons, lapsed_persons
from patronage.plans.inventory import data_dictionary
from patronage.plans.refresh import (
    run_daily_refresh,
    run_landing_refresh,
    prepare_clean_sources,
    refresh_lookup,
)
from patronage.session import build_session
from patronage.sources.bronze import audit_load, load_bronze
from patronage.sources.csv_files import SOURCE_BY_TOP_NAME, CsvFiles
from patronage.sources.extract import export
from patronage.sources.namespace import Namespace
from patronage.streaming.bronze import BronzeIngest, watch_files

EXIT_CHECKS_FAILED = 1
FORMATS_HELP = "the ways of writing a value that are accepted"
QUERY_PACKAGES = (
    "models",
    "quality",
    "incremental",
    "plans",
    "reports",
    "sketches",
    "mining",
    "learning",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    spark = spark or build_session(
        settings=dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        return args.run(spark, args) or 0
    except BuildFailed as failure:
        _print_build_result(failure.result)
        return EXIT_CHECKS_FAILED


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query over a Parquet extract, by name."""
    modules = (
        importlib.import_module(f"patronage.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a full export of raw CSV files, then build and check every model."""
    result = run_daily_refresh(
        args.raw_folder,
        _open(spark, args.namespace),
        args.run_time,
        lookup_path=args.lookup,
        checks=args.checks,
        lookback=args.lookback_days,
        source_pattern=args.source_pattern,
        single_line=args.single_line,
        forms=args.forms,
        landing=args.landing and _open(spark, args.landing),
    )
    _print_build_result(result)


def refresh_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like refresh, for files that have landed piecemeal: records with a missing or repeated id are set aside."""
    options = {"source_pattern": args.source_pattern, "single_line": args.single_line}
    _print_build_result(
        run_landing_refresh(
            args.raw_folder,
            args.lookup,
            _open(spark, args.namespace),
            args.run_time,
            **options,
        )
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the bronze tables from the raw CSV files."""
    files = CsvFiles(
        spark, args.raw_folder, args.source_pattern, single_line=args.single_line
    )
    namespace = _open(spark, args.namespace)
    load_bronze(files, namespace, args.forms).show(100, truncate=False)
    if args.audit:
        audit_load(files, namespace).filter("absent_rows + invalid_rows > 0").show(
            100, truncate=False
        )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the CSV files that have landed since the last time to the bronze tables."""
    job = BronzeIngest(
        args.raw_folder,
        _open(spark, args.namespace),
        args.source_pattern,
        args.single_line,
    )
    files = watch_files(spark, args.raw_folder)
    if args.every:
        job.start(files, every=args.every).awaitTermination()
    else:
        job.catch_up(files)


def lookup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the category lookup from its CSV file."""
    results = refresh_lookup(args.file, _open(spark, args.namespace))
    return (
        EXIT_CHECKS_FAILED if any(result.status == "error" for result in results) else 0
    )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and check models from bronze tables that already exist."""
    source = _open(spark, args.source or args.namespace)
    target = _open(spark, args.namespace)
    if args.quarantine:
        prepare_clean_sources(source, target)
        source = target
    result = build_models(
        source,
        target,
        args.run_time,
        models=args.models,
        checks=args.checks,
        lookback=args.lookback_days,
        full_refresh=args.full_refresh,
    )
    _print_build_result(result)


def document(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe the namespace's models in its table data_dictionary."""
    namespace = _open(spark, args.namespace)
    models = [model for model in lineage.MODELS if namespace.has(model)]
    namespace.table("data_dictionary").overwrite(data_dictionary(namespace, models))


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the marts of a candidate build with the current ones, and store the rows that differ."""
    builds = (
        _open(spark, spec) for spec in (args.current, args.candidate, args.namespace)
    )
    compare_marts(*builds).show(100, truncate=False)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a warehouse to a new namespace without the persons who have not bought since a date."""
    source = _open(spark, args.source)
    persons = lapsed_persons(Marketplace(source.source), args.inactive_since)
    _print_build_result(erase_persons(source, persons, _open(spark, args.namespace)))
    print(f"To complete the erasure, delete {source.location}")


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of superseded and unfinished writes, which may be deleted while no job runs."""
    for folder in _open(spark, args.namespace).unused_folders():
        print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a Parquet extract, and export or preview its result."""
    result = discover_queries()[args.name](spark, args.extract)
    if args.output:
        export(result, args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    target, raw_files, building, dated = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    target.add_argument(
        "--namespace",
        required=True,
        metavar="NAME[=FOLDER]",
        help="the schema to write to",
    )
    raw_files.add_argument("raw_folder")
    raw_files.add_argument(
        "--source-pattern",
        default=SOURCE_BY_TOP_NAME,
        help="regex that names a path's source",
    )
    raw_files.add_argument(
        "--single-line",
        nargs="+",
        default=(),
        metavar="SOURCE",
        help="split these files, which quote no line breaks",
    )
    building.add_argument(
        "--checks", type=Checks, choices=list(Checks), default=Checks.RECORD
    )
    building.add_argument(
        "--lookback-days", type=_days, help="reload the items of this many more days"
    )
    dated.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None, microsecond=0),
        help="dates new versions in the location history (default: now, in UTC)",
    )

    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer analytics for an online marketplace."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    command = add(refresh, raw_files, target, building, dated)
    command.add_argument(
        "--landing",
        metavar="NAME[=FOLDER]",
        help="load here, and pass on only sound rows",
    )
    command.add_argument(
        "--forms",
        type=Forms,
        choices=list(Forms),
        default=Forms.EXPORTED,
        help=FORMATS_HELP,
    )
    for command in (command, add(refresh_landed, raw_files, target, dated)):
        command.add_argument(
            "--lookup",
            help="the category lookup's CSV file, if it is not in the raw folder",
        )
    command = add(load, raw_files, target)
    command.add_argument(
        "--forms",
        type=Forms,
        choices=list(Forms),
        default=Forms.LANDED,
        help=FORMATS_HELP,
    )
    command.add_argument(
        "--audit",
        action="store_true",
        help="also report per column what became null, and why",
    )
    add(ingest, raw_files, target).add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    add(lookup, target).add_argument("file")
    command = add(build, target, building, dated)
    command.add_argument(
        "--source",
        metavar="NAME[=FOLDER]",
        help="where the bronze tables are, if elsewhere",
    )
    command.add_argument(
        "--models",
        nargs="+",
        choices=lineage.MODELS,
        default=lineage.MODELS,
        metavar="MODEL",
    )
    command.add_argument(
        "--quarantine",
        action="store_true",
        help="first set aside the source rows that would fail",
    )
    command.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the item table from scratch",
    )
    add(document, target)
    command = add(compare, target)
    for build_name in ("current", "candidate"):
        command.add_argument(build_name, metavar=f"{build_name.upper()}[=FOLDER]")
    command = add(erase, target)
    command.add_argument(
        "--source",
        required=True,
        metavar="NAME[=FOLDER]",
        help="the warehouse as it is",
    )
    command.add_argument("--inactive-since", required=True, type=datetime.fromisoformat)
    add(unused, target)
    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument("extract", help="the folder of Parquet tables")
    command.add_argument("--output", help="a new folder for the result")
    return parser


def _days(text: str) -> timedelta:
    return timedelta(days=int(text))


def _open(spark: SparkSession, spec: str) -> Namespace:
    name, _, folder = spec.partition("=")
    return Namespace(spark, name, folder or None).restore()


def _print_build_result(result: BuildResult) -> None:
    for model, status in result.statuses.items():
        print(
            f"{model:28} {'built, but failed a check' if status == 'failed' else status}"
        )
    for fate, counts in {
        "invalid": result.invalid_records,
        "set aside": result.set_aside_records,
    }.items():
        for source, records in sorted(counts.items()):
            print(f"{source:28} {records} records {fate}")
    passed = sum(check.status == "pass" for check in result.checks)
    print(f"{passed} of {len(result.checks)} checks passed")
