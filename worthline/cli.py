"""Command-line interface. For usage, run `python -m worthline COMMAND --help`."""

import csv
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from worthline.functions.date_range import DateRange
from worthline.jobs import JOBS
from worthline.plans import daily
from worthline.plans.compaction import compact
from worthline.plans.households import Datasets
from worthline.reports.totals import compute_totals_in_ranges
from worthline.session import build_session
from worthline.sources.config_files import import_configs
from worthline.sources.csv_import import import_csv
from worthline.sources.inputs import Inputs
from worthline.sources.json_landing import ingest_json, get_landing_tables
from worthline.sources.rate_files import import_rates, read_rate_files
from worthline.sources.schemas import CATEGORIES, FEEDS
from worthline.sources.scratch import Scratch, scratch_cleanup
from worthline.sources.table import Table
from worthline.streaming.jobs import (
    STREAM_NAMES,
    UPSERT_JOBS,
    build_json_stream_job,
    build_stream_job,
)
from worthline.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

EXIT_FAILED = 3
EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its scratch directories and return the process exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", filename=args.log_file
    )
    logging.getLogger("worthline").setLevel(args.log_level)
    try:
        with scratch_cleanup():
            return args.handler(build_session(), args) or daily.EXIT_OK
    except KeyboardInterrupt:
        log.warning(
            "Interrupted. Every table is as it was before or after its last merge."
        )
        return EXIT_INTERRUPTED
    except Exception:
        log.exception("The command %s failed", args.command)
        return EXIT_FAILED


def _run_pipeline(spark: SparkSession, args: Namespace) -> int:
    """Validate, set up, collect all landed dates, merge and report."""
    inputs = Inputs(spark, args.inputs)
    warehouse = _open_warehouse(spark, args)
    return daily.run(
        inputs,
        warehouse,
        args.validate_only,
        _get_date_range(args),
        args.convert_positions,
    ).exit_status


def _catch_up(spark: SparkSession, args: Namespace) -> int:
    """Merge the dates that are not merged yet one by one, then report."""
    inputs = Inputs(spark, args.inputs)
    warehouse = _open_warehouse(spark, args)
    exit_status, steps = daily.catch_up(
        inputs, warehouse, args.max_steps, _get_date_range(args), args.convert_positions
    )
    daily.write_reports(inputs, warehouse, {step.date for step in steps})
    return exit_status


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the database, tables and view where absent."""
    _open_warehouse(spark, args).set_up(Inputs(spark, args.inputs))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that land in the input folders."""
    inputs = Inputs(spark, args.inputs)
    warehouse = _open_warehouse(spark, args)
    if args.name in UPSERT_JOBS:
        warehouse.set_up(inputs)
    if args.json:
        job = build_json_stream_job(
            args.name, args.json, inputs, warehouse, args.files_per_batch
        )
    else:
        job = build_stream_job(args.name, inputs, warehouse, args.files_per_batch)
    query = job.start(args.every)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _export_totals(spark: SparkSession, args: Namespace) -> None:
    """Give the warehouse's daily totals for a date range, newest first."""
    configs = Inputs(spark, args.inputs).read("owner_configs")
    totals = compute_totals_in_ranges(
        _open_warehouse(spark, args).holdings(),
        configs,
        {"range": _get_date_range(args)},
    )
    _write_output(
        totals.orderBy("owner_id", "position").drop("request", "position"), args
    )


def _household(spark: SparkSession, args: Namespace) -> None:
    """Give the totals or the daily summary of one owner or dataset, from the published datasets."""
    if args.owner is None and not args.dataset:
        raise ValueError("Name an --owner or a --dataset")
    datasets = Datasets(spark, args.datasets)
    household = (
        datasets.of_dataset(*args.dataset)
        if args.dataset
        else datasets.of_owner(args.owner)
    )
    totals = (
        household.totals(_get_date_range(args))
        .orderBy("owner_id", "position")
        .drop("position")
    )
    _write_output(totals if args.report == "totals" else household.summary(), args)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a single collector, report, audit or model over the input tables."""
    job = JOBS[args.name]
    options = {"output_dir": args.keep_in} if args.keep_in else {}
    if options and "output_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.name} writes nothing but its result; use --output for that"
        )
    _write_output(job(spark, args.inputs, **options), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Give the current rows of any table, report or quarantine that this library wrote."""
    _write_output(Table.open(spark, args.table).read(), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the snapshot tables in order, without exact copies."""
    for category in CATEGORIES:
        table = _open_warehouse(spark, args).table(category)
        compact(
            table,
            [date for date in table.current().folders if date in _get_date_range(args)],
        )


def _list_obsolete_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer needs. Nothing is removed."""
    for folder in Table.open(spark, args.table).retired_folders(args.keep_versions):
        print(folder)


def _import_configs(spark: SparkSession, args: Namespace) -> int:
    """Load owners' YAML files into the configuration and account tables among the inputs."""
    invalid_files = import_configs(
        args.files, Inputs(spark, args.inputs), Scratch(spark, "configs")
    )
    if example := invalid_files.first():
        log.error(
            "Left out %d unusable files, such as %s",
            invalid_files.count(),
            example.file,
        )
    return daily.EXIT_INVALID_CONFIGURATION if example else daily.EXIT_OK


def _import_rates(spark: SparkSession, args: Namespace) -> None:
    """Load euro reference rates from CSV into the rate table among the inputs."""
    inputs = Inputs(spark, args.inputs)
    import_rates(
        read_rate_files(spark, args.files), inputs, inputs, Scratch(spark, "rates")
    )


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Add the rows of CSV files to a snapshot table."""
    warehouse = _open_warehouse(spark, args)
    warehouse.set_up(Inputs(spark, args.inputs))
    import_csv(
        args.files,
        warehouse.table(args.category),
        f"{warehouse.root}/quarantine/{args.category}_rows",
    )


def _ingest_json(spark: SparkSession, args: Namespace) -> None:
    """Load landed JSON lines into a feed's typed table among the inputs."""
    ingest_json(
        args.files, args.feed, *get_landing_tables(spark, args.inputs, args.feed)
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse or args.inputs, args.database, tracked=True)


def _get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.start, args.end)


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.owner is not None:
        df = df.filter(df["owner_id"] == args.owner)
    if args.output or args.option:
        df.write.format(args.format).options(**dict(args.option)).mode(args.mode).save(
            args.output
        )
    else:
        writer = csv.writer(sys.stdout)
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _build_parser() -> ArgumentParser:
    input_opts, warehouse_opts, date_opts, collect_opts, output_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    input_opts.add_argument(
        "--inputs", required=True, help="folder that holds the input tables"
    )
    warehouse_opts.add_argument(
        "--warehouse", help="folder for the written tables (default: the inputs folder)"
    )
    warehouse_opts.add_argument(
        "--database", help="also show the tables in the Spark catalog under this name"
    )
    date_opts.add_argument(
        "--from",
        dest="start",
        metavar="YYYY-MM-DD",
        help="first date (default: no limit)",
    )
    date_opts.add_argument(
        "--to", dest="end", metavar="YYYY-MM-DD", help="last date (default: no limit)"
    )
    collect_opts.add_argument(
        "--convert-positions",
        action="store_true",
        help="store portfolios not entirely in EUR in the owner's currency",
    )
    output_opts.add_argument(
        "--output", help="folder for the result (default: print all of it as CSV)"
    )
    output_opts.add_argument(
        "--owner", type=int, help="only the rows of the owner with this id"
    )
    output_opts.add_argument(
        "--format",
        default="parquet",
        help="any Spark data source, such as csv, json, orc or jdbc",
    )
    output_opts.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    output_opts.add_argument(
        "--mode",
        default="error",
        choices=["error", "append"],
        help="what to do if the target exists",
    )

    parser = ArgumentParser(
        prog="worthline", description="Collect and analyse net worth data on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command(
        "run", _run_pipeline, input_opts, warehouse_opts, date_opts, collect_opts
    )
    run_parser.add_argument(
        "--validate-only", action="store_true", help="only report configuration faults"
    )

    catch_up_parser = add_command(
        "catch-up", _catch_up, input_opts, warehouse_opts, date_opts, collect_opts
    )
    catch_up_parser.add_argument(
        "--max-steps",
        type=int,
        help="stop after this many merges of a date into a table",
    )

    add_command("setup", _setup, input_opts, warehouse_opts)

    stream_parser = add_command("stream", _run_stream, input_opts, warehouse_opts)
    stream_parser.add_argument("name", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up)",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--json",
        metavar="FOLDER",
        help="merge the answers that land there as JSON lines instead",
    )

    add_command(
        "totals", _export_totals, input_opts, warehouse_opts, date_opts, output_opts
    )

    household_parser = add_command("household", _household, date_opts, output_opts)
    household_parser.add_argument("report", choices=["totals", "summary"])
    household_parser.add_argument(
        "--datasets",
        required=True,
        help="folder in which the job household_datasets kept them",
    )
    household_parser.add_argument("--dataset", nargs=2, metavar=("PROJECT", "SCHEMA"))

    job_parser = add_command("job", _run_job, input_opts, output_opts)
    job_parser.add_argument(
        "name", choices=sorted(JOBS), metavar="NAME", help="one of: %(choices)s"
    )
    job_parser.add_argument(
        "--keep-in",
        help="folder for the tables, outbox or model that the job writes (default: discard)",
    )

    export_parser = add_command("export", _export, output_opts)
    export_parser.add_argument(
        "table", help="the table's folder, such as WAREHOUSE/reports/outbox/summaries"
    )

    add_command("compact", _compact, input_opts, warehouse_opts, date_opts)

    retired_parser = add_command("retired", _list_obsolete_folders)
    retired_parser.add_argument(
        "table", help="the table's folder, such as WAREHOUSE/bank"
    )
    retired_parser.add_argument(
        "--keep-versions",
        type=int,
        default=10,
        help="how many recent versions stay readable",
    )

    configs_parser = add_command("import-configs", _import_configs, input_opts)
    configs_parser.add_argument("files", help="folder of files named <owner id>.yml")

    rates_parser = add_command("import-rates", _import_rates, input_opts)
    rates_parser.add_argument(
        "files", help="CSV file or folder with a Date column and a column per currency"
    )

    import_csv_parser = add_command(
        "import-csv", _import_csv, input_opts, warehouse_opts
    )
    import_csv_parser.add_argument("category", choices=CATEGORIES)
    import_csv_parser.add_argument("files", help="folder of CSV files with a header")

    ingest_json_parser = add_command("ingest-json", _ingest_json, input_opts)
    ingest_json_parser.add_argument("feed", choices=FEEDS)
    ingest_json_parser.add_argument(
        "files", help="folder of files with one answer per line"
    )
    return parser
