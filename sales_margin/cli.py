"""Command-line interface with one subcommand per job. Paths are passed as options.

The exit code is 0 on success, 1 on failure, and 3 if the job completed but skipped some input,
such as a missing file or a malformed delivery.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.catalog import discover_queries
from sales_margin.jobs.cost_updates import CostLookup, reprice
from sales_margin.jobs.etl import EtlRun
from sales_margin.jobs.incremental import (
    merge_batches,
    received_sales_table,
    refresh_months,
)
from sales_margin.jobs.landing import land_files
from sales_margin.jobs.loading import load_csv
from sales_margin.jobs.mart import SalesMart
from sales_margin.jobs.restatement import restate
from sales_margin.jobs.salvage import quarantine
from sales_margin.jobs.transform import run_transform
from sales_margin.operators.costing import FALLBACK_RATIO, CostingRule
from sales_margin.schemas import SALE_SCHEMA, conform_to_schema
from sales_margin.session import build_session
from sales_margin.sources.csv_files import write_csv
from sales_margin.sources.inputs import (
    is_parquet,
    read_changes,
    read_cost_sheet,
    read_sales,
    read_vehicle_lines,
)
from sales_margin.sources.manifest import manifest_entries, read_manifest, with_sources
from sales_margin.sources.monthly_table import MonthlyTable
from sales_margin.sources.tables import read_table, write_table
from sales_margin.streaming.costs import LatestCostsJob
from sales_margin.streaming.ingest import LineIngestJob
from sales_margin.streaming.sales import (
    DailyMarginJob,
    EnrichedSalesJob,
    VehicleOrdersJob,
)

log = logging.getLogger(__name__)

DONE, FAILED, INCOMPLETE = 0, 1, 3

_SALES_HELP = "raw sales, as CSV or as a path ending in .parquet"
_COSTS_HELP = "the cost sheet, as CSV or as a path ending in .parquet"
_CHANGES_HELP = "cost revisions, as CSV or as a path ending in .parquet"
_MANIFEST_HELP = (
    "CSV with file_id, delivery_id, dataset, source_name and destination_name"
)
_DATA_HELP = "the folder that holds the input tables as <name>.parquet"
_MONTHLY_HELP = "the folder of the enriched sales, stored by month"
_MULTI_LINE_HELP = "read line breaks in quoted CSV values, which are otherwise refused"
_STRICT_HELP = "fail on short CSV records, which are otherwise padded with nulls"
_SALES_STREAMS = {
    "sales": EnrichedSalesJob,
    "daily-margin": DailyMarginJob,
    "vehicle-orders": VehicleOrdersJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:26}{_get_doc_summary(query)}")
        return DONE
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sales_margin").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"sales-margin {options.command}"
    )
    try:
        return options.run(spark, options)
    except (
        PySparkException,
        Py4JJavaError,
        OSError,
        RuntimeError,
        ValueError,
    ) as error:
        log.error("%s failed: %s", options.command, error)
        return FAILED


def _transform(spark: SparkSession, options: Namespace) -> int:
    """Clean, deduplicate and cost sales, and publish them as CSV."""
    rule = CostingRule(
        fallback_ratio=options.fallback_ratio,
        average_fallback=options.average_fallback,
        keep_nonpositive=options.keep_nonpositive,
        all_matches=options.all_matches,
    )
    input_paths = options.sales, options.costs
    result = run_transform(
        spark,
        *input_paths,
        options.output,
        rule,
        gzip=options.gzip,
        **_csv_options(options),
    )
    return DONE if result.written else INCOMPLETE


def _land(spark: SparkSession, options: Namespace) -> int:
    """Copy the files listed in a manifest to the landing zone."""
    entries = manifest_entries(read_manifest(spark, options.manifest))
    return _get_exit_code(
        land_files(spark, entries, options.landing, options.multi_line), "landed"
    )


def _load(spark: SparkSession, options: Namespace) -> int:
    """Load published CSV into a catalog table."""
    load_csv(
        spark, options.csv, options.table, options.location, replace=options.replace
    )
    return DONE


def _etl(spark: SparkSession, options: Namespace) -> int:
    """Run or resume the land, transform and load steps for the deliveries in a manifest."""
    etl = EtlRun(
        manifest=read_manifest(spark, options.manifest),
        lines=None,
        root=options.root,
        table=options.table,
        run_id=options.run_id,
        table_location=options.location,
        keep_extra_columns=options.keep_extra_columns,
        multi_line=options.multi_line,
    )
    etl.run()
    return _get_exit_code(etl.report("transform"), "written")


def _salvage(spark: SparkSession, options: Namespace) -> int:
    """Parse valid records from malformed deliveries and quarantine the rest."""
    entries = manifest_entries(read_manifest(spark, options.manifest))
    quarantine_fn = partial(quarantine, output=options.output)
    result = with_sources(spark, entries, quarantine_fn, options.multi_line)
    log.info(
        "Accepted %d lines and rejected %d",
        result.accepted_count,
        result.rejected_count,
    )
    return INCOMPLETE if result.rejected_count else DONE


def _merge_sales(spark: SparkSession, options: Namespace) -> int:
    """Merge a batch of incoming sales into the enriched table, skipping existing records."""
    table = received_sales_table(spark, options.table)
    batch_df = _read_sales_input(spark, options)
    cost_sheet_df = _read_cost_sheet_input(spark, options)
    merge_batches(table, [batch_df], cost_sheet_df, first_id=options.batch_id)
    return DONE


def _refresh_months(spark: SparkSession, options: Namespace) -> int:
    """Add new sales to the month-partitioned table, rewriting only the affected partitions."""
    incoming_df = _read_sales_input(spark, options)
    cost_sheet_df = _read_cost_sheet_input(spark, options)
    refresh_months(MonthlyTable(spark, options.table), incoming_df, cost_sheet_df)
    return DONE


def _merge_costs(spark: SparkSession, options: Namespace) -> int:
    """Merge a batch of revisions into the cost lookup, seeding it from the cost sheet if needed."""
    lookup = CostLookup(spark, options.table)
    lookup.start_from(_read_cost_sheet_input(spark, options))
    lookup.merge(options.batch_id, _read_changes_input(spark, options))
    return DONE


def _reprice(spark: SparkSession, options: Namespace) -> int:
    """Apply the latest cost revisions to the month-partitioned table and report changed rows."""
    table = MonthlyTable(spark, options.table)
    _show_or_write(reprice(table, _read_changes_input(spark, options)), options.output)
    return DONE


def _restate(spark: SparkSession, options: Namespace) -> int:
    """Restate sales with corrected costs, writing refunded and suspect sales separately."""
    sales_df = conform_to_schema(_read_sales_input(spark, options), SALE_SCHEMA)
    restate(sales_df, _read_cost_sheet_input(spark, options), options.output)
    return DONE


def _load_mart(spark: SparkSession, options: Namespace) -> int:
    """Load a batch of incoming sales into the fact and dimension tables."""
    vehicle_lines_df = read_vehicle_lines(spark, options.lines, **_csv_options(options))
    mart = SalesMart(spark, options.root)
    inserted_count = mart.load(
        options.batch_id,
        _read_sales_input(spark, options),
        _read_cost_sheet_input(spark, options),
        vehicle_lines_df,
    )
    log.info("Added %d facts to %s", inserted_count, options.root)
    return DONE


def _stream(spark: SparkSession, options: Namespace) -> int:
    """Start or resume a streaming job on a directory of incoming Parquet files."""
    paths = options.inbox, options.root
    if options.job == "costs":
        job = LatestCostsJob(spark, *paths)
    elif options.data is None:
        raise ValueError(f"the {options.job} stream needs --data for its static table")
    elif options.job == "lines":
        job = LineIngestJob(read_table(spark, options.data, "source_files"), *paths)
    else:
        job = _SALES_STREAMS[options.job](
            read_table(spark, options.data, "option_costs"), *paths
        )
    job.start(options.every).awaitTermination()
    _show_or_write(job.result(), options.output)
    return DONE


def _query(spark: SparkSession, options: Namespace) -> int:
    """Run a named query on a data directory."""
    _show_or_write(
        discover_queries()[options.name](spark, options.data), options.output
    )
    return DONE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sales-margin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        if required.keys() & {"sales", "changes", "manifest"}:
            subparser.add_argument(
                "--multi-line", action="store_true", help=_MULTI_LINE_HELP
            )
        if required.keys() & {"sales", "changes"}:
            subparser.add_argument("--strict", action="store_true", help=_STRICT_HELP)
        return subparser

    transform_parser = add_command(
        "transform", _transform, sales=_SALES_HELP, costs=_COSTS_HELP
    )
    transform_parser.add_argument(
        "--output", required=True, nargs="+", help="one or more folders"
    )
    transform_parser.add_argument(
        "--fallback-ratio",
        type=float,
        default=FALLBACK_RATIO,
        help="the share of the price that stands in for an unknown cost",
    )
    for flag, help_text in {
        "--average-fallback": "try the option's mean cost before that share",
        "--keep-nonpositive": "keep free options and refunds, at a cost of 0",
        "--all-matches": "one row per matching line of the sheet, not only for the first",
        "--gzip": "publish the CSV files compressed",
    }.items():
        transform_parser.add_argument(flag, action="store_true", help=help_text)

    add_command(
        "land", _land, manifest=_MANIFEST_HELP, landing="the folder for the copies"
    )
    load_parser = add_command(
        "load", _load, csv="published CSV", table="the table's name"
    )
    load_parser.add_argument(
        "--replace", action="store_true", help="replace the rows, do not append"
    )
    etl_parser = add_command(
        "etl",
        _etl,
        manifest=_MANIFEST_HELP,
        root="the folder for landed copies, published CSV and the records of runs",
        table="the table's name",
        run_id="a name for the run; give the same again to resume it",
    )
    etl_parser.add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="load undeclared sales columns as text",
    )
    for subparser in (load_parser, etl_parser):
        subparser.add_argument("--location", help="where a new table keeps its files")
    add_command(
        "salvage",
        _salvage,
        manifest=_MANIFEST_HELP,
        output="the folder for the three tables",
    )

    table_help = "the folder of the stored table"
    merge_sales_parser = add_command(
        "merge-sales",
        _merge_sales,
        sales=_SALES_HELP,
        costs=_COSTS_HELP,
        table=table_help,
    )
    merge_costs_parser = add_command(
        "merge-costs",
        _merge_costs,
        changes=_CHANGES_HELP,
        costs=_COSTS_HELP,
        table=table_help,
    )
    load_mart_parser = add_command(
        "load-mart",
        _load_mart,
        sales=_SALES_HELP,
        costs=_COSTS_HELP,
        lines="the list of vehicle lines, as CSV or as a path ending in .parquet",
        root="the folder of the fact and dimension tables",
    )
    for subparser in (merge_sales_parser, merge_costs_parser, load_mart_parser):
        subparser.add_argument(
            "--batch-id",
            type=int,
            required=True,
            help="from 1 up; a finished one is passed over",
        )
    add_command(
        "refresh-months",
        _refresh_months,
        sales=_SALES_HELP,
        costs=_COSTS_HELP,
        table=_MONTHLY_HELP,
    )
    add_command(
        "restate",
        _restate,
        sales=_SALES_HELP,
        costs=_COSTS_HELP,
        output="the folder for the two tables",
    )
    reprice_parser = add_command(
        "reprice", _reprice, changes=_CHANGES_HELP, table=_MONTHLY_HELP
    )

    stream_parser = add_command(
        "stream", _stream, inbox="where files arrive", root="for progress and tables"
    )
    stream_parser.add_argument("job", choices=[*_SALES_STREAMS, "costs", "lines"])
    stream_parser.add_argument("--data", help=_DATA_HELP)
    stream_parser.add_argument(
        "--every", help="keep running, at an interval like '5 minutes'"
    )

    query_parser = add_command("query", _query, data=_DATA_HELP)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="see 'list'"
    )
    for subparser in (reprice_parser, stream_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="write the result here, as Parquet if it ends in .parquet, else CSV",
        )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _csv_options(options: Namespace) -> dict[str, bool]:
    return {"multi_line": options.multi_line, "strict": options.strict}


def _read_sales_input(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_sales(spark, options.sales, **_csv_options(options))


def _read_cost_sheet_input(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_cost_sheet(spark, options.costs, **_csv_options(options))


def _read_changes_input(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_changes(spark, options.changes, **_csv_options(options))


def _get_exit_code(report_df: DataFrame, success_status: str) -> int:
    unsuccessful_df = report_df.filter(F.col("status") != success_status)
    if unsuccessful_df.isEmpty():
        return DONE
    unsuccessful_df.show(truncate=False)
    return INCOMPLETE


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show()
    elif is_parquet(output):
        write_table(df, output)
    else:
        write_csv(df, output)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
