"""Run the monthly close, a report or a streaming job.

A close that had to hold back snapshots exits with status 3, which calls for an alert, not a retry.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellarbook import plans
from cellarbook.plans.close.from_files import close_deliveries
from cellarbook.plans.close.monthly import get_pending_months, run_close
from cellarbook.plans.close.outputs import Outputs
from cellarbook.plans.close.publishing import publish
from cellarbook.plans.close.staged import run_close_in_stages
from cellarbook.plans.close.verdicts import CloseFailed
from cellarbook.schemas import EXPECTED_VALUES_SCHEMA, EXPORT_KINDS, INPUT_SCHEMAS
from cellarbook.sources.database import URL_VARIABLE, configured_database
from cellarbook.sources.deliveries import read_landing_folder
from cellarbook.sources.exports import Exports, read_expected_values, read_exports
from cellarbook.sources.tables import in_months, collect_months, read_csv, write_table
from cellarbook.streaming import monitoring, snapshots, web_products, workbook_intake
from cellarbook.streaming.feeds import AVAILABLE_NOW_TRIGGER, read_feed

log = logging.getLogger(__name__)

EXIT_SNAPSHOTS_FAILED = 3

# Streaming job name -> (entry point, source landing folder). None means all three exports.
STREAMS = {
    "web-products": (web_products.maintain_web_products, "web_export"),
    "revenue": (snapshots.REVENUE_VIEW.maintain, None),
    "premium": (snapshots.PREMIUM_VIEW.maintain, None),
    "readiness": (monitoring.maintain_readiness, None),
    "landing-quality": (monitoring.maintain_landing_quality, "web_export"),
    "workbooks": (workbook_intake.maintain_raw_layer, "workbook_files"),
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Find the functions in ``cellarbook.plans`` that take (spark, data_dir), excluding loaders."""
    reports = {}
    for info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_data_dir = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                takes_data_dir
                and function.__module__ == info.name
                and not name.startswith("load_")
            ):
                reports[name] = function
    return reports


def _publish_if_configured(outputs: Outputs, expected_df: DataFrame | None) -> None:
    if database := configured_database():
        publish(outputs, database, expected_df)


def _select_months(
    options: argparse.Namespace, df: DataFrame, outputs: Outputs
) -> list[date] | None:
    """Return the months in ``df`` selected by the CLI options, or None for all months."""
    if options.newest:
        return get_pending_months(collect_months(df), outputs)
    if options.month and df.where(in_months([options.month])).isEmpty():
        raise SystemExit(
            f"There is no input for {options.month:%Y-%m} in {options.input}."
        )
    return [options.month] if options.month else None


def _close(spark: SparkSession, options: argparse.Namespace) -> int:
    exports = read_exports(spark, options.input)
    expected_df = read_expected_values(spark, options.input)
    outputs = Outputs(spark, options.output, options.workbooks)
    months = _select_months(options, exports.stacked(), outputs)
    if options.run_id:
        result = run_close_in_stages(
            exports, expected_df, outputs, months, options.run_id
        )
    else:
        result = run_close(exports, expected_df, outputs, months)
    _publish_if_configured(outputs, expected_df)
    try:
        result.raise_on_failure()
    except CloseFailed as exc:
        log.error("%s The failed checks are in %s.", exc, options.output)
        return EXIT_SNAPSHOTS_FAILED
    return 0


def _close_files(spark: SparkSession, options: argparse.Namespace) -> int:
    files_df = read_landing_folder(spark, options.input, options.format)
    expected_df = (
        options.expected
        and read_csv(spark, options.expected, EXPECTED_VALUES_SCHEMA).distinct()
    )
    outputs = Outputs(spark, options.output, workbooks=True)
    status_df = close_deliveries(
        files_df, expected_df, outputs, _select_months(options, files_df, outputs)
    )
    _publish_if_configured(outputs, expected_df)
    status_counts = dict(status_df.groupBy("status").count().collect())
    log.info("Snapshots by status: %s", status_counts)
    return EXIT_SNAPSHOTS_FAILED if set(status_counts) - {"ok"} else 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    report = discover_reports()[options.name]
    takes_output_dir = "output_dir" in inspect.signature(report).parameters
    result_df = report(
        spark,
        options.input,
        **({"output_dir": options.output} if takes_output_dir else {}),
    )
    write_table(result_df, f"{options.output}/results/{options.name}")
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    def read_stream(name: str) -> DataFrame:
        return read_feed(spark, f"{options.input}/{name}", INPUT_SCHEMAS[name])

    start_query, source = STREAMS[options.name]
    inputs = (
        read_stream(source)
        if source
        else Exports(*(read_stream(f"{kind}_export") for kind in EXPORT_KINDS))
    )
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    start_query(inputs, options.output, trigger).awaitTermination()
    return 0


def year_and_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cellarbook",
        description=__doc__,
        epilog=f"If {URL_VARIABLE} is set, a close also loads and checks that database.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help=f"folder with {input_help}"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(run=handler)
        return subparser

    close_parser = add_command(
        "close", _close, "close months from the export tables", "the input tables"
    )
    close_parser.add_argument(
        "--workbooks", action="store_true", help="also write the report as XLSX"
    )
    close_parser.add_argument(
        "--run-id", help="store every stage; give the same id again to resume"
    )

    files_parser = add_command(
        "close-files", _close_files, "close months from dropped files", "the files"
    )
    files_parser.add_argument("--format", choices=["xlsx", "csv"], default="xlsx")
    files_parser.add_argument(
        "--expected", help=f"CSV file with {', '.join(EXPECTED_VALUES_SCHEMA.names)}"
    )

    for command_parser in (close_parser, files_parser):
        month_group = command_parser.add_mutually_exclusive_group()
        month_group.add_argument(
            "--month", type=year_and_month, help="close only this month, as YYYY-MM"
        )
        month_group.add_argument(
            "--newest",
            action="store_true",
            help="close the newest month and any undelivered one",
        )

    report_parser = add_command(
        "report", _report, "run one report or job by name", "the input tables"
    )
    report_parser.add_argument(
        "name", choices=sorted(discover_reports()), metavar="name", help="%(choices)s"
    )

    stream_parser = add_command(
        "stream", _stream, "keep a result current", "one landing folder per table"
    )
    stream_parser.add_argument("name", choices=list(STREAMS))
    stream_parser.add_argument(
        "--every", help="interval such as '10 minutes'; by default, catch up once"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.run(
        SparkSession.builder.appName("cellarbook").getOrCreate(), options
    )
