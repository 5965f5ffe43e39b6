"""Command-line interface. ``python -m failsift`` and ``spark-submit`` take the same arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from failsift.jobs.exports import publish_file_reports, publish_folder_report
from failsift.jobs.reports import run_report
from failsift.operators.counts import DEFAULT_TOP_N
from failsift.operators.layout import InputError, Layout
from failsift.plans.catalog import all_queries
from failsift.session import get_session
from failsift.sources.csv_files import read_csv_exports
from failsift.sources.workspace import save_run


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("failsift").setLevel(logging.INFO)
    try:
        options.command(options)
    except InputError as error:
        print(f"failsift: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    defaults = Layout()
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("input", help="a CSV file, folder or glob")
    common_parser.add_argument(
        "output", help="the folder to write to; it is created if need be"
    )
    common_parser.add_argument(
        "--suite", default=defaults.suite, help="suite column (%(default)s)"
    )
    common_parser.add_argument(
        "--status", default=defaults.status, help="status column (%(default)s)"
    )
    common_parser.add_argument(
        "--messages", default=defaults.messages, help="in order (%(default)s)"
    )
    common_parser.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="ranks (%(default)s)"
    )

    parser = argparse.ArgumentParser(
        prog="failsift", description="Analyse test failures."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    report_parser = subparsers.add_parser(
        "report", parents=[common_parser], help="report on CSV or .parquet input"
    )
    report_parser.add_argument(
        "--order", help="the column that orders the rows of Parquet input"
    )
    report_parser.add_argument(
        "--parts", action="store_true", help="write ordered parts, not one file"
    )
    report_parser.set_defaults(command=_handle_report)

    exports_parser = subparsers.add_parser(
        "exports", parents=[common_parser], help="the same, skipping bad files"
    )
    exports_parser.add_argument(
        "--each", action="store_true", help="write one report per file"
    )
    exports_parser.set_defaults(command=_handle_exports)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output", help="the folder for the result; else some rows are shown"
    )
    query_parser.set_defaults(command=_handle_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_handle_list
    )
    return parser


def _handle_report(options: argparse.Namespace) -> None:
    layout = Layout(options.suite, options.status, options.messages, options.order)
    source, output = options.input, options.output
    run_report(
        get_session(),
        source,
        output,
        layout,
        options.top,
        single_file=not options.parts,
    )


def _handle_exports(options: argparse.Namespace) -> None:
    layout = Layout(options.suite, options.status, options.messages)
    publish = publish_file_reports if options.each else publish_folder_report
    publish(
        read_csv_exports(get_session(), options.input, layout),
        options.output,
        options.top,
    )


def _handle_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = query(
        get_session(),
        options.data,
        **({"output": options.output} if accepts_output else {}),
    )
    if options.output:
        save_run(result, options.output, f"results/{options.name}")
    else:
        result.show(truncate=60)


def _handle_list(options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")
