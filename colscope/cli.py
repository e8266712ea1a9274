"""Command-line interface to profile a table or a directory of tables, load exports, or run a predefined query."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colscope.jobs.ingest import gate_exports, load_exports
from colscope.jobs.report import profile_catalog, write_report
from colscope.operators.profile import DEFAULT_MAX_COLUMNS
from colscope.queries import get_queries
from colscope.session import build_session
from colscope.sources.exports import ExportLayout
from colscope.sources.store import publish
from colscope.sources.tables import FORMATS


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return write_report(
        spark,
        args.input_path,
        args.table_name,
        args.output_dir,
        expected=StructType.fromDDL(args.expect) if args.expect else None,
        order_by=args.order_by,
        file_format=args.format,
        max_columns=args.max_columns,
        allow_wide=args.allow_wide,
    )


def _run_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    profiles_df = profile_catalog(
        spark, args.data_dir, args.output_dir, args.tables, args.refresh
    )
    return profiles_df.orderBy("table_name", "position")


def _run_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = ExportLayout(StructType.fromDDL(args.schema), args.delimiter)
    return (gate_exports if args.gate else load_exports)(
        spark, args.input_dir, layout, args.output_dir, args.load
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_queries()[args.name]
    writes_output = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data_dir, args.output_dir)
        if writes_output
        else query(spark, args.data_dir)
    )
    return (
        publish(result_df, args.output_dir, "result") if args.output_dir else result_df
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="colscope", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    report = subparsers.add_parser(
        "report", help="write a table's profile, overview and diagnosis"
    )
    report.set_defaults(run=_run_report)
    report.add_argument("input_path")
    report.add_argument("table_name")
    report.add_argument("output_dir")
    report.add_argument("--format", choices=FORMATS, default="parquet")
    report.add_argument(
        "--expect",
        metavar="DDL",
        help="the columns to check and report on, like 'price double'",
    )
    report.add_argument(
        "--order-by",
        metavar="COLUMN",
        help="break ties between modes by what this sees first",
    )
    report.add_argument("--max-columns", type=int, default=DEFAULT_MAX_COLUMNS)
    report.add_argument(
        "--allow-wide",
        action="store_true",
        help="profile more than --max-columns columns",
    )

    catalog = subparsers.add_parser(
        "catalog", help="profile a folder of tables, skipping those that are done"
    )
    catalog.set_defaults(run=_run_catalog)
    catalog.add_argument("data_dir")
    catalog.add_argument("output_dir")
    catalog.add_argument("--tables", nargs="+", metavar="NAME")
    catalog.add_argument(
        "--refresh", action="store_true", help="profile finished tables again"
    )

    exports = subparsers.add_parser(
        "exports", help="load delimited files and quarantine their bad lines"
    )
    exports.set_defaults(run=_run_exports)
    exports.add_argument("input_dir")
    exports.add_argument("output_dir")
    exports.add_argument(
        "--schema",
        required=True,
        metavar="DDL",
        help="like 'price double, sold_at timestamp_ntz'",
    )
    exports.add_argument("--delimiter", default=";")
    exports.add_argument(
        "--load", metavar="NAME", help="add to the earlier loads under this name"
    )
    exports.add_argument(
        "--gate",
        action="store_true",
        help="hold back files that have lost too many cells",
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on the shop chain's tables"
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=get_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output-dir", help="where to write the result and the query's other tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args).show(args.show, truncate=40)
