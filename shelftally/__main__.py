"""Run the nightly job: ``python -m shelftally --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shelftally.plans.export import ROWS_PER_FILE
from shelftally.plans.nightly import Sources, Stage, run_nightly
from shelftally.plans.reconcile import format_report_for_display
from shelftally.session import build_session
from shelftally.sources.remote import JdbcConfig, RemoteTables
from shelftally.sources.workbooks import list_folder
from shelftally.storage.store import Store


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="shelftally",
        description="Load what is new into the store and report discrepancies.",
    )
    add = parser.add_argument
    add("store", help="root folder of the store, created on the first run")
    add("--stock-folder", help="folder of dated book-stock workbooks")
    add("--review-folder", help="folder of review workbooks that staff sent back")
    remote_group = parser.add_mutually_exclusive_group()
    remote_group.add_argument(
        "--database", type=Path, help="JSON file: the url and options for JDBC"
    )
    remote_group.add_argument(
        "--mirror", help="folder with a Parquet mirror of the counting database"
    )
    stages = [stage.value for stage in Stage]
    add(
        "--skip",
        nargs="+",
        action="extend",
        default=[],
        choices=stages,
        help="loads to leave out",
    )
    add("--reset", action="store_true", help="empty the store and load everything anew")
    add(
        "--decimals",
        action="store_true",
        help="accept quantities with up to six decimal places",
    )
    add("--export", metavar="FOLDER", help="write the report there as review workbooks")
    add(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="size of exported workbooks",
    )
    add(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print that many report rows",
    )
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="time to stamp on loads; default: now",
    )
    add(
        "--verbose",
        action="store_true",
        help="log each write to the store and each export",
    )
    return parser.parse_args(argv)


def open_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    """Open the sources given on the command line, except those used only by skipped stages."""
    enabled_stages = set(Stage) - set(map(Stage, args.skip))
    stock_files = review_files = remote = None
    if args.stock_folder and Stage.SNAPSHOTS in enabled_stages:
        stock_files = list_folder(spark, args.stock_folder)
    if args.review_folder and Stage.CORRECTIONS in enabled_stages:
        review_files = list_folder(spark, args.review_folder)
    if enabled_stages & {Stage.COUNTS, Stage.PRODUCTS}:
        if args.database:
            remote = JdbcConfig(**json.loads(args.database.read_text()))
        elif args.mirror:
            remote = RemoteTables.from_folder(spark, args.mirror, args.decimals)
    return Sources(stock_files, review_files, remote)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("shelftally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    report = run_nightly(
        Store(spark, args.store),
        open_sources(spark, args),
        args.run_time or datetime.now(),
        reset=args.reset,
        fractions=args.decimals,
        skip=args.skip,
        export_folder=args.export,
        rows_per_file=args.rows_per_file,
    )
    if args.show:
        format_report_for_display(report).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
