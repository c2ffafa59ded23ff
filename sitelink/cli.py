"""Command-line interface for linking crawled company websites to a business register."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from sitelink.operators.scratch import scratch_scope
from sitelink.plans.extraction import CrawlInputs, extract_resumably
from sitelink.plans.refresh import refresh
from sitelink.plans.register_loads import build_register
from sitelink.plans.serving import load_database
from sitelink.queries import all_queries
from sitelink.queries.dataset import table_path
from sitelink.schemas import TABLES
from sitelink.session import build_session
from sitelink.sources.archive_stores import RemoteArchives
from sitelink.sources.crawl_index import DOMAIN, read_index_lines
from sitelink.sources.database import Database
from sitelink.sources.folders import list_files, require_no_overlap, overwrite_parquet
from sitelink.sources.warehouse import Warehouse
from sitelink.streaming.crawl import maintain_websites
from sitelink.streaming.inbox import read_file_listing_stream
from sitelink.streaming.runner import StreamTarget


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sitelink").setLevel(logging.INFO)
    with scratch_scope():
        return options.run(build_session(options.master), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitelink", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")
    run_time_kwargs = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "UTC; by default, now",
    }
    skip_blank_names_kwargs = {
        "action": "store_true",
        "help": "don't match blank titles to blank names",
    }

    def add_command(
        name: str, handler: Callable[..., int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--index", required=True, help="JSON-lines files of the crawl index"
    )
    refresh_parser.add_argument(
        "--store",
        required=True,
        help="address or folder that the index's file names lie under",
    )
    refresh_parser.add_argument(
        "--local", help="folder of archives that are already at hand"
    )
    refresh_parser.add_argument(
        "--register", required=True, help="folder of tab-separated company files"
    )
    refresh_parser.add_argument("--output", required=True, help="warehouse folder")
    refresh_parser.add_argument(
        "--database", help="catalog database in which to name the published tables"
    )
    refresh_parser.add_argument(
        "--domain",
        default=DOMAIN,
        help="domain whose pages are wanted (default: %(default)s)",
    )
    refresh_parser.add_argument(
        "--max-entries",
        type=int,
        help="for a trial run, use only so many index entries",
    )
    refresh_parser.add_argument("--skip-blank-names", **skip_blank_names_kwargs)
    refresh_parser.add_argument("--run-time", **run_time_kwargs)

    register_parser = add_command("register", _run_register)
    register_parser.add_argument(
        "--register", required=True, help="folder of tab-separated company files"
    )
    register_parser.add_argument(
        "--output", required=True, help="Parquet folder to replace"
    )
    register_parser.add_argument("--run-time", **run_time_kwargs)

    for name, handler in (("extract", _run_extract), ("watch", _run_watch)):
        archive_parser = add_command(name, handler)
        archive_parser.add_argument(
            "--archives", required=True, help="folder of gzipped WARC files"
        )
        archive_parser.add_argument("--output", required=True, help="warehouse folder")
    archive_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop once caught up"
    )

    load_parser = add_command("load", _run_load)
    load_parser.add_argument(
        "--warehouse", required=True, help="output folder of a refresh"
    )
    load_parser.add_argument(
        "--jdbc-url", required=True, help="PostgreSQL or Derby database"
    )
    load_parser.add_argument(
        "--jdbc-properties",
        help="file of name=value lines, such as user, password and driver",
    )
    load_parser.add_argument(
        "--schema",
        help="database schema for the tables; by default, the connection's own",
    )
    load_parser.add_argument("--skip-blank-names", **skip_blank_names_kwargs)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help="dataset folder")
    query_parser.add_argument(
        "--output", help="Parquet folder to replace; without it, show the first rows"
    )
    return parser


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild, validate and publish all tables from raw files. Fails if a quality check blocks a table."""
    crawl_inputs = CrawlInputs(
        index=read_index_lines(spark, options.index, crawl=options.index),
        store=RemoteArchives(options.store),
        local=list_files(spark, options.local) if options.local else None,
        domain=options.domain,
        url_marker="." + options.domain.removeprefix("*."),
        max_entries=options.max_entries,
    )
    result = refresh(
        spark,
        crawl_inputs,
        options.register,
        options.output,
        options.run_time,
        options.database,
        not options.skip_blank_names,
    )
    result.verdicts.show(truncate=False)
    return 0 if result.verdicts.filter("not published").isEmpty() else 1


def _run_register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a register release and write it as abr_data."""
    build_register(spark, options.register, options.output, options.run_time)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract pages from archives, skipping archives completed by an earlier run."""
    extract_resumably(
        list_files(spark, options.archives), Warehouse(spark, options.output)
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the websites table as archives arrive in a folder."""
    target = StreamTarget(Warehouse(spark, options.output), options.interval)
    maintain_websites(
        read_file_listing_stream(spark, options.archives), target
    ).awaitTermination()


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load published pages and companies into a database, and rebuild the mapping there."""
    lines = (
        Path(options.jdbc_properties).read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    database = Database(spark, options.jdbc_url, properties, options.schema)
    load_database(
        Warehouse(spark, options.warehouse), database, not options.skip_blank_names
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a dataset."""
    query = all_queries()[options.name]
    if options.output:
        require_no_overlap(
            spark, options.output, [table_path(options.data, name) for name in TABLES]
        )
        overwrite_parquet(query(spark, options.data), options.output)
    else:
        query(spark, options.data).show(truncate=False)
