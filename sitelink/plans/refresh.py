"""Full refresh pipeline, from the crawl index, archives and register files to validated, published tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitelink import storage
from sitelink.crawl.pages import build_websites_table
from sitelink.linking.exact import build_scored_mapping
from sitelink.operators.rows import ascending, union_all
from sitelink.operators.scratch import scratch_scope
from sitelink.plans.extraction import CrawlInputs, scan_crawl
from sitelink.plans.publish import unstage_failed_tables
from sitelink.quality.admission import admit_pages
from sitelink.quality.constraints import find_duplicate_keys, summarize_violations
from sitelink.register.cleaning import clean_release
from sitelink.session import run_concurrently
from sitelink.sources.catalog import create_database
from sitelink.sources.folders import input_paths, require_no_overlap
from sitelink.sources.register_files import read_raw_register
from sitelink.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The published tables, this run's check results, and the number of rows it wrote to each table."""

    tables: Snapshot
    verdicts: DataFrame
    row_counts: Mapping[str, int]


@scratch_scope()
def refresh(
    spark: SparkSession,
    crawl: CrawlInputs,
    register_folder: str,
    output: str,
    run_time: datetime,
    database: str | None = None,
    match_blank: bool = True,
) -> RefreshResult:
    """Rebuild all tables in the warehouse at `output`, and register them in the catalog `database` if given.

    The tables are websites, abr_data, their staging copies, website_abr_mapping and the quarantine of unusable
    pages and files. They are published in one atomic commit after the checks. A run that fails before the commit
    has no effect on readers and is safe to retry.
    """
    input_dfs = [crawl.index] if crawl.local is None else [crawl.index, crawl.local]
    require_no_overlap(
        spark,
        output,
        [register_folder, *crawl.store.input_paths(), *input_paths(*input_dfs)],
    )
    warehouse = Warehouse(spark, output)
    row_counts = {}

    with warehouse.transaction() as txn:

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            write_result = txn.replace(name, df)
            row_counts[name] = write_result.n_rows
            log.info("%s: %d rows", name, write_result.n_rows)
            return write_result.rows

        def stage_crawl() -> DataFrame:
            extracted = scan_crawl(crawl, output)
            record_key = ["file_name", "record_no"]
            valid_pages, rejected_pages = admit_pages(
                extracted.accepted, record_key, ascending("company_name", "industry")
            )
            stg_websites, _ = run_concurrently(
                lambda: stage_table(
                    "stg_websites",
                    stage_table(
                        "websites", build_websites_table(valid_pages, run_time)
                    ),
                ),
                lambda: stage_table(
                    "quarantine",
                    union_all(
                        [extracted.quarantine, rejected_pages.drop("captured_at")]
                    ),
                ),
            )
            return stg_websites

        def stage_register() -> DataFrame:
            release = read_raw_register(spark, register_folder)
            return stage_table(
                "stg_abr", stage_table("abr_data", clean_release(release, run_time))
            )

        stg_websites, stg_abr = run_concurrently(stage_crawl, stage_register)
        stage_table(
            "website_abr_mapping",
            build_scored_mapping(stg_websites, stg_abr, match_blank),
        )
        unique_abn_result = summarize_violations(
            find_duplicate_keys(stg_abr, ["abn"]),
            table_name="stg_abr",
            check_name="unique_abn",
            severity="warn",
        )
        check_results = unstage_failed_tables(
            txn, storage.join(output, "verdicts"), unique_abn_result
        )

    snapshot = warehouse.snapshot()
    if database:
        create_database(spark, database, output)
        for name in filter(snapshot.__contains__, row_counts):
            snapshot.declare(name, database)
    return RefreshResult(snapshot, check_results, row_counts)
