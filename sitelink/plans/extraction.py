"""Jobs that extract pages from a crawl's index and archives."""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from sitelink import storage
from sitelink.crawl import manifest, pages
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize, scratch_scope
from sitelink.session import run_concurrently
from sitelink.sources.archive_stores import ArchiveStore
from sitelink.sources.crawl_index import DOMAIN, domain_entries, parse_index
from sitelink.sources.folders import WriteResult, overwrite_parquet
from sitelink.sources.warc import read_ranges, scan_archives
from sitelink.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVES_PER_COMMIT = 10_000
LEDGER_SCHEMA = "file_name string, n_records bigint, n_pages bigint, n_rejected bigint, damaged boolean"


@dataclass(frozen=True)
class CrawlInputs:
    """The index lines, the store holding the archives they reference, and any locally available archives.

    For a trial run, `max_entries` limits fetching to the archives referenced by each crawl's first N entries.
    """

    index: DataFrame
    store: ArchiveStore
    local: DataFrame | None = None
    domain: str = DOMAIN
    url_marker: str = pages.URL_MARKER
    max_entries: int | None = None


def load_index(index_lines: DataFrame, output: str, domain: str = DOMAIN) -> DataFrame:
    """Write every parsed index line to `entries`, and the raw text of malformed lines to `quarantine`."""
    parsed = parse_index(index_lines, domain).withColumn(
        "json_line", when(~col("is_valid"), col("json_line"))
    )
    entries = overwrite_parquet(parsed, storage.join(output, "entries")).rows
    overwrite_parquet(
        entries.filter("not is_valid").select(*index_lines.columns),
        storage.join(output, "quarantine"),
    )
    return entries.drop("json_line")


@scratch_scope()
def fetch_crawl(
    inputs: CrawlInputs, output: str, layout: manifest.Layout = manifest.short_paths
) -> DataFrame:
    """Copy the domain's archives to `archives`, then write and return the `manifest` of all fetch results."""
    entries = manifest.filter_archived_entries(inputs.index, inputs.domain)
    if inputs.max_entries is not None:
        entries = manifest.limit_entries_per_crawl(entries, inputs.max_entries)
    fetch_manifest = manifest.fetch_archives_with_manifest(
        entries, inputs.store, output, inputs.local, layout
    )
    return overwrite_parquet(fetch_manifest, storage.join(output, "manifest")).rows


@scratch_scope()
def unpack_archives(archives: DataFrame, output: str) -> DataFrame:
    """Write every record with its headers and decoded body. A corrupt file ends with a row describing the error."""
    records = scan_archives(archives).filter("not is_end or damage is not null")
    return overwrite_parquet(records, output).rows


def scan_crawl(inputs: CrawlInputs, output: str) -> pages.ArchivePages:
    """Fetch the crawl's archives into `output` and extract their pages, processing each archive once."""
    fetch_manifest = fetch_crawl(inputs, output, manifest.lasting_paths)
    return pages.extract_archive_pages(
        manifest.get_readable_archives(fetch_manifest), inputs.url_marker
    )


@scratch_scope()
def build_websites(inputs: CrawlInputs, output: str, run_time: datetime) -> WriteResult:
    """Overwrite `websites` with the crawl's accepted pages, and `quarantine` with its unusable pages and files."""
    extracted = scan_crawl(inputs, output)
    websites, quarantine = run_concurrently(
        lambda: overwrite_parquet(
            pages.build_websites_table(extracted.accepted, run_time),
            storage.join(output, "websites"),
        ),
        lambda: overwrite_parquet(
            extracted.quarantine, storage.join(output, "quarantine")
        ),
    )
    log.info("websites: %d rows, %d quarantined", websites.n_rows, quarantine.n_rows)
    return websites


def extract_delivered(records: DataFrame, output: str) -> DataFrame:
    """Extract and return all pages of unpacked records, writing accepted ones to `pages` and others to `quarantine`."""
    extracted = materialize(pages.extract_pages(records))
    run_concurrently(
        lambda: overwrite_parquet(
            pages.build_page_table(pages.accepted(extracted)),
            storage.join(output, "pages"),
        ),
        lambda: overwrite_parquet(
            pages.rejected(extracted, "record_id"), storage.join(output, "quarantine")
        ),
    )
    return extracted


def extract_strictly(records: DataFrame, output: str) -> DataFrame:
    """Return the pages before each archive's first rejected record, and write that record to `stopped_files`."""
    extracted = materialize(
        pages.extract_pages(records, "file_name", "record_no").drop("captured_at")
    )
    first_errors = overwrite_parquet(
        pages.get_first_errors(extracted), storage.join(output, "stopped_files")
    )
    log.info("%d archives stopped at a rejected page", first_errors.n_rows)
    return pages.filter_before_first_error(extracted, first_errors.rows)


def extract_resumably(
    archives: DataFrame,
    warehouse: Warehouse,
    archives_per_commit: int = ARCHIVES_PER_COMMIT,
    max_commits: int | None = None,
) -> DataFrame:
    """Append rows from unprocessed archives to `pages` and `quarantine`, and return the `ledger` of processed ones.

    Pages and ledger are committed atomically, so an interrupted run can resume without losing or duplicating
    pages. `max_commits` ends a run early to fit a batch window.
    """
    for _ in count() if max_commits is None else range(max_commits):
        with scratch_scope():
            unprocessed = archives.join(
                warehouse.read("ledger", LEDGER_SCHEMA), "file_name", "left_anti"
            )
            batch = materialize(
                unprocessed.orderBy("file_name").limit(archives_per_commit)
            )
            if batch.isEmpty():
                break
            _commit_archives(batch, warehouse)
    return warehouse.read("ledger", LEDGER_SCHEMA)


def extract_indexed_ranges(
    index_lines: DataFrame, archives: DataFrame, domain: str = DOMAIN
) -> DataFrame:
    """Extract the domain's HTTP 200 captures, reading only the byte ranges listed in the index."""
    range_columns = ["file_name", "byte_offset", "byte_length"]
    entries = domain_entries(index_lines, domain).filter(
        "status = 200 and byte_offset >= 0 and byte_length >= 1"
    )
    is_response = col("rec_type").eqNullSafe("response")
    records = read_ranges(entries.select(*range_columns).distinct(), archives).select(
        *range_columns,
        is_response.alias("is_sound"),
        when(is_response, pages.target_uri()).alias("url"),
        when(is_response, col("payload")).alias("payload"),
    )
    outcome = "case when not is_sound then 'unreadable' when reject_reason is null then 'ok' else 'rejected' end"
    return pages.with_page_fields(records).select(
        *range_columns, expr(outcome).alias("outcome"), *pages.PAGE_COLUMNS
    )


def _commit_archives(archives: DataFrame, warehouse: Warehouse) -> None:
    """Extract and commit a batch of archives. Ledger counts come from the written rows, so they match the tables."""
    extracted = pages.extract_archive_pages(archives)
    with warehouse.transaction() as txn:
        pages_result, quarantine_result = run_concurrently(
            lambda: txn.append(
                "pages", extracted.accepted.select("file_name", *pages.PAGE_COLUMNS)
            ),
            lambda: txn.append("quarantine", extracted.quarantine),
        )
        ledger_inputs = [
            extracted.ends.selectExpr(
                "file_name",
                "record_no - 1 as n_records",
                "damage is not null as damaged",
            ),
            pages_result.rows.selectExpr("file_name", "true as is_page"),
            quarantine_result.rows.filter("url is not null").selectExpr(
                "file_name", "false as is_page"
            ),
        ]
        ledger = (
            union_all(ledger_inputs)
            .groupBy("file_name")
            .agg(
                F.max("n_records").alias("n_records"),
                count_if("is_page").alias("n_pages"),
                count_if(~col("is_page")).alias("n_rejected"),
                F.max("damaged").alias("damaged"),
            )
        )
        txn.append("ledger", ledger)
