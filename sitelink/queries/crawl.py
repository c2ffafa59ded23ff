"""Queries over the crawl index, WARC archives and extracted pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5

from sitelink.crawl import changes, manifest, pages, planning
from sitelink.crawl.discovery import find_uncrawled_hosts
from sitelink.crawl.redirects import redirect_destinations
from sitelink.functions.urls import join_url
from sitelink.operators.scratch import scratch_folder
from sitelink.plans import extraction
from sitelink.plans.export import export_archives
from sitelink.queries import dataset
from sitelink.queries.dataset import ARCHIVE_BASE_URL, RUN_TIME, table, tables
from sitelink.sources.archive_stores import PackedArchives
from sitelink.sources.crawl_index import domain_entries
from sitelink.sources.folders import write_files
from sitelink.sources.warc import scan_headers

# ID of the crawl whose archives are included in the dataset.
NEWEST_CRAWL = "2023-42"


def crawl_index_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw index lines into typed entries, flagging malformed lines and in-domain entries."""
    entries = extraction.load_index(
        table(spark, data_dir, "crawl_index"), scratch_folder(spark, "index")
    )
    capture_columns = (
        "file_name",
        "captured_at",
        "status",
        "byte_offset",
        "byte_length",
    )
    return entries.select(
        "line_id", "crawl", "is_valid", "url", "host", "in_domain", *capture_columns
    )


def first_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 in-domain entries per crawl with their archive URLs, for a trial run."""
    entries = manifest.limit_entries_per_crawl(
        manifest.filter_archived_entries(table(spark, data_dir, "crawl_index"))
    )
    return entries.select(
        "crawl",
        "position",
        "url",
        join_url(ARCHIVE_BASE_URL, "file_name").alias("archive_url"),
    )


def fetch_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each in-domain archive of the latest crawl once, and include archives already in storage."""
    index, archives = tables(spark, data_dir, "crawl_index", "crawl_archives")
    index = index.filter(col("crawl") == NEWEST_CRAWL)
    output_dir = scratch_folder(spark, "crawl")
    local = archives.filter("is_local")
    names = (
        manifest.filter_archived_entries(index)
        .select("file_name")
        .union(local.select("file_name"))
        .distinct()
    )
    local = local.join(manifest.short_paths(names), "file_name").withColumn(
        "location", join_url(output_dir, "path")
    )
    inputs = extraction.CrawlInputs(
        index,
        PackedArchives(ARCHIVE_BASE_URL, archives),
        write_files(local, "file_bytes"),
    )
    return extraction.fetch_crawl(inputs, output_dir).drop("location", "error")


def warc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all WARC records, tolerating corrupt files and reporting each payload's size and MD5."""
    records = extraction.unpack_archives(
        dataset.archive_files(spark, data_dir), scratch_folder(spark, "records")
    )
    return records.select(
        "file_name",
        "record_no",
        "rec_type",
        pages.target_uri().alias("url"),
        "http_status",
        length("payload").cast("bigint").alias("body_bytes"),
        md5("payload").alias("body_md5"),
        col("is_end").alias("damaged"),
    )


def extract_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the websites table (URL, company name and industry per page) from the index and its archives."""
    inputs = dataset.crawl_inputs(spark, data_dir)
    return extraction.build_websites(
        inputs, scratch_folder(spark, "crawl"), RUN_TIME
    ).rows


def resume_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial extraction, resume it without reprocessing completed archives, and return the ledger."""
    archives = dataset.archive_files(spark, data_dir)
    warehouse = dataset.create_empty_warehouse(spark)
    batch_size = min(archives.count() // 2 or 1, extraction.ARCHIVES_PER_COMMIT)
    extraction.extract_resumably(archives, warehouse, batch_size, max_commits=1)
    return extraction.extract_resumably(archives, warehouse)


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract company name and industry from unpacked pages, rejecting invalid pages individually with a reason."""
    return extraction.extract_delivered(
        table(spark, data_dir, "warc_records"), scratch_folder(spark, "pages")
    )


def extract_until_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages in strict mode, keeping only those before the first invalid page in each archive."""
    valid_pages = extraction.extract_strictly(
        table(spark, data_dir, "warc_records"), scratch_folder(spark, "pages")
    )
    return valid_pages.select(
        "record_id", "file_name", "record_no", *pages.PAGE_COLUMNS
    )


def fetch_records_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the target pages, using the byte ranges in the index."""
    index_lines = table(spark, data_dir, "crawl_index")
    return extraction.extract_indexed_ranges(
        index_lines, dataset.archive_files(spark, data_dir)
    )


def page_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each page's company name across captures."""
    return pages.build_title_history(table(spark, data_dir, "warc_records"))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains to their final URLs."""
    return redirect_destinations(table(spark, data_dir, "warc_records"))


def index_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile indexed pages against delivered pages for each archive."""
    index_lines, records, archives = tables(
        spark, data_dir, "crawl_index", "warc_records", "crawl_archives"
    )
    return changes.reconcile_deliveries(
        index_lines, pages.responses(records), pages.responses(scan_headers(archives))
    )


def archive_yield_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each crawl's archives by target page count and flag the downloads needed to reach 200,000 URLs."""
    return planning.yield_ranking(domain_entries(table(spark, data_dir, "crawl_index")))


def greedy_archive_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten archives per crawl to maximize distinct host coverage."""
    return planning.greedy_cover(domain_entries(table(spark, data_dir, "crawl_index")))


def approx_crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company URL and host counts, per crawl and overall."""
    return planning.estimated_reach(
        domain_entries(table(spark, data_dir, "crawl_index"))
    )


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged pages per host since the previous crawl."""
    return changes.compute_churn_by_host(table(spark, data_dir, "crawl_index"))


def website_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored page as live, moved, failing or unseen based on its latest index entry."""
    return changes.liveness(*tables(spark, data_dir, "websites", "crawl_index"))


def uncrawled_linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List company hosts linked from crawled pages but missing from the index, as seeds for the next crawl."""
    return find_uncrawled_hosts(*tables(spark, data_dir, "warc_records", "crawl_index"))


def export_domain_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target pages to new archives with their own index, then read back and list the output."""
    crawls = table(spark, data_dir, "crawl_archives").select("file_name", "crawl")
    archives = dataset.archive_files(spark, data_dir).join(crawls, "file_name")
    return export_archives(archives, scratch_folder(spark, "export"))
