"""Extract pages with a company name and an industry from archive records."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    raise_error,
    try_element_at,
    when,
)

from sitelink.functions import markup
from sitelink.functions.dates import load_time, warc_timestamp
from sitelink.functions.text import stripped, utf8_text
from sitelink.operators.joins import lookup
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import (
    ascending,
    with_columns_computed_once,
    first_per_key,
    union_all,
)
from sitelink.operators.scratch import materialize
from sitelink.operators.sequences import collapse_runs
from sitelink.sources.warc import get_corrupt_files, scan_archives

URL_MARKER = ".com.au"
PAGE_COLUMNS = ("url", "company_name", "industry")


def target_uri() -> Column:
    """Return the record's WARC-Target-URI header, or null if it is missing."""
    return try_element_at("headers", lit("warc-target-uri"))


def responses(records: DataFrame) -> DataFrame:
    """Return the 'response' records with `url` and `captured_at` columns added."""
    return _with_capture_metadata(records.filter("rec_type = 'response'"))


def filter_responses_by_url(
    records: DataFrame, url_marker: str = URL_MARKER
) -> DataFrame:
    """Return responses whose URL contains `url_marker` (case-sensitive), regardless of HTTP status."""
    return responses(records).filter(col("url").contains(url_marker))


def with_page_fields(records: DataFrame) -> DataFrame:
    """Replace each record's `payload` with `company_name`, `industry` and `reject_reason`.

    The name is the stripped text of the first title, and the industry is the content of the first meta tag
    named 'industry'. A page is rejected if its title is empty or contains tags, or if its industry tag has no
    content attribute. Rejected pages have a `reject_reason` and a null name and industry.
    """
    html_text = utf8_text(col("payload"))
    extracted = with_columns_computed_once(
        records,
        _title=markup.extract_first_element(html_text, "title"),
        _meta=markup.extract_first_meta(html_text, "industry"),
    )
    title = markup.inner_markup(col("_title"))
    content = markup.extract_attribute_value(col("_meta"), "content")
    reject_reason = (
        when(title == "", "empty_title")
        .when(markup.contains_tags(title), "tags_in_title")
        .when((col("_meta") != "") & content.isNull(), "no_content")
    )
    is_accepted = col("reject_reason").isNull()
    fields = {
        "company_name": stripped(markup.unescaped(when(is_accepted, title))),
        "industry": markup.unescaped(when(is_accepted, content)),
    }
    return (
        extracted.withColumn("reject_reason", reject_reason)
        .withColumns(fields)
        .drop("payload", "_title", "_meta")
    )


def extract_pages(
    records: DataFrame, *extra_cols: str, url_marker: str = URL_MARKER
) -> DataFrame:
    """Extract one page per `record_id` whose URL matches, including rejected pages and any `extra_cols`.

    Redelivered records are deduplicated after extraction to avoid shuffling page bodies.
    """
    pages = with_page_fields(filter_responses_by_url(records, url_marker))
    columns = (
        "record_id",
        "url",
        "captured_at",
        "company_name",
        "industry",
        "reject_reason",
        *extra_cols,
    )
    return pages.select(*columns).distinct()


def accepted(pages: DataFrame) -> DataFrame:
    """Return the pages that were not rejected during extraction."""
    return pages.filter("reject_reason is null").drop("reject_reason")


def rejected(pages: DataFrame, *id_cols: str) -> DataFrame:
    """Return `id_cols`, `url` and `reason` for each rejected page."""
    rejected_pages = pages.filter("reject_reason is not null")
    return rejected_pages.select(*id_cols, "url", col("reject_reason").alias("reason"))


@dataclass(frozen=True)
class ArchivePages:
    """Extraction output: accepted pages, quarantine (rejected pages and corrupt files) and end-of-file markers."""

    accepted: DataFrame
    quarantine: DataFrame
    ends: DataFrame


def extract_archive_pages(
    archives: DataFrame, url_marker: str = URL_MARKER
) -> ArchivePages:
    """Scan the archives once and split the rows into accepted pages, quarantine and end-of-file markers."""
    scanned = materialize(scan_archive_pages(archives, url_marker))
    pages = scanned.filter("not is_end and damage is null").drop("is_end", "damage")
    quarantine = union_all(
        [rejected(pages, "file_name", "record_no"), get_corrupt_files(scanned)]
    )
    return ArchivePages(accepted(pages), quarantine, scanned.filter("is_end"))


def scan_archive_pages(archives: DataFrame, url_marker: str = URL_MARKER) -> DataFrame:
    """Run `scan_archives` and extract each matching page's fields in the same task that decompresses it."""
    scanned = with_page_fields(
        _with_capture_metadata(scan_archives(archives, url_marker))
    )
    return scanned.select(
        "file_name",
        "record_no",
        "captured_at",
        *PAGE_COLUMNS,
        "reject_reason",
        "is_end",
        "damage"
    )


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture per URL. Null timestamps rank as oldest, and the highest `record_id` breaks ties."""
    return first_per_key(captures, ["url"], [desc("captured_at"), desc("record_id")])


def get_current_pages(records: DataFrame) -> DataFrame:
    """Return the latest accepted capture per URL."""
    return get_latest_captures(
        accepted(with_page_fields(filter_responses_by_url(records)))
    )


def get_first_errors(pages: DataFrame) -> DataFrame:
    """Return the first rejected record and its reason for each archive that has one."""
    errors = rejected(pages, "file_name", "record_no", "record_id")
    return first_per_key(errors, ["file_name"], ["record_no", "record_id"])


def filter_before_first_error(pages: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the accepted pages that precede the first rejected page in their archive (strict extraction)."""
    cutoffs = errors.selectExpr("file_name", "record_no as stop_no")
    filtered_pages = lookup(accepted(pages), cutoffs, "file_name").filter(
        "stop_no is null or record_no < stop_no"
    )
    return filtered_pages.drop("stop_no")


def build_page_table(pages: DataFrame) -> DataFrame:
    """Select `PAGE_COLUMNS` as strings. A null URL fails the job."""
    url = coalesce("url", raise_error(lit("a page has no url")))
    return pages.select(
        url.cast("string").alias("url"),
        *(col(c).cast("string") for c in PAGE_COLUMNS[1:])
    )


def with_website_ids(pages: DataFrame, start: int = 1) -> DataFrame:
    """Assign consecutive `website_id` values, ordered by URL, company name and industry."""
    return add_row_numbers(pages, ascending(*PAGE_COLUMNS), "website_id", start)


def with_load_defaults(pages: DataFrame, run_time: datetime) -> DataFrame:
    """Add a null `crawl_date` and set `extracted_at` to the run time."""
    return pages.withColumns(
        {"crawl_date": lit(None).cast("date"), "extracted_at": load_time(run_time)}
    )


def build_websites_table(pages: DataFrame, run_time: datetime) -> DataFrame:
    """Convert accepted pages to the websites table schema."""
    return with_load_defaults(with_website_ids(build_page_table(pages)), run_time)


def build_title_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive captures of a URL with the same company name."""
    captures = (
        accepted(extract_pages(records))
        .filter("captured_at is not null")
        .drop("industry")
    )
    return collapse_runs(
        captures, ["url"], ["captured_at", "record_id"], "company_name"
    ).selectExpr(
        "url",
        "int(run_no) as version_no",
        "company_name",
        "captured_at as valid_from",
        "run_end as valid_to",
        "run_rows as n_captures",
    )


def _with_capture_metadata(records: DataFrame) -> DataFrame:
    captured_at = warc_timestamp(try_element_at("headers", lit("warc-date")))
    return records.withColumns({"url": target_uri(), "captured_at": captured_at})
