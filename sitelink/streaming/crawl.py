"""Streaming jobs for crawl data: the download queue, the websites table and hourly progress metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sitelink.crawl.manifest import archive_path, filter_archived_entries
from sitelink.crawl.pages import PAGE_COLUMNS, URL_MARKER, responses, scan_archive_pages
from sitelink.functions.urls import join_url
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import union_all
from sitelink.sources.crawl_index import DOMAIN
from sitelink.sources.warehouse import Transaction, Warehouse
from sitelink.streaming.runner import StreamTarget, aggregate_state_by_key

QUEUE_SCHEMA = "file_name string, url string, path string"
WEBSITES_SCHEMA = "website_id bigint, url string, company_name string, industry string, crawl_date date, n_captures bigint"
PROGRESS_SCHEMA = (
    "hour_start timestamp_ntz, n_responses bigint, n_in_scope bigint, n_failed bigint, n_late bigint, "
    "payload_bytes bigint"
)


def queue_archives(
    lines: DataFrame, target: StreamTarget, base_url: str, domain: str = DOMAIN
) -> StreamingQuery:
    """Append each archive to `download_queue` the first time an index line under `domain` references it."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        location_columns = {
            "url": join_url(base_url, "file_name"),
            "path": archive_path("file_name"),
        }
        txn.append("download_queue", batch_df.withColumns(location_columns))

    return target.start_on_new_rows(
        filter_archived_entries(lines, domain).select("file_name"), process_batch
    )


def maintain_websites(
    archives: DataFrame, target: StreamTarget, url_marker: str = URL_MARKER
) -> StreamingQuery:
    """Track each URL's latest capture as archives arrive, for `read_latest_websites`. A URL's id never changes."""
    records = scan_archive_pages(archives, url_marker).filter(
        "not is_end or damage is not null"
    )
    reason = coalesce("damage", "reject_reason").alias("reason")
    # Pass each error through the aggregation under its own key; a separate branch would rescan every archive.
    records = records.withColumn(
        "fault",
        when(reason.isNotNull(), struct("file_name", "record_no", "url", reason)),
    )
    latest = F.max(
        struct("captured_at", "file_name", "record_no", "company_name", "industry")
    ).alias("newest")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append("quarantine", batch_df.filter("fault is not null").select("fault.*"))
        pages = batch_df.filter("fault is null").selectExpr(
            "*", "newest.*", "date(newest.captured_at) as crawl_date"
        )
        (n_urls,) = txn.read("url_count", "n_urls bigint").first() or (0,)
        new_pages = add_row_numbers(
            pages.filter("is_new"), ["url"], "website_id", n_urls + 1
        )
        changes = union_all([new_pages, pages.filter("not is_new")])
        txn.append(
            "website_changes",
            changes.select("website_id", *PAGE_COLUMNS, "crawl_date", "n_captures"),
        )
        txn.replace("url_count", new_pages.agg((count("*") + n_urls).alias("n_urls")))

    return target.start(
        aggregate_state_by_key(
            records, ["url", "fault"], latest, count("*").alias("n_captures")
        ),
        process_batch,
    )


def read_latest_websites(warehouse: Warehouse) -> DataFrame:
    """Return the websites table as of the latest batch. Only a URL's first change record contains its id."""
    latest = max_by(
        struct("company_name", "industry", "crawl_date", "n_captures"), "n_captures"
    ).alias("latest")
    changes_by_url = warehouse.read("website_changes", WEBSITES_SCHEMA).groupBy("url")
    return changes_by_url.agg(F.max("website_id").alias("website_id"), latest).select(
        "website_id", "url", "latest.*"
    )


def track_progress(
    records: DataFrame, target: StreamTarget, url_marker: str = URL_MARKER
) -> StreamingQuery:
    """Maintain `hourly_progress` with counts of responses, failures, late arrivals and bytes per capture hour."""
    # Group by each record's metrics instead of its payload to limit state to a few bytes per record.
    metrics = (
        responses(records)
        .filter("captured_at is not null")
        .select(
            "record_id",
            expr(
                "captured_at - make_dt_interval(0, 0, minute(captured_at), second(captured_at)) as hour_start"
            ),
            col("url").contains(url_marker).alias("in_scope"),
            expr("http_status >= 400 as is_failed"),
            expr("received_at > captured_at + interval 24 hours as is_late"),
            length("payload").alias("n_bytes"),
        )
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        stored_totals = txn.read("hourly_progress", PROGRESS_SCHEMA)
        batch_totals = batch_df.groupBy("hour_start").agg(
            count("*"),
            count_if("in_scope"),
            count_if("is_failed"),
            count_if("is_late"),
            F.sum("n_bytes"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in stored_totals.columns[1:])
        txn.replace(
            "hourly_progress",
            stored_totals.union(batch_totals).groupBy("hour_start").agg(*sum_exprs),
        )

    return target.start_on_new_rows(metrics, process_batch)
