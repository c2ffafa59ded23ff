"""Queries that replay a dataset through the streaming jobs and return their output tables.

The full input is split into batches. The job restarts from its checkpoint for each batch, like a scheduled
incremental load.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from sitelink.functions.urls import unflattened
from sitelink.operators.scratch import scratch_folder
from sitelink.operators.sizing import estimated_bytes
from sitelink.queries.dataset import (
    ARCHIVE_BASE_URL,
    create_empty_warehouse,
    table,
    tables,
)
from sitelink.sources.folders import unpack_files
from sitelink.sources.warehouse import Warehouse
from sitelink.streaming import checks, crawl, mapping, register
from sitelink.streaming.inbox import (
    read_file_listing_stream,
    read_parquet_stream,
    split_into_batches,
)
from sitelink.streaming.runner import StreamTarget

N_DELIVERIES = 3

_INPUT_BYTES_PER_STATE_PARTITION = 1 << 30


def stream_archive_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the websites table as archives arrive, keeping the latest capture and a stable id per URL."""
    inbox = scratch_folder(spark, "inbox")
    warehouse = create_empty_warehouse(spark)
    for batch_df in split_into_batches(
        table(spark, data_dir, "crawl_archives"),
        _epoch_day("published_at"),
        N_DELIVERIES,
    ):
        unpack_files(batch_df, "file_bytes", inbox)
        archives = read_file_listing_stream(spark, inbox).withColumn(
            "file_name", unflattened("file_name")
        )
        crawl.maintain_websites(archives, StreamTarget(warehouse)).awaitTermination()
    return crawl.read_latest_websites(warehouse)


def stream_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each archive for download exactly once as index lines arrive."""
    job = partial(crawl.queue_archives, base_url=ARCHIVE_BASE_URL)
    warehouse = _replay(job, (table(spark, data_dir, "crawl_index"), col("line_id")))
    return warehouse.read("download_queue", crawl.QUEUE_SCHEMA)


def stream_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert register rows that arrive out of order, keeping the latest row per ABN."""
    warehouse = _replay(
        register.maintain_register,
        (table(spark, data_dir, "register_rows"), F.hash("src_row")),
    )
    return register.read_latest_register(warehouse)


def stream_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link newly crawled pages to the stored register as their records arrive."""
    records, companies = tables(spark, data_dir, "warc_records", "abr_data")
    warehouse = _replay(
        partial(mapping.link_arriving_pages, register=companies),
        (records, _epoch_day("received_at")),
    )
    return warehouse.read("capture_links", mapping.CAPTURE_LINKS_SCHEMA)


def stream_two_sided_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mapping from the page and register streams, replacing unmatched rows once they match."""
    websites, companies = tables(spark, data_dir, "websites", "abr_data")
    warehouse = _replay(
        mapping.maintain_mapping,
        (websites, _epoch_day("extracted_at")),
        (companies, F.hash("*")),
    )
    return mapping.read_latest_mapping(warehouse)


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count in-scope pages, failures, bytes and late records per hour of capture time."""
    warehouse = _replay(
        crawl.track_progress,
        (table(spark, data_dir, "warc_records"), _epoch_day("received_at")),
    )
    return warehouse.read("hourly_progress", crawl.PROGRESS_SCHEMA)


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming load against the website constraints, including URL uniqueness across loads."""
    warehouse = _replay(
        checks.check_loads,
        (table(spark, data_dir, "websites"), _epoch_day("extracted_at")),
    )
    return warehouse.read("load_verdicts", checks.CHECK_RESULT_SCHEMA)


def _replay(
    job: Callable[..., StreamingQuery], *inputs: tuple[DataFrame, Column]
) -> Warehouse:
    """Replay (DataFrame, arrival order) inputs in batches through `job(*streams, target)`."""
    spark = inputs[0][0].sparkSession
    n_bytes = sum(estimated_bytes(df) for df, _ in inputs)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _INPUT_BYTES_PER_STATE_PARTITION),
    )
    target = StreamTarget(create_empty_warehouse(spark), state_partitions=n_partitions)
    inboxes = [scratch_folder(spark, "inbox") for _ in inputs]
    for batch_dfs in zip(
        *(
            split_into_batches(df, arrival_order, N_DELIVERIES)
            for df, arrival_order in inputs
        )
    ):
        for df, inbox in zip(batch_dfs, inboxes):
            df.write.mode("append").parquet(inbox)
        streams = [
            read_parquet_stream(spark, inbox, df.schema)
            for df, inbox in zip(batch_dfs, inboxes)
        ]
        job(*streams, target).awaitTermination()
    return target.warehouse


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))
