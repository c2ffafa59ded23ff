"""Export a domain's pages to dedicated archives so that later runs don't have to scan the whole crawl.

Each record is a single gzip member, so it is copied as a raw byte range without recompression. Only the range
metadata is shuffled; a running total of the lengths determines each record's output file and offset.
"""

import logging
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, md5

from sitelink import storage
from sitelink.crawl.pages import URL_MARKER, target_uri, filter_responses_by_url
from sitelink.functions.urls import flat_name, join_url
from sitelink.operators.joins import lookup
from sitelink.operators.rows import repartition_evenly
from sitelink.operators.scratch import materialize, scratch_scope
from sitelink.operators.sequences import running_totals
from sitelink.session import qualify_path
from sitelink.sources.batches import map_rows
from sitelink.sources.crawl_index import parse_index, read_index_lines
from sitelink.sources.folders import overwrite_parquet, require_replaceable
from sitelink.sources.warc import get_corrupt_files, read_ranges, scan_archives

log = logging.getLogger(__name__)

ARCHIVE_BYTES = 1 << 30

_LOCATION_COLUMNS = ["file_name", "byte_offset", "byte_length"]


@scratch_scope()
def export_archives(
    archives: DataFrame,
    output: str,
    url_marker: str = URL_MARKER,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Copy responses matching `url_marker` into files of about `archive_bytes`. `archives` needs a `crawl` column.

    Writes `archives`, their JSON Lines `index`, the `damaged` source list, and `contents`. Returns `contents`: each
    record's source and new location, with the fields read back through the index. Archives are written atomically
    under deterministic names, so a rerun overwrites them.
    """
    spark = archives.sparkSession
    scanned = materialize(scan_archives(archives, url_marker).drop("payload"))
    corrupt_files = overwrite_parquet(
        get_corrupt_files(scanned), storage.join(output, "damaged")
    )
    log.info("%d damaged files or oversized records", corrupt_files.n_rows)

    target_path = join_url(
        qualify_path(spark, storage.join(output, "archives")), "file_name"
    ).alias("target")
    layout = materialize(
        _assign_archive_offsets(
            lookup(filter_responses_by_url(scanned), archives, "file_name"),
            archive_bytes,
        )
    )
    copy_ranges = repartition_evenly(layout, "file_name").sortWithinPartitions(
        "file_name", "byte_offset"
    )
    copy_ranges = copy_ranges.select(
        "file_name", target_path, "location", "source_offset", "byte_length"
    )
    output_archives = materialize(
        map_rows(copy_ranges, _write_archives, "file_name string, location string")
    )

    index_path = storage.join(output, "index")
    index_fields = zip(
        ["url", "http_status", *_LOCATION_COLUMNS],
        ["url", "status", "filename", "offset", "length"],
    )
    require_replaceable(index_path, archives)
    layout.select(
        *(col(column).cast("string").alias(key) for column, key in index_fields)
    ).write.json(index_path, "overwrite")

    entries = parse_index(read_index_lines(spark, index_path, crawl="")).select(
        *_LOCATION_COLUMNS
    )
    exported_records = read_ranges(entries, output_archives).select(
        *_LOCATION_COLUMNS,
        target_uri().alias("url"),
        "http_status",
        md5("payload").alias("body_md5")
    )
    source_columns = ["crawl", "source_file", "record_no"]
    contents = layout.select(*source_columns, *_LOCATION_COLUMNS).join(
        exported_records, _LOCATION_COLUMNS
    )
    contents = contents.select(
        *source_columns, "url", "http_status", "body_md5", *_LOCATION_COLUMNS
    )
    return overwrite_parquet(contents, storage.join(output, "contents")).rows


def _assign_archive_offsets(records: DataFrame, archive_bytes: int) -> DataFrame:
    """Assign each record an output file and offset, rolling over to a new file every `archive_bytes` per crawl."""
    records = records.drop("headers").withColumnsRenamed(
        {"file_name": "source_file", "byte_offset": "source_offset"}
    )
    layout = running_totals(
        records, ["crawl"], ["source_file", "record_no"], {"end": col("byte_length")}
    )
    start_offset = col("end") - col("byte_length")
    file_name = format_string(
        "crawl-%s-%05d.warc.gz", flat_name("crawl"), floor(start_offset / archive_bytes)
    )
    layout = materialize(layout.withColumn("file_name", file_name))
    file_starts = layout.groupBy("file_name").agg(
        F.min(start_offset).alias("file_start")
    )
    return lookup(layout, file_starts, "file_name").withColumn(
        "byte_offset", start_offset - col("file_start")
    )


def _write_archives(copies: Iterator[tuple]) -> Iterator[tuple]:
    for (file_name, target_path), records in groupby(copies, itemgetter(0, 1)):
        with storage.new_file(target_path) as archive:
            for source_path, ranges in groupby(records, itemgetter(2)):
                with storage.open_file(source_path) as source:
                    for *_, offset, length in ranges:
                        archive.write(source.read_at(length, offset))
        yield file_name, target_path
