"""Read WARC archives into DataFrames of records.

Archives are passed as a file listing, as returned by `folders.list_files`. Tasks stream the files directly, so
archives are never fully loaded into memory or shuffled.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from sitelink import storage
from sitelink.operators.joins import lookup
from sitelink.operators.rows import repartition_evenly
from sitelink.sources import warc_format
from sitelink.sources.batches import map_rows
from sitelink.sources.folders import distribute_file_sources, open_source
from sitelink.sources.segments import cut_into_segments, largest_file

# Crawlers rotate archives at about 1 GB, a good size for one task. Archives above this limit are split first.
MAX_TASK_BYTES = 2 << 30

_RECORD_SCHEMA = (
    "rec_type string, headers map<string,string>, http_status int, http_content_type string, "
    "http_location string, payload binary"
)
_RANGE_SCHEMA = "byte_offset bigint, byte_length bigint"
_SCAN_SCHEMA = f"file_name string, record_no bigint, {_RECORD_SCHEMA}, is_end boolean, damage string, {_RANGE_SCHEMA}"
_NULL_RECORD = (None,) * 6
_BUFFER_BYTES = 4 << 20

# Byte ranges in the same split of an archive are read by one task, using a single file handle.
_SPLIT_BYTES = 32 << 20

_Decoder = Callable[[dict[str, str], bytes | None], tuple | None]


def scan_archives(
    archives: DataFrame,
    url_contains: str | None = None,
    max_task_bytes: int = MAX_TASK_BYTES,
) -> DataFrame:
    """Return each archive's complete records, numbered by `record_no`, followed by an end-of-file marker row.

    The marker row has `is_end` set to true and the next `record_no` in sequence. Its `damage` column gives the
    reason the rest of the file was unreadable, or null if the file is intact. Storage errors are not treated as
    corruption: they fail the task, which Spark retries. A record too large for a row is returned without its body
    and with `damage` set to 'record_too_large', and the scan continues.

    A DataFrame with the archives' `file_bytes` can be passed instead of a listing. If `url_contains` is set, only
    responses whose URL contains that substring are decoded and returned.
    """
    decode = (
        _decode
        if url_contains is None
        else partial(_decode_if_url_matches, url_contains)
    )
    return map_rows(
        _split_archives(archives, max_task_bytes),
        partial(_scan_segments, decode),
        _SCAN_SCHEMA,
    )


def scan_headers(archives: DataFrame) -> DataFrame:
    """Scan like `scan_archives`, but return only each record's type and headers, without decoding its body."""
    return map_rows(
        _split_archives(archives, MAX_TASK_BYTES),
        partial(_scan_segments, _decode_headers_only),
        _SCAN_SCHEMA,
    )


def get_corrupt_files(scan_df: DataFrame) -> DataFrame:
    """Return the `file_name`, first unreadable `record_no` and `reason` for each read failure in a scan."""
    return scan_df.filter("damage is not null").selectExpr(
        "file_name", "record_no", "damage as reason"
    )


def read_ranges(ranges: DataFrame, archives: DataFrame) -> DataFrame:
    """Read the record at each (`file_name`, `byte_offset`, `byte_length`) from the given archives.

    Only the requested bytes are read. The record columns are null unless the range is exactly one complete record.
    """
    located_ranges = lookup(
        ranges, archives.select("file_name", "location"), "file_name", "inner"
    )
    read_requests = located_ranges.select(
        "location", "file_name", "byte_offset", "byte_length"
    )
    partitioned_df = repartition_evenly(
        read_requests, "location", floor(col("byte_offset") / _SPLIT_BYTES)
    )
    schema = f"file_name string, {_RANGE_SCHEMA}, {_RECORD_SCHEMA}"
    return map_rows(
        partitioned_df.sortWithinPartitions("location", "byte_offset"),
        _read_ranges,
        schema,
    )


def _split_archives(archives: DataFrame, max_task_bytes: int) -> DataFrame:
    unsplit_exprs = (
        "file_name",
        "source",
        "0L as start",
        "bigint(null) as stop",
        "0L as n_before",
    )
    if (
        archives.isStreaming
        or "location" not in archives.columns
        or largest_file(archives) <= max_task_bytes
    ):
        return distribute_file_sources(archives).selectExpr(*unsplit_exprs)
    is_large = col("n_bytes") > max_task_bytes
    segments = cut_into_segments(
        archives.filter(is_large), max_task_bytes // 16, _probe_members
    )
    return (
        distribute_file_sources(archives.filter(~is_large))
        .selectExpr(*unsplit_exprs)
        .union(repartition_evenly(segments))
    )


def _probe_members(
    file: pa.NativeFile, first_byte: int, end: int
) -> Iterator[tuple[int, int, int]]:
    """Try to read records from each gzip signature in a byte range, skipping bytes covered by earlier attempts."""
    content = file.read_at(
        end - first_byte + len(warc_format.GZIP_MAGIC) - 1, first_byte
    )
    search_offset = 0
    while (magic_offset := content.find(warc_format.GZIP_MAGIC, search_offset)) >= 0:
        start = stop = file.seek(first_byte + magic_offset)
        n_records = 0
        with suppress(warc_format.CorruptRecordError):
            for compressed_size, _, _ in warc_format.read_records(file):
                stop, n_records = stop + compressed_size, n_records + 1
                if stop >= end:
                    break
        if n_records:
            yield start, stop, n_records
        search_offset = max(stop - first_byte, magic_offset + 1)


def _scan_segments(decode: _Decoder, segments: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, source, start, stop, record_no in segments:
        file_error = None
        with io.BufferedReader(open_source(source), _BUFFER_BYTES) as stream:
            position = stream.seek(start)
            try:
                for compressed_size, headers, block in warc_format.read_records(stream):
                    position, record_no = position + compressed_size, record_no + 1
                    record, record_error = _try_decoding(decode, headers, block)
                    if record:
                        yield file_name, record_no, *record, False, record_error, position - compressed_size, compressed_size
                    if position == stop:
                        break
            except warc_format.CorruptRecordError as error:
                file_error = str(error)
        if stop is None:
            yield file_name, record_no + 1, *_NULL_RECORD, True, file_error, None, None


def _read_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
    for location, file_ranges in groupby(ranges, key=lambda row: row[0]):
        with storage.open_file(location) as file:
            size = file.size()
            for _, file_name, offset, length in file_ranges:
                in_bounds = 0 <= offset < offset + length <= size
                yield file_name, offset, length, *_decode_single_record(
                    file.read_at(length, offset) if in_bounds else b""
                )


def _decode_single_record(compressed: bytes) -> tuple:
    try:
        compressed_size, *record = next(
            warc_format.read_records(io.BytesIO(compressed))
        )
    except (warc_format.CorruptRecordError, StopIteration):
        return _NULL_RECORD
    return (
        _try_decoding(_decode, *record)[0]
        if compressed_size == len(compressed)
        else _NULL_RECORD
    )


def _try_decoding(
    decode: _Decoder, headers: dict[str, str], block: bytes | None
) -> tuple[tuple | None, str | None]:
    try:
        return decode(headers, block), None
    except warc_format.RecordTooLargeError:
        return _decode_headers_only(headers, block), "record_too_large"


def _decode_if_url_matches(
    url_contains: str, headers: dict[str, str], block: bytes | None
) -> tuple | None:
    is_match = headers.get("warc-type") == "response" and url_contains in headers.get(
        "warc-target-uri", ""
    )
    return _decode(headers, block) if is_match else None


def _decode_headers_only(headers: dict[str, str], _block: bytes | None) -> tuple:
    return headers.get("warc-type"), headers, *_NULL_RECORD[2:]


def _decode(headers: dict[str, str], block: bytes | None) -> tuple:
    rec_type = headers.get("warc-type")
    status, http_headers, body = warc_format.split_block(rec_type, block)
    return (
        rec_type,
        headers,
        status,
        http_headers.get("content-type"),
        http_headers.get("location"),
        body,
    )
