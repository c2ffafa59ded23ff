"""Reader for the register's bulk extract: ZIP files of XML documents with addresses and trading names."""

import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    floor,
    lit,
    nullif,
    sequence,
    transform,
)

from sitelink.functions.dates import compact_date
from sitelink.functions.text import stripped
from sitelink.operators.rows import repartition_evenly
from sitelink.sources.batches import map_rows
from sitelink.sources.folders import open_source

RECORD_SCHEMA = (
    "struct<abn: string, abn_status: string, company_name: string, state: string, postcode: string, "
    "updated: string, trading_names: array<string>>"
)

# Target split size. A ZIP file's size determines how many tasks its members are distributed across.
BYTES_PER_TASK = 16 << 20

_CORRUPT_CONTENT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)


def scan_bulk_extract(
    files: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Scan the listed files into one `record` row per Entity and one `reason` row per unreadable file or member."""
    n_splits = floor(col("n_bytes") / bytes_per_task) + 1
    split_index = explode(sequence(lit(0), n_splits - 1)).alias("share")
    splits = repartition_evenly(
        files.select("file_name", "location", split_index, n_splits)
    )
    schema = f"file_name string, member string, record {RECORD_SCHEMA}, reason string"
    return map_rows(splits, _scan_splits, schema)


def parse_bulk_entities(scan_df: DataFrame) -> DataFrame:
    """Extract the entities from a scan, trimming strings and converting empty or unparseable values to null."""

    def trim_to_null(field: Column) -> Column:
        return nullif(stripped(field), lit(""))

    record = col("record")
    return scan_df.filter(record.isNotNull()).select(
        "file_name",
        *(
            trim_to_null(record[name]).alias(name)
            for name in ("abn", "abn_status", "company_name", "state", "postcode")
        ),
        compact_date(stripped(record["updated"])).alias("updated"),
        array_remove(transform(record["trading_names"], stripped), "").alias(
            "trading_names"
        ),
    )


def get_unreadable_parts(scan_df: DataFrame) -> DataFrame:
    """Return the files and ZIP members that a scan could not read, with the reason."""
    return scan_df.filter("reason is not null").select("file_name", "member", "reason")


def _scan_splits(shares: Iterator[tuple]) -> Iterator[tuple]:
    for file_name, source, split_index, n_splits in shares:
        with open_source(source) as file:
            if (archive := _open_zip(file)) is None:
                if split_index == 0:
                    yield file_name, None, None, "unreadable_zip"
                continue
            members = [
                member
                for member in archive.infolist()
                if member.filename.endswith(".xml")
            ]
            for member in members[split_index::n_splits]:
                if reason := _validate_member(archive, member):
                    yield file_name, member.filename, None, reason
                    continue
                with archive.open(member) as document:
                    yield from (
                        (file_name, member.filename, record, None)
                        for record in _parse_records(document)
                    )


def _open_zip(file: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(file)
    except _CORRUPT_CONTENT_ERRORS:
        return None


def _validate_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str | None:
    """Validate a whole member before emitting its records; reading it twice avoids buffering it in memory."""
    try:
        with archive.open(member) as document:
            expat.ParserCreate(namespace_separator="}").ParseFile(document)
    except expat.ExpatError:
        return "malformed_xml"
    except _CORRUPT_CONTENT_ERRORS:
        return "unreadable_member"
    return None


def _parse_records(document: BinaryIO) -> Iterator[tuple]:
    events = ElementTree.iterparse(document, ("start", "end"))
    _, root = next(events)
    for event, entity in events:
        if event == "end" and entity.tag == "Entity":
            abn = entity.find("ABN")
            yield (
                entity.findtext("ABN"),
                None if abn is None else abn.get("status"),
                entity.findtext("MainName"),
                entity.findtext("Address/State"),
                entity.findtext("Address/Postcode"),
                entity.get("updated"),
                [name.text or "" for name in entity.iter("TradingName")],
            )
            root.clear()
