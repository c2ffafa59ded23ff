"""Jobs that load register files into tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitelink import storage
from sitelink.operators.scratch import materialize, scratch_scope
from sitelink.register.cleaning import clean_release
from sitelink.session import run_concurrently
from sitelink.sources.bulk_extract import (
    parse_bulk_entities,
    scan_bulk_extract,
    get_unreadable_parts,
)
from sitelink.sources.folders import WriteResult, require_no_overlap, overwrite_parquet
from sitelink.sources.register_files import read_raw_register

log = logging.getLogger(__name__)


@scratch_scope()
def convert_release(spark: SparkSession, folder: str, output: str) -> WriteResult:
    """Overwrite `output` with a release's raw records as Parquet, which downstream jobs can split and prune."""
    require_no_overlap(spark, output, [folder])
    return overwrite_parquet(read_raw_register(spark, folder), output)


@scratch_scope()
def build_register(
    spark: SparkSession, folder: str, output: str, run_time: datetime
) -> WriteResult:
    """Clean the release in `folder` and overwrite `output` with the resulting abr_data table."""
    require_no_overlap(spark, output, [folder])
    register = overwrite_parquet(
        clean_release(read_raw_register(spark, folder), run_time), output
    )
    log.info("abr_data: %d rows", register.n_rows)
    return register


@scratch_scope()
def load_bulk_extract(files: DataFrame, output: str) -> WriteResult:
    """Overwrite `entities` from the listed ZIP files, and `quarantine` with any unreadable files or members."""
    scanned = materialize(scan_bulk_extract(files))
    entities, quarantine = run_concurrently(
        lambda: overwrite_parquet(
            parse_bulk_entities(scanned), storage.join(output, "entities")
        ),
        lambda: overwrite_parquet(
            get_unreadable_parts(scanned), storage.join(output, "quarantine")
        ),
    )
    log.info(
        "entities: %d rows, %d unreadable files or members",
        entities.n_rows,
        quarantine.n_rows,
    )
    return entities
