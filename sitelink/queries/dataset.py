"""Helpers for loading dataset tables as job inputs and creating isolated output locations per run."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sitelink import storage
from sitelink.operators.scratch import scratch_folder
from sitelink.plans.extraction import CrawlInputs
from sitelink.schemas import TABLES
from sitelink.sources.archive_stores import PackedArchives
from sitelink.sources.bulk_extract import parse_bulk_entities, scan_bulk_extract
from sitelink.sources.catalog import create_database, declare_source
from sitelink.sources.folders import unpack_files
from sitelink.sources.warehouse import Warehouse

# Rows use a fixed run timestamp so that query results are deterministic for a given dataset.
RUN_TIME = datetime(2024, 1, 1)

# Base URL of the archive store mirrored by the dataset's crawl_archives table.
ARCHIVE_BASE_URL = "https://data.example.org/"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return storage.join(data_dir, f"{table_name}.parquet")


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read multiple dataset tables in the given order."""
    return [table(spark, data_dir, table_name) for table_name in table_names]


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl archives to a scratch directory and return the file listing."""
    return unpack_files(
        table(spark, data_dir, "crawl_archives"),
        "file_bytes",
        scratch_folder(spark, "archives"),
    )


def crawl_inputs(spark: SparkSession, data_dir: str) -> CrawlInputs:
    """Build the extraction inputs: the crawl index, archive store and local archive files."""
    index, archives = tables(spark, data_dir, "crawl_index", "crawl_archives")
    local_files = unpack_files(
        archives.filter("is_local"),
        "file_bytes",
        scratch_folder(spark, "local-archives"),
    )
    return CrawlInputs(index, PackedArchives(ARCHIVE_BASE_URL, archives), local_files)


def register_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the company register's TSV files to a scratch directory and return its path."""
    output_dir = scratch_folder(spark, "register-files")
    unpack_files(table(spark, data_dir, "register_files"), "file_text", output_dir)
    return output_dir


def bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk extract's ZIP files to a scratch directory and return the file listing."""
    return unpack_files(
        table(spark, data_dir, "bulk_extract"),
        "file_bytes",
        scratch_folder(spark, "bulk-files"),
    )


def bulk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bulk extract into entity records."""
    return parse_bulk_entities(scan_bulk_extract(bulk_files(spark, data_dir)))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_empty_database(spark: SparkSession) -> str:
    """Create an empty catalog database and return its unique name."""
    database = f"sitelink_{uuid.uuid4().hex}"
    create_database(spark, database, scratch_folder(spark, "database"))
    return database


def declare_dataset_source(
    spark: SparkSession, data_dir: str, table_name: str, database: str
) -> str:
    """Register a dataset table in a catalog database and return its qualified name."""
    declare_source(
        spark,
        f"{database}.{table_name}",
        table_path(data_dir, table_name),
        TABLES[table_name],
    )
    return f"{database}.{table_name}"
