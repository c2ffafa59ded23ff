"""Queries that read, clean, audit and enrich the business register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, nullif

from sitelink.functions.urls import unflattened
from sitelink.operators.profile import profile_columns
from sitelink.operators.scratch import scratch_folder
from sitelink.plans import register_loads
from sitelink.queries import dataset
from sitelink.queries.dataset import RUN_TIME, table
from sitelink.register import audits, entities
from sitelink.register.cleaning import COLUMN_MAPPING, clean_release
from sitelink.sources.folders import overwrite_parquet
from sitelink.sources.register_files import read_raw_register, read_register_files


def register_tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register TSV files into a raw table, handling quoted and multiline fields."""
    input_dir = dataset.register_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "raw-register")
    raw_df = register_loads.convert_release(spark, input_dir, output_dir).rows
    return raw_df.select(
        unflattened("file_name").alias("file_name"),
        *COLUMN_MAPPING,
        "raw_acn",
        "raw_name_start"
    )


def clean_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build abr_data from the register files, deduplicating by ABN and filling missing values with defaults."""
    input_dir = dataset.register_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "abr_data")
    return register_loads.build_register(spark, input_dir, output_dir, RUN_TIME).rows


def register_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the register files' schema and flag columns where a numeric type would lose leading zeros."""
    records = read_register_files(spark, dataset.register_folder(spark, data_dir))
    return audits.infer_column_types(records.drop("file_name"))


def register_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of a raw release, without truncating values."""
    return (
        table(spark, data_dir, "register_rows")
        .select("src_row", *COLUMN_MAPPING)
        .orderBy("src_row")
        .limit(5)
    )


def dedup_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a full release by ABN, keeping the first row, and conform it to the abr_data schema."""
    return clean_release(table(spark, data_dir, "register_rows"), RUN_TIME, "src_row")


def bulk_extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zipped XML bulk extract into rows with postcodes and pipe-delimited trading names."""
    bulk_df = register_loads.load_bulk_extract(
        dataset.bulk_files(spark, data_dir), scratch_folder(spark, "bulk")
    ).rows
    return bulk_df.withColumn(
        "trading_names", nullif(array_join("trading_names", "|"), lit(""))
    )


def abn_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose ABN is missing, a placeholder or malformed, or fails checksum validation."""
    return audits.find_invalid_abns(table(spark, data_dir, "register_rows"))


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of a raw release before it is loaded."""
    raw_df = table(spark, data_dir, "register_rows").drop("src_row")
    return profile_columns(raw_df, raw_df.columns).drop("n_rows", "n_chars")


def register_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ABNs for which deduplication discards conflicting names, statuses, types or ACNs."""
    return audits.find_duplicate_conflicts(table(spark, data_dir, "register_rows"))


def register_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the register files against the bulk extract by ABN and name."""
    raw_df = read_raw_register(spark, dataset.register_folder(spark, data_dir))
    return audits.reconcile_sources(raw_df, dataset.bulk_register(spark, data_dir))


def postcode_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the register's mostly empty postcode column from the bulk extract."""
    enriched_df = entities.with_postcodes(
        table(spark, data_dir, "abr_data"), dataset.bulk_register(spark, data_dir)
    )
    output_df = overwrite_parquet(enriched_df, scratch_folder(spark, "abr_data")).rows
    return output_df.select("abn", "company_name", "postcode", "postcode_source")


def register_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated name history per company from a release's former and current names."""
    return entities.build_name_history(table(spark, data_dir, "register_rows"))


def register_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster register rows into entities by shared ABN or ACN."""
    return entities.cluster_entities(table(spark, data_dir, "register_rows"))
