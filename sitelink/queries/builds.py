"""Queries that build, publish and update the stored tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from sitelink import storage
from sitelink.crawl.pages import get_current_pages
from sitelink.linking.exact import get_name_abn_pairs, join_pages_to_companies
from sitelink.operators.joins import lookup
from sitelink.operators.profile import profile_columns
from sitelink.operators.rows import first_per_key, union_all
from sitelink.operators.scratch import scratch_folder
from sitelink.plans import merges, models, serving
from sitelink.plans.publish import publish_tables
from sitelink.plans.refresh import refresh
from sitelink.queries import dataset
from sitelink.queries.dataset import RUN_TIME, table, tables
from sitelink.register.cleaning import clean_release, get_current_register
from sitelink.session import run_concurrently, is_single_machine
from sitelink.sources.catalog import export_csv_source
from sitelink.sources.database import Database
from sitelink.sources.register_files import read_raw_register

JDBC_SETTINGS = "spark.sitelink.jdbc."


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw inputs to published tables and return the mapping with each page's URL."""
    crawl, register_folder = run_concurrently(
        lambda: dataset.crawl_inputs(spark, data_dir),
        lambda: dataset.register_folder(spark, data_dir),
    )
    output = scratch_folder(spark, "warehouse")
    database = dataset.create_empty_database(spark)
    refresh(spark, crawl, register_folder, output, RUN_TIME, database)
    urls = spark.table(f"{database}.websites").select("website_id", "url")
    mapping = lookup(spark.table(f"{database}.website_abr_mapping"), urls, "website_id")
    return mapping.select("mapping_id", "website_id", "url", "abn", "confidence_score")


def website_abr_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored pages to the register on exact company name, adding confidence scores and consecutive IDs."""
    database = dataset.create_empty_database(spark)
    sources = (
        dataset.declare_dataset_source(spark, data_dir, name, database)
        for name in ("websites", "abr_data")
    )
    return models.rebuild_mapping(spark, *sources, f"{database}.website_abr_mapping")


def stg_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the websites staging table."""
    database = dataset.create_empty_database(spark)
    source = dataset.declare_dataset_source(spark, data_dir, "websites", database)
    return models.rebuild_staging(spark, source, f"{database}.stg_websites")


def stg_abr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the register staging table."""
    database = dataset.create_empty_database(spark)
    source = dataset.declare_dataset_source(spark, data_dir, "abr_data", database)
    return models.rebuild_staging(spark, source, f"{database}.stg_abr")


def build_and_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both staging tables and the mapping, test that ABNs are unique, and report each outcome."""
    database = dataset.create_empty_database(spark)
    sources = (
        dataset.declare_dataset_source(spark, data_dir, name, database)
        for name in ("websites", "abr_data")
    )
    return models.build_models(spark, *sources, database)


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every declared constraint, publish only the tables without errors, and return the check results."""
    results = publish_tables(
        *tables(spark, data_dir, "websites", "abr_data"),
        dataset.create_empty_warehouse(spark),
    )
    return results.select(
        "table_name",
        "check_name",
        "failures",
        "should_warn",
        "should_error",
        "severity",
        "published",
    )


def upsert_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly crawled pages, keeping IDs stable, and return the table with each row's merge action."""
    websites, records = tables(spark, data_dir, "websites", "warc_records")
    warehouse = dataset.create_empty_warehouse(spark)
    with warehouse.transaction() as txn:
        txn.replace(
            "websites",
            first_per_key(websites.filter("url is not null"), ["url"], ["website_id"]),
        )
    max_id = websites.agg(F.max("website_id")).first()[0]
    changes = merges.merge_pages(
        warehouse, get_current_pages(records), RUN_TIME, max_id or 0
    )
    merged = warehouse.read("websites").join(
        changes.select("website_id", "action"), "website_id", "left"
    )
    return merged.fillna("kept", ["action"])


def merge_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a new full release to the stored register as inserts, updates and deletes, keeping postcodes."""
    register, raw = tables(spark, data_dir, "abr_data", "register_rows")
    warehouse = dataset.create_empty_warehouse(spark)
    with warehouse.transaction() as txn:
        txn.replace("abr_data", get_current_register(register))
    return merges.merge_release(
        warehouse, clean_release(raw, RUN_TIME, "src_row"), RUN_TIME
    )


def mapping_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored page-company links for a new register release and return the added and removed links."""
    websites, register, raw = tables(
        spark, data_dir, "websites", "abr_data", "register_rows"
    )
    warehouse = dataset.create_empty_warehouse(spark)
    with warehouse.transaction() as txn:
        txn.replace(
            "links", join_pages_to_companies(websites, get_name_abn_pairs(register))
        )
    return merges.merge_links(
        warehouse, websites, register, clean_release(raw, RUN_TIME, "src_row")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the pages, register and mapping together, and return the mapping with an `is_new` flag."""
    websites, register, records, raw = tables(
        spark, data_dir, "websites", "abr_data", "warc_records", "register_rows"
    )
    warehouse = dataset.create_empty_warehouse(spark)
    with warehouse.transaction() as txn:
        pages = txn.replace(
            "websites",
            first_per_key(websites.filter("url is not null"), ["url"], ["website_id"]),
        )
        links = merges.build_name_links(
            pages.rows, txn.replace("abr_data", get_current_register(register)).rows
        )
        txn.replace(
            "mapping", links.withColumn("linked_at", lit(None).cast("timestamp_ntz"))
        )
    max_id = websites.agg(F.max("website_id")).first()[0]
    release = clean_release(raw, RUN_TIME, "src_row")
    mapping = merges.refresh_incrementally(
        warehouse, records, release, RUN_TIME, max_id or 0
    )
    return mapping.withColumn("is_new", isnotnull("linked_at")).drop("linked_at")


def database_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the register in a database schema where the mapping references it, then rebuild the models."""
    websites, register = tables(spark, data_dir, "websites", "abr_data")
    database = serving_database(spark, default_schema="companies")
    if not database.has_table("websites"):
        serving.create_linked_tables(database, websites, get_current_register(register))
    release = read_raw_register(spark, dataset.register_folder(spark, data_dir))
    return serving.refresh_database(database, clean_release(release, RUN_TIME))


def load_websites_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored pages to a database table that enforces constraints and generates IDs and load timestamps."""
    websites = table(spark, data_dir, "websites")
    quarantine_dir = scratch_folder(spark, "quarantine")
    return serving.load_websites(
        websites, serving_database(spark), "websites", quarantine_dir
    )


def replace_register_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the database's register with a newly cleaned release and return the loaded table's control totals."""
    register, raw = tables(spark, data_dir, "abr_data", "register_rows")
    database = serving_database(spark)
    database.replace(register, "abr_data")
    release = clean_release(raw, RUN_TIME, "src_row").drop("src_row")
    return serving.control_totals(
        serving.replace_register(release, database, "abr_data")
    )


def external_csv_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both base tables as CSV, register them as external tables, and profile the data read back."""
    database = dataset.create_empty_database(spark)
    output = scratch_folder(spark, "csv")

    def export_and_profile(name: str) -> DataFrame:
        export_csv_source(
            table(spark, data_dir, name),
            f"{database}.{name}",
            storage.join(output, name),
        )
        df = spark.table(f"{database}.{name}")
        is_string = col("column_name").isin(
            [column for column, dtype in df.dtypes if dtype == "string"]
        )
        return profile_columns(df, df.columns).select(
            lit(name).alias("table_name"),
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            when(is_string, col("n_chars")).alias("n_chars"),
        )

    return union_all(
        run_concurrently(
            lambda: export_and_profile("websites"),
            lambda: export_and_profile("abr_data"),
        )
    )


def serving_database(
    spark: SparkSession, default_schema: str | None = None
) -> Database:
    """Return the database set by spark.sitelink.jdbc.url and .schema. Other keys with that prefix are JDBC properties.

    If the URL is unset, a single-machine session falls back to a new in-memory Derby database. Other sessions
    must set it, because remote executors cannot reach an embedded database.
    """
    config_keys = (key for key in spark.conf.getAll if key.startswith(JDBC_SETTINGS))
    properties = {
        key.removeprefix(JDBC_SETTINGS): spark.conf.get(key) for key in config_keys
    }
    url = properties.pop("url", None)
    schema = properties.pop("schema", default_schema)
    if not url and not is_single_machine(spark):
        raise ValueError(
            f"set {JDBC_SETTINGS}url to a database that all executors can reach"
        )
    return Database(
        spark,
        url or f"jdbc:derby:memory:sitelink_{uuid.uuid4().hex};create=true",
        properties,
        schema,
    )
