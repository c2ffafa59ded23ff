"""Queries that check constraints and profile the data. Each check also persists its results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitelink.operators.rows import union_all
from sitelink.operators.scratch import scratch_folder
from sitelink.plans.checks import record_checks
from sitelink.quality import constraints, statistics
from sitelink.queries.dataset import table, tables
from sitelink.schemas import REGISTER_WIDTHS, WEBSITE_WIDTHS

PRIMARY_KEYS = {"websites": "website_id", "abr_data": "abn", "register_rows": "raw_abn"}


def unique_abn(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ABNs in the stored register."""
    duplicates = constraints.find_duplicate_keys(
        table(spark, data_dir, "abr_data"), ["abn"]
    )
    return _record_violations(spark, {"abr_data": duplicates}).drop("table_name")


def check_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the one-row summary of the ABN uniqueness check, to gate a scheduled run."""
    return constraints.summarize_violations(
        constraints.find_duplicate_keys(table(spark, data_dir, "abr_data"), ["abn"])
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List websites with a null URL and register rows with a null company name."""
    violations = {
        name: constraints.not_null_violations(
            table(spark, data_dir, name), column
        ).selectExpr(
            f"'{column}' as column_name", f"string({PRIMARY_KEYS[name]}) as row_key"
        )
        for name, column in (("websites", "url"), ("abr_data", "company_name"))
    }
    return _record_violations(spark, violations)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate website URLs, and page-company pairs that were proposed more than once."""
    keys = {"websites": ["url"], "link_reviews": ["website_id", "abn"]}
    violations = {
        name: constraints.unique_violations(table(spark, data_dir, name), keys[name])
        for name in keys
    }
    return _record_violations(spark, violations).select(
        "table_name", "url", "website_id", "abn", "n_rows"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate primary keys in the stored tables and in the incoming release."""
    violations = {
        name: constraints.primary_key_violations(table(spark, data_dir, name), key)
        for name, key in PRIMARY_KEYS.items()
    }
    return _record_violations(spark, violations)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List proposed links that reference a website ID or ABN missing from the parent table."""
    reviews, websites, register = tables(
        spark, data_dir, "link_reviews", "websites", "abr_data"
    )
    violations = {
        column: constraints.foreign_key_violations(reviews, column, parent).selectExpr(
            "review_id", f"string({column}) as missing_value"
        )
        for column, parent in (("website_id", websites), ("abn", register))
    }
    return _record_violations(spark, violations, "column_name").select(
        "review_id", "column_name", "missing_value"
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that are too long for their database columns."""
    violations = {
        name: constraints.length_violations(
            table(spark, data_dir, name), widths
        ).selectExpr(
            "column_name",
            f"string({PRIMARY_KEYS[name]}) as row_key",
            "n_chars",
            "max_chars",
        )
        for name, widths in (
            ("websites", WEBSITE_WIDTHS),
            ("abr_data", REGISTER_WIDTHS),
        )
    }
    return _record_violations(spark, violations)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of page extraction and register cleaning."""
    records, raw = tables(spark, data_dir, "warc_records", "register_rows")
    return statistics.crawl_stage_counts(records).union(
        statistics.register_stage_counts(raw)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length quantiles of URLs, names and industries for sizing database columns."""
    return union_all(
        statistics.length_quantiles(table(spark, data_dir, name), columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in (
            ("websites", list(WEBSITE_WIDTHS)),
            ("abr_data", ["company_name"]),
        )
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page titles and ABNs frequent enough to be boilerplate or placeholders."""
    websites, raw = tables(spark, data_dir, "websites", "register_rows")
    return statistics.frequent_values(websites, "company_name").union(
        statistics.frequent_values(raw, "raw_abn")
    )


def _record_violations(
    spark: SparkSession, violations: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    return record_checks(violations, label, scratch_folder(spark, "checks"))
