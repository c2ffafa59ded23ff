"""Constraint checks for the three published tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from sitelink.operators.rows import union_all
from sitelink.quality import constraints
from sitelink.quality.constraints import is_too_long
from sitelink.schemas import MAPPING_WIDTHS, REGISTER_WIDTHS, WEBSITE_WIDTHS

# Violations in `websites` come from this pipeline and block publishing. The register is third-party data.
SEVERITY = {"websites": "error", "abr_data": "warn", "website_abr_mapping": "warn"}


def check_table_constraints(
    websites: DataFrame, register: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return one check result per table and constraint type, with its `severity`."""
    parents = {"abn": register, "website_id": websites}
    flagged_mapping, is_orphan = constraints.with_foreign_key_checks(mapping, parents)
    results = [
        _check_row_constraints(
            "websites",
            websites,
            "website_id",
            not_null=isnull("url"),
            max_length=is_too_long(WEBSITE_WIDTHS),
        ),
        _check_unique_constraint("websites", websites, "url"),
        _check_row_constraints(
            "abr_data",
            register,
            "abn",
            not_null=isnull("company_name"),
            max_length=is_too_long(REGISTER_WIDTHS),
        ),
        _check_row_constraints(
            "website_abr_mapping",
            flagged_mapping,
            "mapping_id",
            foreign_key=is_orphan,
            max_length=is_too_long(MAPPING_WIDTHS),
        ),
        _check_unique_constraint("website_abr_mapping", mapping, "website_id", "abn"),
    ]
    return union_all(results)


def _check_row_constraints(
    table: str, df: DataFrame, primary_key: str, **checks: Column
) -> DataFrame:
    """Check the primary key and row-level constraints in one pass. Each check is a predicate for invalid rows."""
    key_counts = df.groupBy(primary_key).agg(
        count("*").alias("n_rows"),
        *(count_if(is_invalid).alias(check) for check, is_invalid in checks.items()),
    )
    totals = key_counts.agg(
        count_if(isnull(primary_key) | (col("n_rows") > 1)).alias("primary_key"),
        *(zeroifnull(F.sum(check)).alias(check) for check in checks),
    )
    return totals.unpivot([], None, "check_name", "failures").select(
        lit(table).alias("table_name"),
        "check_name",
        lit(SEVERITY[table]).alias("severity"),
        *constraints.verdict_columns(col("failures")),
    )


def _check_unique_constraint(table: str, df: DataFrame, *keys: str) -> DataFrame:
    duplicates = constraints.unique_violations(df, keys)
    return constraints.summarize_violations(
        duplicates, table_name=table, check_name="unique", severity=SEVERITY[table]
    )
