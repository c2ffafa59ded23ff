"""Full refresh of the staging and mapping catalog tables from named source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitelink.linking.exact import build_scored_mapping
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import scratch_scope
from sitelink.quality.constraints import find_duplicate_keys, summarize_violations
from sitelink.session import run_concurrently
from sitelink.sources.catalog import rebuild_table


def rebuild_staging(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a source table in full so that downstream models read a consistent snapshot."""
    return rebuild_table(spark.table(source), target)


@scratch_scope()
def rebuild_mapping(
    spark: SparkSession, websites: str, register: str, target: str
) -> DataFrame:
    """Rebuild the scored, numbered mapping from the tables named by `websites` and `register`."""
    return rebuild_table(
        build_scored_mapping(spark.table(websites), spark.table(register)), target
    )


def build_models(
    spark: SparkSession, websites: str, register: str, database: str
) -> DataFrame:
    """Rebuild all three models in `database`, test that ABNs are unique, and write the `run_results`."""
    stg_websites = f"{database}.stg_websites"
    stg_abr = f"{database}.stg_abr"
    pages, companies = run_concurrently(
        lambda: rebuild_staging(spark, websites, stg_websites),
        lambda: rebuild_staging(spark, register, stg_abr),
    )
    mapping = rebuild_mapping(
        spark, stg_websites, stg_abr, f"{database}.website_abr_mapping"
    )

    models = {
        "stg_websites": pages,
        "stg_abr": companies,
        "website_abr_mapping": mapping,
    }
    row_counts = union_all(
        summarize_violations(df, node=node, kind="model") for node, df in models.items()
    )
    row_counts = row_counts.withColumns(
        {"should_warn": lit(False), "should_error": lit(False)}
    )
    test_result = summarize_violations(
        find_duplicate_keys(companies, ["abn"]), node="unique_abn", kind="test"
    )
    return rebuild_table(
        row_counts.union(test_result).withColumnRenamed("failures", "n_rows"),
        f"{database}.run_results",
    )
