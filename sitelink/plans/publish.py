"""Write-audit-publish: publish tables only after their constraints have been checked."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitelink import storage
from sitelink.linking.exact import build_scored_mapping
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize, scratch_scope
from sitelink.quality.table_checks import check_table_constraints
from sitelink.session import run_concurrently
from sitelink.sources.folders import overwrite_parquet
from sitelink.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Maps each table to the checked tables whose errors block it from being published.
DEPENDS_ON = {
    "websites": {"websites"},
    "abr_data": {"abr_data"},
    "stg_websites": {"websites"},
    "stg_abr": {"abr_data"},
    "website_abr_mapping": {"websites", "abr_data", "website_abr_mapping"},
}


def unstage_failed_tables(
    txn: Transaction, results_folder: str, *extra_results: DataFrame
) -> DataFrame:
    """Validate the staged tables, write the check results, and unstage tables with errors and their dependents."""
    constraint_results = check_table_constraints(
        *(txn.read(name) for name in ("websites", "abr_data", "website_abr_mapping"))
    )
    check_results = materialize(union_all([constraint_results, *extra_results]))
    failed_checks = check_results.filter("failures > 0").collect()
    for check in failed_checks:
        log.warning(
            "%s: %s has %d failures (%s)",
            check.table_name,
            check.check_name,
            check.failures,
            check.severity,
        )
    failed_tables = {
        check.table_name for check in failed_checks if check.severity == "error"
    }
    blocked_tables = [
        name
        for name, dependencies in DEPENDS_ON.items()
        if name in txn and dependencies & failed_tables
    ]
    write_result = overwrite_parquet(
        check_results.withColumn("published", ~col("table_name").isin(blocked_tables)),
        results_folder,
    )
    for name in blocked_tables:
        txn.keep_published(name)
    return write_result.rows


@scratch_scope()
def publish_tables(
    websites: DataFrame, register: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Stage both tables and their mapping, and publish those without errors. Returns the stored `verdicts`."""
    with warehouse.transaction() as txn:
        staged_websites, staged_register = run_concurrently(
            lambda: txn.replace("websites", websites),
            lambda: txn.replace("abr_data", register),
        )
        txn.replace(
            "website_abr_mapping",
            build_scored_mapping(staged_websites.rows, staged_register.rows),
        )
        return unstage_failed_tables(txn, storage.join(warehouse.folder, "verdicts"))
