"""Merge a new crawl or register release into existing tables.

Each merge joins the existing table with the new input once and writes the result as the table's next version.
Merges are idempotent: reapplying the same input changes no stored value.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from sitelink.crawl.pages import accepted, extract_pages, get_latest_captures, rejected
from sitelink.functions.dates import load_time
from sitelink.linking.exact import link_changes, score_exact_matches
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.scratch import materialize, scratch_scope
from sitelink.quality.constraints import find_duplicate_keys, summarize_violations
from sitelink.register.cleaning import ATTRIBUTE_COLUMNS
from sitelink.schemas import ABR_DATA, WEBSITES
from sitelink.session import run_concurrently
from sitelink.sources.warehouse import Warehouse

MAPPING_SCHEMA = "website_id bigint, url string, abn string, confidence_score double, linked_at timestamp_ntz"


@scratch_scope()
def merge_pages(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime, last_used_id: int = 0
) -> DataFrame:
    """Upsert pages, one per URL, into `websites`. Records and returns the upserted rows with the `action` taken.

    Existing URLs keep their ID. New ones are assigned IDs in URL order, starting above both the highest stored ID
    and `last_used_id`, which prevents the IDs of deleted rows from being reused.
    """
    with warehouse.transaction() as txn:
        merged = _merge_pages(
            txn.read("websites", WEBSITES), pages, run_time, last_used_id
        )
        txn.replace("websites", merged.drop("action"))
        return txn.append("website_changes", merged.filter("action != 'kept'")).rows


def merge_release(
    warehouse: Warehouse, release: DataFrame, run_time: datetime
) -> DataFrame:
    """Sync `abr_data` to a full, cleaned release, preserving existing postcodes. Returns each ABN's `action`."""
    with warehouse.transaction() as txn:
        merged = materialize(
            _merge_register(txn.read("abr_data", ABR_DATA), release, run_time)
        )
        changes = merged.filter("action != 'unchanged'")
        txn.append(
            "register_changes", changes.withColumn("changed_at", load_time(run_time))
        )
        txn.replace("abr_data", merged.filter("action != 'deleted'").drop("action"))
        return merged


@scratch_scope()
def merge_links(
    warehouse: Warehouse,
    websites: DataFrame,
    old_register: DataFrame,
    new_register: DataFrame,
) -> DataFrame:
    """Update `links`, which was built from the old register, to match the new register. Returns the changes."""
    join_keys = ["website_id", "abn"]
    with warehouse.transaction() as txn:
        changes = txn.append(
            "link_changes", link_changes(websites, old_register, new_register)
        ).rows
        unchanged = txn.read("links", "website_id bigint, abn string").join(
            changes, join_keys, "left_anti"
        )
        txn.replace(
            "links",
            unchanged.union(changes.filter("change = 'added'").select(*join_keys)),
        )
        return changes


@scratch_scope()
def refresh_incrementally(
    warehouse: Warehouse,
    records: DataFrame,
    release: DataFrame,
    run_time: datetime,
    last_used_id: int = 0,
) -> DataFrame:
    """Apply new crawl records and a cleaned release to `websites`, `abr_data` and `mapping` in one commit.

    Writes rejected pages to `quarantine` and the ABN uniqueness check result to `verdicts`. Returns the mapping,
    where `linked_at` is the time of the run that first produced each row.
    """
    with warehouse.transaction() as txn:
        extracted = materialize(extract_pages(records))
        incoming_pages = get_latest_captures(accepted(extracted))
        merged_pages = _merge_pages(
            txn.read("websites", WEBSITES), incoming_pages, run_time, last_used_id
        )
        merged_register = _merge_register(
            txn.read("abr_data", ABR_DATA), release, run_time
        )
        websites, register, _ = run_concurrently(
            lambda: txn.replace("websites", merged_pages.drop("action")).rows,
            lambda: txn.replace(
                "abr_data", merged_register.filter("action != 'deleted'").drop("action")
            ).rows,
            lambda: txn.replace("quarantine", rejected(extracted, "record_id")),
        )
        join_key = struct("website_id", "abn").alias("pair")
        existing_links = txn.read("mapping", MAPPING_SCHEMA).select(
            join_key, struct("linked_at").alias("earlier")
        )
        links = (
            build_name_links(websites, register)
            .select("*", join_key)
            .join(existing_links, "pair", "left")
        )
        linked_at = when(isnull("earlier"), load_time(run_time)).otherwise(
            col("earlier.linked_at")
        )
        unique_abn_result = summarize_violations(
            find_duplicate_keys(register, ["abn"]),
            table_name="abr_data",
            check_name="unique_abn",
        )
        txn.replace("verdicts", unique_abn_result)
        return txn.replace(
            "mapping", links.withColumn("linked_at", linked_at).drop("pair", "earlier")
        ).rows


def build_name_links(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Build the incremental `mapping`: link pages to all companies with the same non-blank name, keeping unmatched pages."""
    pages = websites.select("website_id", "url", "company_name")
    return score_exact_matches(pages, register, match_blank=False).drop("company_name")


def _merge_pages(
    existing: DataFrame, pages: DataFrame, run_time: datetime, last_used_id: int
) -> DataFrame:
    before = struct("company_name", "industry", "crawl_date", "extracted_at").alias(
        "before"
    )
    date_columns = col("captured_at").cast("date").alias("crawl_date"), load_time(
        run_time
    ).alias("extracted_at")
    after = struct("company_name", "industry", *date_columns).alias("after")
    action = expr(
        "case when after is null then 'kept' when before is null then 'inserted'"
        " when before.company_name <=> after.company_name and before.industry <=> after.industry then 'confirmed'"
        " else 'updated' end"
    )
    joined = existing.select("url", "website_id", before).join(
        pages.select("url", after), "url", "full"
    )
    merged = joined.select(
        "website_id",
        "url",
        coalesce("after", "before").alias("page"),
        action.alias("action"),
    )
    merged = materialize(merged.select("website_id", "url", "page.*", "action"))
    max_id = existing.agg(greatest(F.max("website_id"), lit(last_used_id))).first()[0]
    new_pages = merged.filter("website_id is null").drop("website_id")
    return merged.filter("website_id is not null").union(
        add_row_numbers(new_pages, ["url"], "website_id", max_id + 1)
    )


def _merge_register(
    existing: DataFrame, release: DataFrame, run_time: datetime
) -> DataFrame:
    before = existing.withColumn("before", struct(*ATTRIBUTE_COLUMNS))
    after = release.filter("abn is not null").select(
        "abn", struct(*ATTRIBUTE_COLUMNS).alias("after")
    )
    action = expr(
        "case when before is null then 'inserted' when after is null then 'deleted'"
        " when before = after then 'unchanged' else 'updated' end"
    )
    is_upserted = action.isin("inserted", "updated")
    return before.join(after, "abn", "full").select(
        "abn",
        *(coalesce("after", "before")[name].alias(name) for name in ATTRIBUTE_COLUMNS),
        "postcode",
        when(is_upserted, load_time(run_time))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
        action.alias("action"),
    )
