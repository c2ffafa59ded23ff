"""Streaming jobs that link incoming pages to companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sitelink.crawl.pages import accepted, filter_responses_by_url, with_page_fields
from sitelink.linking.exact import (
    confidence_score,
    get_name_abn_pairs,
    score_exact_matches,
)
from sitelink.operators.joins import fanout_join
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize
from sitelink.sources.warehouse import Transaction, Warehouse
from sitelink.streaming.runner import StreamTarget

CAPTURE_LINKS_SCHEMA = (
    "record_id bigint, url string, abn string, confidence_score double"
)

_PAGES_SCHEMA = "website_id bigint, company_name string"
_NAME_ABN_SCHEMA = "company_name string, abn string"


def link_arriving_pages(
    records: DataFrame, target: StreamTarget, register: DataFrame
) -> StreamingQuery:
    """Match new pages against the register as of query start and append the links to `capture_links`."""
    name_abn_pairs = materialize(register.select("company_name", "abn").distinct())
    pages = accepted(with_page_fields(filter_responses_by_url(records))).select(
        "record_id", "url", "company_name"
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            "capture_links",
            score_exact_matches(batch_df, name_abn_pairs, match_blank=False).drop(
                "company_name"
            ),
        )

    return target.start_on_new_rows(pages, process_batch)


def maintain_mapping(
    websites: DataFrame, register: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Incrementally join `pages` to name/ABN pairs (`holders`) and append the `links`, for `read_latest_mapping`.

    Both sides of the join are stored in these tables, which are committed atomically. Each batch joins its new pages
    to all pairs and its new pairs to the existing pages, so each link is created once. Skewed company names are
    redistributed as needed in each batch.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        existing_pages = txn.read("pages", _PAGES_SCHEMA)
        batch_pairs = get_name_abn_pairs(batch_df)
        existing_pairs = txn.read("holders", _NAME_ABN_SCHEMA).join(
            batch_pairs, batch_pairs.columns, "left_semi"
        )
        new_pairs = txn.append(
            "holders",
            batch_pairs.join(existing_pairs, batch_pairs.columns, "left_anti"),
        ).rows
        new_pages = txn.append("pages", batch_df.filter("abn is null").drop("abn")).rows
        join_inputs = (txn.read("holders"), new_pages), (existing_pages, new_pairs)
        links = union_all(
            fanout_join(stored_df, new_df, "company_name")
            for stored_df, new_df in join_inputs
        )
        txn.append("links", links.select("website_id", "abn"))

    companies = register.filter("abn is not null").select("company_name", "abn")
    return target.start(
        union_all([websites.select("website_id", "company_name"), companies]),
        process_batch,
        "append",
    )


def read_latest_mapping(warehouse: Warehouse) -> DataFrame:
    """Return the mapping as of the latest batch: all links, plus one row for each unmatched page."""
    snapshot = warehouse.snapshot()
    links = snapshot.read("links", "website_id bigint, abn string")
    mapping = (
        snapshot.read("pages", _PAGES_SCHEMA)
        .select("website_id")
        .join(links, "website_id", "left")
    )
    return mapping.select("*", confidence_score(col("abn").isNotNull()))
