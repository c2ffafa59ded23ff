"""Jobs that publish the tiered mapping by site, excluding non-company hosts and tracking site migrations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sitelink import storage
from sitelink.crawl.redirects import find_moved_hosts
from sitelink.functions.urls import host_of
from sitelink.linking.host_kinds import filter_company_pages, find_non_company_hosts
from sitelink.linking.tiers import strongest_links
from sitelink.operators.joins import lookup
from sitelink.operators.scratch import materialize, scratch_scope
from sitelink.sources.folders import overwrite_parquet


@scratch_scope()
def publish_company_sites(
    websites: DataFrame, register: DataFrame, records: DataFrame, output: str
) -> DataFrame:
    """Write `excluded_hosts` with each host's kind, then write and return the tiered `mapping` of remaining pages."""
    pages = websites.withColumn("host", host_of("url"))
    links = materialize(strongest_links(pages, register, "url", "host", "company_name"))
    excluded_hosts = overwrite_parquet(
        find_non_company_hosts(links, records), storage.join(output, "excluded_hosts")
    ).rows
    company_links = filter_company_pages(links, excluded_hosts).select(
        "website_id", "host", "abn", "tier", "n_candidates"
    )
    return overwrite_parquet(company_links, storage.join(output, "mapping")).rows


@scratch_scope()
def publish_migrations(
    records: DataFrame, websites: DataFrame, register: DataFrame, output: str
) -> DataFrame:
    """Write one row per moved host and company linked to its stored pages. Unmatched hosts get a null `abn`."""
    moved_hosts = materialize(find_moved_hosts(records))
    pages = materialize(
        lookup(
            websites.withColumn("old_host", host_of("url")),
            moved_hosts,
            "old_host",
            "left_semi",
        )
    )
    links = strongest_links(pages, register, "old_host").filter("abn is not null")
    migrations = moved_hosts.join(
        links.groupBy("old_host", "abn").agg(count("*").alias("n_pages")),
        "old_host",
        "left",
    )
    return overwrite_parquet(migrations.fillna(0, ["n_pages"]), output).rows
