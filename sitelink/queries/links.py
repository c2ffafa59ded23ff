"""Queries that link pages or hosts to companies, one per matching strategy."""

from pyspark.sql import DataFrame, SparkSession

from sitelink.linking import exact, ownership, rules, similarity, tiers
from sitelink.linking.reports import normalize_pages
from sitelink.operators.scratch import scratch_folder
from sitelink.plans import sites
from sitelink.queries import dataset
from sitelink.queries.dataset import table, tables
from sitelink.register.entities import extract_aliases, build_name_history
from sitelink.sources.catalog import rebuild_table
from sitelink.sources.folders import overwrite_parquet


def normalize_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table with each page's host, normalized name and normalized industry."""
    pages = normalize_pages(table(spark, data_dir, "websites"))
    return rebuild_table(
        pages, f"{dataset.create_empty_database(spark)}.normalized_websites"
    )


def mapping_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mapping of distinct (URL, numeric ABN) pairs, excluding matches on blank names."""
    mapping = exact.build_url_mapping(*tables(spark, data_dir, "websites", "abr_data"))
    return rebuild_table(
        mapping, f"{dataset.create_empty_database(spark)}.mapping_by_url"
    )


def enriched_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich pages with company details by exact name match and write them partitioned by business status."""
    pages = exact.enrich_pages(*tables(spark, data_dir, "websites", "abr_data"))
    return overwrite_parquet(
        pages, scratch_folder(spark, "enriched_websites"), ["business_status"]
    ).rows


def normalized_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages to companies by name, ignoring case, punctuation and legal form."""
    return rules.match_by_name_key(*tables(spark, data_dir, "websites", "abr_data"))


def title_contains_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages whose title contains a registered name alongside other text, such as a section or greeting."""
    return rules.by_contained_name(*tables(spark, data_dir, "websites", "abr_data"))


def fuzzy_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each page to the closest registered name within an edit distance of 2, with a confidence score."""
    return similarity.by_closest_name(*tables(spark, data_dir, "websites", "abr_data"))


def weighted_word_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages to companies by IDF-weighted similarity of name tokens, ignoring token order."""
    return similarity.by_weighted_words(
        *tables(spark, data_dir, "websites", "abr_data")
    )


def host_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match hosts to companies by comparing the host label to the normalized name, ignoring page titles."""
    return rules.match_by_host_label(*tables(spark, data_dir, "websites", "abr_data"))


def page_abn_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages to companies by the ABNs mentioned in the page body."""
    return rules.match_by_abn_mention(
        *tables(spark, data_dir, "warc_records", "abr_data")
    )


def quoted_abn_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ABN mentioned on a page confirms or contradicts its name match, or adds a new match."""
    return rules.compare_abn_mentions_to_titles(
        *tables(spark, data_dir, "warc_records", "abr_data")
    )


def alias_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages to companies by trading name or former name."""
    websites, raw_register = tables(spark, data_dir, "websites", "register_rows")
    return rules.match_by_alias(
        websites, extract_aliases(raw_register, dataset.bulk_register(spark, data_dir))
    )


def name_as_of_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages to companies by name as of the date each page was seen, and include their latest names."""
    websites, raw_register = tables(spark, data_dir, "websites", "register_rows")
    return rules.match_by_name_as_of_date(websites, build_name_history(raw_register))


def tiered_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign at most one company to each page, using the highest-priority tier that produces a match."""
    links = tiers.strongest_links(*tables(spark, data_dir, "websites", "abr_data"))
    return rebuild_table(
        links, f"{dataset.create_empty_database(spark)}.tiered_mapping"
    )


def company_site_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tiered mapping, excluding directory sites, parked domains and error-only hosts."""
    inputs = tables(spark, data_dir, "websites", "abr_data", "warc_records")
    return sites.publish_company_sites(*inputs, scratch_folder(spark, "company-sites"))


def site_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose pages redirect to another host, and propagate their company links to the new host."""
    inputs = tables(spark, data_dir, "warc_records", "websites", "abr_data")
    return sites.publish_migrations(*inputs, scratch_folder(spark, "migrations"))


def host_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the company with the most name-matched pages for each host."""
    return ownership.host_owners(*tables(spark, data_dir, "websites", "abr_data")).drop(
        "n_winners"
    )


def host_inherited_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link pages with a missing or unmatched title to the company matched by a majority of their host's pages."""
    return ownership.inherited_links(*tables(spark, data_dir, "websites", "abr_data"))


def official_site_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign hosts to companies one-to-one, taking the strongest name matches first."""
    return ownership.official_sites(*tables(spark, data_dir, "websites", "abr_data"))


def company_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts and companies into connected components of the name-match graph."""
    return ownership.site_clusters(*tables(spark, data_dir, "websites", "abr_data"))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate registered names that could cause false matches."""
    return similarity.find_similar_names(table(spark, data_dir, "abr_data"))
