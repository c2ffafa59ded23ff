"""Reporting queries for match coverage, match accuracy and company web presence."""

from pyspark.sql import DataFrame, SparkSession

from sitelink.crawl.discovery import ranked_hosts
from sitelink.crawl.pages import get_current_pages
from sitelink.linking import evaluation, reports
from sitelink.linking.host_kinds import host_kinds
from sitelink.linking.ownership import host_owners, web_profiles
from sitelink.queries.dataset import bulk_register, tables
from sitelink.register.entities import get_latest_addresses
from sitelink.session import run_concurrently


def company_web_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each registered company's web presence and industry, including companies with no website."""
    return web_profiles(*tables(spark, data_dir, "websites", "abr_data"))


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages matching zero, one or multiple companies, by load month and industry."""
    return reports.compute_match_coverage(
        *tables(spark, data_dir, "websites", "abr_data")
    )


def industry_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies with websites by location and by the industry that their pages declare."""
    websites, register = tables(spark, data_dir, "websites", "abr_data")
    return reports.count_industries_by_location(
        websites, register, get_latest_addresses(bulk_register(spark, data_dir))
    )


def inactive_companies_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose latest captures still show a deregistered company's name."""
    records, register = tables(spark, data_dir, "warc_records", "abr_data")
    return reports.find_deregistered_company_hosts(get_current_pages(records), register)


def name_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shared names that cause join fan-out in the mapping, including the blank name."""
    return reports.find_shared_names(*tables(spark, data_dir, "websites", "abr_data"))


def top_unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most common unmatched titles to guide improvements to name normalization."""
    return reports.get_top_unmatched_titles(
        *tables(spark, data_dir, "websites", "abr_data")
    )


def mapping_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each matching rule against manually reviewed links."""
    return evaluation.rule_accuracy(
        *tables(spark, data_dir, "link_reviews", "websites", "abr_data")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of unmatched, uniquely matched and ambiguous pages for manual review."""
    return evaluation.sample_for_review(
        *tables(spark, data_dir, "websites", "abr_data")
    )


def approx_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the page-to-company match rate per crawl without the cost of a full extraction."""
    return evaluation.estimate_match_rate(
        *tables(spark, data_dir, "warc_records", "abr_data")
    )


def non_company_host_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-company hosts: directory sites, parked domains and error-only hosts."""
    return host_kinds(*tables(spark, data_dir, "warc_records", "websites", "abr_data"))


def host_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by inbound links from other sites to prioritize unmatched hosts for review."""
    records, websites, register = tables(
        spark, data_dir, "warc_records", "websites", "abr_data"
    )
    host_ranks, owners = run_concurrently(
        lambda: ranked_hosts(records), lambda: host_owners(websites, register)
    )
    return host_ranks.join(owners, "host", "left").select(
        "host", "abn", "n_in", "n_out", "score"
    )
