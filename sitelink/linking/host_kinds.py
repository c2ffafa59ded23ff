"""Classify hosts as company sites, directories, parked domains or error-only hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    mode,
    when,
)

from sitelink.crawl.pages import extract_pages, responses
from sitelink.functions.abn import quoted_abns
from sitelink.functions.text import short_id, utf8_text
from sitelink.functions.urls import host_of
from sitelink.linking.rules import (
    get_pages_with_host,
    get_key_abn_pairs,
    find_longest_contained_keys,
    with_name_key,
)
from sitelink.operators.joins import fanout_join, lookup
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize, tidily

# Placeholder title phrases that registrars and hosting providers use for parked domains, normalized as name keys.
PARKING_PHRASES = (
    "COMING SOON",
    "DOMAIN FOR SALE",
    "DOMAIN IS FOR SALE",
    "DOMAIN PARKED",
    "PARKED DOMAIN",
    "UNDER CONSTRUCTION",
)

# A company site mentions its own name and perhaps a former name and a parent. A directory mentions many companies.
MIN_DIRECTORY_COMPANIES = 5
MIN_COMPANIES_FOR_EXCLUSION = 10
MIN_ERROR_SHARE = 0.9
MIN_PARKED_SHARE = 0.5


@tidily
def host_kinds(
    records: DataFrame, websites: DataFrame, register: DataFrame
) -> DataFrame:
    """Return one row per host with its `host_kind`: 'directory', 'error_only', 'parked' or 'company'.

    Supporting metrics are included. `n_companies` counts the registered companies named in titles or cited by
    ABN in pages, whichever is greater. `error_share` is computed over non-redirect pages, and `parked_share`
    over titled pages that are neither redirects nor errors.
    """
    records_with_abns = records.withColumn(
        "abns", quoted_abns(utf8_text(col("payload")))
    )
    captures = materialize(
        get_pages_with_host(
            extract_pages(records_with_abns, "http_status", "abns", url_marker="")
        )
    )
    page_counts = materialize(
        with_name_key(_count_pages_by_outcome(captures, get_pages_with_host(websites)))
    )

    is_parked = concat(lit(" "), "key", lit(" ")).rlike(
        f" (?:{'|'.join(PARKING_PHRASES)}) "
    )
    is_titled_content = expr("outcome = 'content' and key is not null")
    hosts = page_counts.groupBy("host").agg(
        F.sum("count").alias("n_pages"),
        _conditional_ratio(
            col("outcome") == "error", among=col("outcome") != "redirect"
        ).alias("error_share"),
        _conditional_ratio(is_parked, among=is_titled_content).alias("parked_share"),
    )
    kind = (
        when(col("n_companies") >= MIN_DIRECTORY_COMPANIES, "directory")
        .when(col("error_share") >= MIN_ERROR_SHARE, "error_only")
        .when(col("parked_share") >= MIN_PARKED_SHARE, "parked")
        .otherwise("company")
    )
    metrics = hosts.join(
        _count_companies_per_host(page_counts, captures, register), "host", "left"
    ).fillna(0)
    return metrics.select(
        "host",
        kind.alias("host_kind"),
        "n_pages",
        "n_companies",
        "error_share",
        "parked_share",
    )


def find_non_company_hosts(links: DataFrame, records: DataFrame) -> DataFrame:
    """Return the hosts in a tiered mapping that are clearly not company sites, with their `host_kind`.

    `host_kinds` flags hosts for review. This rule is stricter because it excludes pages automatically. It requires
    links to many companies, a parked-domain title on most pages, or multiple responses that are all errors.
    """
    is_parked = lower("company_name").contains("domain parked")
    hosts = (
        links.dropna(subset="host")
        .groupBy("host")
        .agg(
            count_distinct("abn").alias("n_abns"),
            (count_if(is_parked) / count("*")).alias("parked_share"),
        )
    )
    is_error_only = expr(
        "min(record_id) < max(record_id) and bool_and((http_status >= 400) is true) as only_fails"
    )
    outcomes = (
        responses(records).groupBy(host_of("url").alias("host")).agg(is_error_only)
    )
    kind = (
        when(col("n_abns") >= MIN_COMPANIES_FOR_EXCLUSION, "directory")
        .when(col("parked_share") > MIN_PARKED_SHARE, "parked")
        .when(col("only_fails"), "error_only")
    )
    return (
        hosts.join(outcomes, "host", "left")
        .select("host", kind.alias("host_kind"))
        .dropna()
    )


def filter_company_pages(websites: DataFrame, classified_hosts: DataFrame) -> DataFrame:
    """Return the pages eligible for linking, excluding those on hosts classified as non-company sites."""
    excluded_hosts = classified_hosts.filter("host_kind != 'company'").select("host")
    return lookup(
        websites.withColumn("host", host_of("url")), excluded_hosts, "host", "left_anti"
    ).select(*websites.columns)


def _conditional_ratio(condition: Column, among: Column) -> Column:
    return F.sum(when(among & condition, col("count"))) / F.sum(
        when(among, col("count"))
    )


def _count_pages_by_outcome(captures: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Count pages by host, title and outcome. Stored pages have no status, so impute their title's modal outcome."""
    outcome_sql = "case when http_status >= 400 then 'error' when http_status >= 300 then 'redirect' else 'content' end"
    capture_counts = captures.groupBy(
        "host", "company_name", expr(outcome_sql).alias("outcome")
    ).count()
    modal_outcomes = captures.groupBy("company_name").agg(
        mode(expr(outcome_sql), deterministic=True).alias("outcome")
    )
    imputed_counts = lookup(
        stored_pages.groupBy("host", "company_name").count(),
        modal_outcomes,
        "company_name",
    )
    return union_all([capture_counts, imputed_counts.fillna("content", ["outcome"])])


def _count_companies_per_host(
    pages: DataFrame, captures: DataFrame, register: DataFrame
) -> DataFrame:
    host_titles = pages.select("host", short_id(col("key")).alias("title"))
    name_matches = fanout_join(
        host_titles,
        find_longest_contained_keys(pages, materialize(get_key_abn_pairs(register))),
        "title",
    )
    host_abns = captures.select("host", explode("abns").alias("abn"))
    abn_matches = lookup(
        host_abns, register.select("abn").distinct(), "abn", "left_semi"
    )
    counts = union_all(
        matches.groupBy("host").agg(count_distinct(company_column).alias("n_companies"))
        for matches, company_column in ((name_matches, "key"), (abn_matches, "abn"))
    )
    return counts.groupBy("host").agg(F.max("n_companies").alias("n_companies"))
