"""Coverage and diagnostic reports for exact name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    get,
    grouping_id,
    lit,
    struct,
    when,
    year,
)

from sitelink.functions.names import industry_key, name_key
from sitelink.functions.urls import host_of
from sitelink.linking.exact import get_name_abn_pairs, with_link_count
from sitelink.linking.rules import get_pages_with_host
from sitelink.operators.cohorts import Cohorts
from sitelink.operators.joins import fanout_join, lookup
from sitelink.operators.rows import top_per_key, union_all
from sitelink.operators.scratch import materialize

DEREGISTERED_STATUS = "DRGD"


def normalize_pages(websites: DataFrame) -> DataFrame:
    """Return the host, normalized name and normalized industry of each page."""
    return websites.select(
        "website_id",
        host_of("url").alias("host"),
        name_key("company_name").alias("name_key"),
        industry_key("industry").alias("industry_key"),
    )


def compute_match_coverage(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Count unmatched, single-match and ambiguous pages by load month and industry, including all subtotals."""
    pages = websites.select("company_name", "extracted_at", "industry")
    grouped = with_link_count(pages, register).groupBy(
        "extracted_at", "industry", expr("least(n_links, 2) as n_links")
    )
    month = format_string("%04d-%02d", year("extracted_at"), F.month("extracted_at"))
    grouped = grouped.count().withColumns(
        {
            "load_month": when(col("extracted_at").isNotNull(), month),
            "industry": industry_key("industry"),
        }
    )
    outcome_cols = ("n_unmatched", "n_single", "n_ambiguous")
    totals = grouped.cube("load_month", "industry").agg(
        get(
            lit(["both", "month", "industry", "total"]), grouping_id().cast("int")
        ).alias("grain"),
        F.sum("count").alias("n_pages"),
        *(
            expr(f"sum(if(n_links = {n}, count, 0)) as {name}")
            for n, name in enumerate(outcome_cols)
        ),
    )
    return totals.selectExpr(
        "grain",
        "load_month",
        "industry",
        "n_pages",
        *outcome_cols,
        "(n_single + n_ambiguous) / n_pages as match_rate",
    )


def count_industries_by_location(
    websites: DataFrame, register: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Count linked companies and pages by state, postcode and declared industry.

    Pages are pre-aggregated by name, and companies by cohort and location, so only the counts are joined.
    """
    location = ["state", "postcode"]
    industry = industry_key("industry").alias("industry")
    pages = materialize(
        websites.groupBy("company_name", industry).agg(count("*").alias("n_pages"))
    )
    cohorts = Cohorts.form(get_name_abn_pairs(register), pages, "abn", "company_name")
    company_addresses = materialize(lookup(cohorts.holdings, addresses, "abn"))
    companies = company_addresses.select("abn", "cohort", *location).distinct()

    links = cohorts.distinct_links(
        cohorts.links(pages.withColumn("industry", struct("industry"))), ["industry"]
    )
    links = materialize(links.select("industry.industry", "cohort", "abn"))
    by_cohort = companies.groupBy("cohort", *location).agg(
        count("*").alias("n_companies")
    )
    counts = [
        fanout_join(links.filter("abn is null"), by_cohort, "cohort"),
        lookup(links.drop("cohort"), companies, "abn", "inner").withColumn(
            "n_companies", lit(1)
        ),
        fanout_join(
            pages,
            company_addresses.select("company_name", *location).distinct(),
            "company_name",
        ),
    ]
    return (
        union_all(counts)
        .groupBy(*location, "industry")
        .agg(*(F.sum(n).alias(n) for n in ("n_companies", "n_pages")))
    )


def find_deregistered_company_hosts(
    current_pages: DataFrame, register: DataFrame
) -> DataFrame:
    """Return hosts with live pages (HTTP 200) whose name matches only deregistered companies."""
    names = (
        register.filter("company_name != ''")
        .groupBy("company_name")
        .agg(
            count_distinct("abn").alias("n_abns"),
            bool_and(col("business_status").eqNullSafe(DEREGISTERED_STATUS)).alias(
                "is_inactive"
            ),
        )
    )
    host_titles = (
        get_pages_with_host(current_pages.filter("http_status = 200"))
        .groupBy("host", "company_name")
        .agg(count("*").alias("n_pages"), F.max("captured_at").alias("last_seen"))
    )
    matches = lookup(host_titles, names.filter("is_inactive"), "company_name", "inner")
    return matches.select("host", "company_name", "n_pages", "n_abns", "last_seen")


def find_shared_names(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Return page names that match multiple register rows, with the number of mapping rows each produces."""
    pages = websites.groupBy("company_name").agg(count("*").alias("n_pages"))
    names = register.groupBy("company_name").agg(
        count("*").alias("n_register_rows"), count_distinct("abn").alias("n_abns")
    )
    shared_names = pages.join(names.filter("n_register_rows > 1"), "company_name")
    return shared_names.withColumn("n_pairs", col("n_pages") * col("n_register_rows"))


def get_top_unmatched_titles(
    websites: DataFrame, register: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top `n` titles with no exact match in the register, ranked by host count."""
    titles = (
        websites.filter("company_name is not null")
        .groupBy("company_name")
        .agg(
            count_distinct(host_of("url")).alias("n_hosts"), count("*").alias("n_pages")
        )
    )
    # Avoid an anti join: Spark may push it below the aggregation, where frequent titles would cause skew.
    unmatched = titles.join(
        register.groupBy("company_name").count(), "company_name", "left"
    ).filter("count is null")
    order = [desc("n_hosts"), desc("n_pages"), "company_name"]
    return top_per_key(unmatched, [], order, n, "position").select(
        "position", *titles.columns
    )
