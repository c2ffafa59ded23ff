"""Infer host ownership from exact company name matches.

A name shared by k hosts and m companies produces k x m links. These jobs avoid that fan-out by aggregating
companies into cohorts, or by using the name as an intermediate graph node between hosts and companies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from sitelink.functions.names import industry_key
from sitelink.functions.urls import host_of
from sitelink.linking.exact import (
    get_matched_companies,
    get_name_abn_pairs,
    with_link_count,
)
from sitelink.linking.rules import get_pages_with_host
from sitelink.operators.assignment import greedy_assignment
from sitelink.operators.cohorts import Cohorts
from sitelink.operators.components import connected_components
from sitelink.operators.joins import lookup
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize, tidily
from sitelink.operators.sizing import repartition_with_salting


@tidily
def host_owners(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Return the company linked to the most URLs on each host, and its `share` of the host's URLs.

    `n_winners` is the number of companies tied for first place. Ties are broken by the lowest ABN.
    """
    pages = get_pages_with_host(websites)
    vote_groups = (
        _count_host_votes(pages, _build_company_cohorts(pages, register))
        .groupBy("host", "votes")
        .agg(
            F.min("least_abn").alias("abn"),
            F.sum("n_abns").alias("n_winners"),
            F.sum("n_further").alias("n_abns"),
        )
    )
    winner = F.max(struct("votes", "abn", "n_winners"))
    host_winners = vote_groups.groupBy("host").agg(
        winner.alias("winner"), F.sum("n_abns").alias("n_abns")
    )
    hosts = pages.groupBy("host").agg(count_distinct("url").alias("n_pages"))
    return hosts.join(host_winners, "host", "left").selectExpr(
        "host",
        "winner.abn",
        "n_pages",
        "zeroifnull(n_abns) as n_candidates",
        "zeroifnull(winner.votes) / n_pages as share",
        "zeroifnull(winner.n_winners) as n_winners",
    )


@tidily
def inherited_links(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Link unmatched pages to their host's owner, if it is unique and linked to over half of the host's URLs."""
    owners = host_owners(websites, register).filter("share > 0.5 and n_winners = 1")
    pages = get_pages_with_host(websites.select("website_id", "url", "company_name"))
    pages_with_owner = lookup(pages, materialize(owners), "host", "inner")
    return (
        with_link_count(pages_with_owner, register)
        .filter("n_links = 0")
        .select("website_id", "abn", "share")
    )


@tidily
def official_sites(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Greedily match hosts to companies one-to-one, in descending order of linked URL count."""
    pages = get_pages_with_host(websites)
    cohorts = _build_company_cohorts(pages, register)
    bids = _count_host_votes(pages, cohorts).selectExpr(
        "host as bidder", "votes as weight", "cohort as pool", "abn as seat"
    )
    cohort_members = (
        cohorts.holdings.selectExpr("cohort as pool", "abn as seat").dropna().distinct()
    )
    return greedy_assignment(bids, cohort_members).toDF("host", "abn", "n_pages")


@tidily
def web_profiles(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Return each company's linked URL and host counts, main URL, most common industry and last extraction time."""
    cohorts = _build_company_cohorts(websites, register)
    host = host_of("url").alias("host")
    industry = industry_key("industry").alias("industry")
    links = cohorts.links(
        websites.select("company_name", "url", host, industry, "extracted_at")
    )

    industry_counts = (
        links.filter("industry is not null")
        .groupBy("cohort", "abn", "industry")
        .count()
    )
    cohort_counts = industry_counts.filter("abn is null").selectExpr(
        "cohort", "industry", "count as inherited"
    )
    metric_dfs = [
        cohorts.distinct_links(links.dropna(subset="url"), ["url"]).withColumn(
            "n_pages", lit(1)
        ),
        cohorts.distinct_links(links.dropna(subset="host"), ["host"]).withColumn(
            "n_hosts", lit(1)
        ),
        links.withColumn(
            "shortest", expr("if(url is null, null, struct(length(url), url))")
        ),
        lookup(industry_counts, cohort_counts, ["cohort", "industry"]).withColumn(
            "commonest", expr("struct(-count - zeroifnull(inherited), industry)")
        ),
    ]
    agg_funcs = {
        "n_pages": F.sum,
        "n_hosts": F.sum,
        "shortest": F.min,
        "commonest": F.min,
        "extracted_at": F.max,
    }
    summary = struct(
        *(agg_func(metric).alias(metric) for metric, agg_func in agg_funcs.items())
    )
    summaries = materialize(
        union_all(metric_dfs).groupBy("cohort", "abn").agg(summary.alias("summary"))
    )

    members = cohorts.holdings.select("abn", "cohort").dropna().distinct()
    by_cohort = lookup(
        members,
        summaries.filter("abn is null").selectExpr("cohort", "summary as shared"),
        "cohort",
    )
    by_abn = summaries.selectExpr("abn", "summary as own")
    return (
        register.select("abn")
        .dropna()
        .distinct()
        .join(by_cohort, "abn", "left")
        .join(by_abn, "abn", "left")
        .selectExpr(
            "abn",
            "zeroifnull(own.n_pages) + zeroifnull(shared.n_pages) as n_pages",
            "zeroifnull(own.n_hosts) + zeroifnull(shared.n_hosts) as n_hosts",
            "least(own.shortest, shared.shortest).url as main_url",
            "least(own.commonest, shared.commonest).industry as industry",
            "greatest(own.extracted_at, shared.extracted_at) as last_extracted",
        )
    )


@tidily
def site_clusters(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Cluster linked hosts and companies by connected component."""
    companies = materialize(
        get_matched_companies(get_pages_with_host(websites), register)
    )
    host_titles = (
        get_pages_with_host(websites).select("host", "company_name").distinct()
    )
    host_titles = lookup(
        host_titles,
        companies.select("company_name").distinct(),
        "company_name",
        "left_semi",
    )
    edges = union_all(
        df.selectExpr(
            f"concat('{kind}:', {kind}) as src", "concat('name:', company_name) as dst"
        )
        for df, kind in ((host_titles, "host"), (companies, "abn"))
    )
    members = connected_components(repartition_with_salting(edges, "dst")).selectExpr(
        "substring_index(node, ':', 1) as node_kind",
        "substr(node, instr(node, ':') + 1) as node",
        "component",
    )
    members = members.filter("node_kind != 'name'")
    clusters = members.groupBy("component").agg(
        expr("min(if(node_kind = 'abn', node, null)) as cluster_abn"),
        expr("count_if(node_kind = 'host') as n_hosts"),
        expr("count_if(node_kind = 'abn') as n_abns"),
    )
    return lookup(members, clusters, "component", "inner").drop("component")


def _build_company_cohorts(pages: DataFrame, register: DataFrame) -> Cohorts:
    return Cohorts.form(get_name_abn_pairs(register), pages, "abn", "company_name")


def _count_host_votes(pages: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Count distinct URLs linking each `host` to a `cohort` (null `abn`), or to a company with additional links.

    Each row represents `n_abns` companies, whose lowest ABN is `least_abn`. `n_further` counts those not
    already counted in another row for the same host.
    """
    links = cohorts.distinct_links(
        cohorts.links(pages.select("company_name", "host", "url")), ["host", "url"]
    )
    vote_counts = materialize(
        links.groupBy("host", "cohort", "abn").agg(count("*").alias("votes"))
    )
    sizes = cohorts.holdings.groupBy("cohort").agg(
        count_distinct("abn").alias("n_abns"), F.min("abn").alias("least_abn")
    )
    cohort_votes = vote_counts.filter("abn is null")
    inherited_votes = cohort_votes.selectExpr("host", "cohort", "votes as inherited")
    abn_votes = lookup(
        vote_counts.filter("abn is not null"), inherited_votes, ["host", "cohort"]
    ).selectExpr(
        "host",
        "cohort",
        "abn",
        "votes + zeroifnull(inherited) as votes",
        "1L as n_abns",
        "abn as least_abn",
        "bigint(inherited is null) as n_further",
    )
    return abn_votes.unionByName(
        lookup(cohort_votes, sizes, "cohort", "inner").withColumn(
            "n_further", col("n_abns")
        )
    )
