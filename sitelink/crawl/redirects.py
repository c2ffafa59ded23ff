"""Resolve redirect chains and detect moved hosts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, when

from sitelink.crawl.pages import get_latest_captures, responses
from sitelink.functions.urls import resolve_redirect_location, host_of
from sitelink.operators.chains import resolve_chains
from sitelink.operators.joins import lookup
from sitelink.operators.rows import first_per_key
from sitelink.operators.scratch import materialize

REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def redirect_destinations(records: DataFrame) -> DataFrame:
    """Resolve the final destination of each URL whose latest response is a redirect, with no hop limit.

    The `outcome` is 'resolved', 'uncrawled' if the final target has no response, or 'loop'.
    """
    location = col("http_location")
    is_redirect = col("http_status").isin(*REDIRECT_STATUSES) & (location != "")
    target = when(is_redirect, resolve_redirect_location(col("url"), location))
    latest_captures = get_latest_captures(responses(records).filter("url != ''"))
    pages = materialize(
        latest_captures.select("url", "http_status", target.alias("target"))
    )

    chains = resolve_chains(
        pages.filter("target is not null").selectExpr("url as node", "target")
    )
    target_statuses = pages.selectExpr(
        "url as target", "http_status", "true as is_crawled"
    )
    return lookup(chains, target_statuses, "target").selectExpr(
        "node as url",
        "case when target is null then 'loop' when is_crawled then 'resolved' else 'uncrawled' end as outcome",
        "target as final_url",
        "int(hops) as hops",
        "http_status as final_status",
    )


def find_moved_hosts(records: DataFrame) -> DataFrame:
    """Map each `old_host` with cross-host redirects to its most frequent final destination, `new_host`.

    Of the host's `n_urls` captured URLs, `n_moved` resolve there. Loops are excluded; ties go to the lowest host name.
    """
    host_pairs = (
        redirect_destinations(records)
        .select(host_of("url"), host_of("final_url"))
        .toDF("old_host", "new_host")
    )
    move_counts = (
        host_pairs.filter("old_host != new_host")
        .groupBy("old_host", "new_host")
        .agg(count("*").alias("n_moved"))
    )
    url_counts = (
        responses(records)
        .groupBy(host_of("url").alias("old_host"))
        .agg(count_distinct("url").alias("n_urls"))
    )
    top_destinations = first_per_key(
        move_counts, ["old_host"], [desc("n_moved"), "new_host"]
    )
    return top_destinations.join(url_counts, "old_host").select(
        "old_host", "new_host", "n_urls", "n_moved"
    )
