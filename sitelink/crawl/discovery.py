"""Link graph analysis: discover uncrawled hosts and rank hosts with PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    transform,
    when,
)

from sitelink.crawl.pages import get_latest_captures, responses, filter_responses_by_url
from sitelink.functions import markup
from sitelink.functions.text import stripped, utf8_text
from sitelink.functions.urls import host_of, in_domain
from sitelink.operators.page_rank import page_rank
from sitelink.operators.rows import with_columns_computed_once
from sitelink.operators.scratch import materialize, tidily
from sitelink.sources.crawl_index import DOMAIN, domain_entries

_LINKED_HOST_PATTERN = r"""(?i)href\s*+=\s*+["']?https?://([^/?#:"'\s<>]+)"""


def find_uncrawled_hosts(
    records: DataFrame, index_lines: DataFrame, domain: str = DOMAIN
) -> DataFrame:
    """Find seeds for the next crawl: hosts in a domain that are linked from other hosts but missing from the index."""
    linked_hosts = array_distinct(
        regexp_extract_all(utf8_text(col("payload")), lit(_LINKED_HOST_PATTERN))
    )
    links = (
        responses(records)
        .select(
            "url",
            host_of("url").alias("linking_host"),
            explode(linked_hosts).alias("host"),
        )
        .withColumn("host", lower("host"))
        .filter(in_domain("host", domain) & (col("host") != col("linking_host")))
    )
    hosts = links.groupBy("host").agg(
        count_distinct("linking_host").alias("n_linking_hosts"),
        count_distinct("url").alias("n_linking_pages"),
    )
    indexed_hosts = domain_entries(index_lines, domain).groupBy("host").count()
    return (
        hosts.join(indexed_hosts, "host", "left").filter("count is null").drop("count")
    )


@tidily
def ranked_hosts(records: DataFrame) -> DataFrame:
    """Compute the PageRank `score` and degrees (`n_in`, `n_out`) for the hosts of live pages and their links.

    Only the latest capture of each URL is used. Multiple links from one host to another count as one edge.
    """
    anchors = markup.extract_all_tags(utf8_text(col("payload")), "a")
    hrefs = array_compact(
        array_distinct(
            transform(anchors, lambda tag: markup.extract_attribute_value(tag, "href"))
        )
    )
    captures = with_columns_computed_once(
        filter_responses_by_url(records), hrefs=when(col("http_status") == 200, hrefs)
    )
    pages = get_latest_captures(captures).filter("http_status = 200")
    links = pages.select(
        host_of("url").alias("src"), explode_outer("hrefs").alias("href")
    ).dropna(subset="src")
    links = with_columns_computed_once(links, target=stripped(markup.unescaped("href")))
    dst = when(col("target").rlike(r"(?i)\Ahttps?://"), host_of("target"))
    edges = materialize(
        links.select("src", nullif(dst, col("src")).alias("dst")).distinct()
    )

    outgoing = edges.selectExpr(
        "src as node", "false as is_in", "dst is not null as is_out"
    )
    endpoints = outgoing.union(edges.dropna().selectExpr("dst", "true", "false"))
    degrees = endpoints.groupBy("node").agg(
        count_if("is_in").alias("n_in"), count_if("is_out").alias("n_out")
    )
    return page_rank(materialize(degrees), edges.dropna()).withColumnRenamed(
        "node", "host"
    )
