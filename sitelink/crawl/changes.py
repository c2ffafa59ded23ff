"""Change detection between crawls, page liveness and delivery reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from sitelink.operators.joins import lookup
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import first_per_key, union_all
from sitelink.operators.scratch import materialize
from sitelink.sources.crawl_index import DOMAIN, domain_entries, parse_index


def compute_churn_by_host(index_lines: DataFrame, domain: str = DOMAIN) -> DataFrame:
    """Count new, removed, unchanged and changed pages per crawl and host, relative to the previous crawl."""
    crawls = add_row_numbers(
        index_lines.select("crawl").distinct(), ["crawl"], "crawl_no"
    )
    # Each crawl is used in two comparisons: against the previous crawl, and as the baseline for the next.
    next_crawls = crawls.selectExpr("crawl_no - 1 as crawl_no", "crawl as successor")
    comparisons = crawls.join(next_crawls, "crawl_no", "left").selectExpr(
        "crawl",
        "array_compact(array(if(crawl_no > 1, crawl, null), successor)) as comparisons",
    )
    entries = domain_entries(index_lines, domain).filter("status = 200")
    pages = first_per_key(
        entries, ["crawl", "url"], [desc("captured_at"), desc("line_id")]
    )
    compared_pages = lookup(
        pages, materialize(comparisons), "crawl", "inner"
    ).withColumn("compared", explode("comparisons"))
    change_type = (
        when(bool_and(col("crawl") == col("compared")), "new")
        .when(count("*") == 1, "gone")
        .when((count("digest") == 2) & (F.min("digest") == F.max("digest")), "same")
        .otherwise("changed")
    )
    page_changes = compared_pages.groupBy("compared", "host", "url").agg(
        change_type.alias("outcome")
    )
    return page_changes.groupBy(col("compared").alias("crawl"), "host").agg(
        *(
            count_if(col("outcome") == name).alias(f"n_{name}")
            for name in ("new", "gone", "same", "changed")
        )
    )


def liveness(websites: DataFrame, index_lines: DataFrame) -> DataFrame:
    """Classify each stored page as 'live', 'moved', 'failing' or 'unseen' from its latest index entry."""
    entries = parse_index(index_lines).dropna(subset=["url", "captured_at", "status"])
    latest_entry = F.max(struct("captured_at", "line_id", "status"))
    url_stats = entries.groupBy("url").agg(
        count_distinct("crawl").alias("n_crawls"), latest_entry.alias("newest")
    )
    status = col("newest.status")
    return lookup(websites.select("website_id", "url"), url_stats, "url").select(
        "website_id",
        zeroifnull("n_crawls").alias("n_crawls"),
        col("newest.captured_at").alias("last_seen"),
        status.alias("last_status"),
        when(status.isNull(), "unseen")
        .when(status.between(200, 299), "live")
        .when(status.between(300, 399), "moved")
        .otherwise("failing")
        .alias("liveness"),
    )


def reconcile_deliveries(index_lines: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Count the URLs per archive that are both indexed and delivered, only indexed, or only delivered."""
    sources = [
        (parse_index(index_lines), True),
        *((responses, False) for responses in deliveries),
    ]
    file_urls = union_all(
        df.select("file_name", "url", lit(in_index).alias("in_index"))
        for df, in_index in sources
    )
    return (
        file_urls.filter("file_name != '' and url != ''")
        .groupBy("file_name", "url")
        .agg(
            bool_or("in_index").alias("indexed"),
            bool_or(~col("in_index")).alias("delivered"),
        )
        .groupBy("file_name")
        .agg(
            expr("count_if(indexed and delivered) as n_both"),
            expr("count_if(not delivered) as n_only_indexed"),
            expr("count_if(not indexed) as n_only_delivered"),
        )
    )
