"""Evaluate the matching rules: accuracy against manual reviews, review sampling and match rate estimates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from sitelink.crawl.pages import extract_pages, filter_responses_by_url
from sitelink.functions.text import short_id
from sitelink.linking.exact import with_link_count
from sitelink.linking.rules import (
    get_key_abn_pairs,
    find_longest_contained_keys,
    with_name_key,
)
from sitelink.linking.similarity import by_closest_name
from sitelink.linking.tiers import strongest_links
from sitelink.operators.joins import lookup, with_exists_flag
from sitelink.operators.rows import top_per_key, union_all
from sitelink.operators.scratch import materialize, materialize_all, tidily
from sitelink.session import run_concurrently

PAIR_KEYS = ["website_id", "abn"]

# A proportion estimated from this many pages has a standard error of at most 0.005.
RATE_SAMPLE_PAGES = 10_000


def get_proposed_pairs(
    reviews: DataFrame, websites: DataFrame, register: DataFrame
) -> DataFrame:
    """Return the distinct proposed links whose page and company both exist, without reading review labels."""
    return _filter_existing_pairs(
        reviews.select(*PAIR_KEYS).distinct(), websites, register
    )


def get_labelled_pairs(
    reviews: DataFrame, websites: DataFrame, register: DataFrame
) -> DataFrame:
    """Return the proposed links with their latest non-null `is_match` as `label`, or null if there is none."""
    review = when(
        col("is_match").isNotNull(), struct("reviewed_at", "review_id", "is_match")
    )
    return _filter_existing_pairs(
        reviews.groupBy(*PAIR_KEYS).agg(F.max(review)["is_match"].alias("label")),
        websites,
        register,
    )


@tidily
def rule_accuracy(
    reviews: DataFrame, websites: DataFrame, register: DataFrame
) -> DataFrame:
    """Compute each matching rule's confusion counts, precision and recall over the reviewed links.

    Rules match each page independently, so they run against the full register but only the reviewed pages.
    Rules that return many companies per page are evaluated on the reviewed company only.
    """
    reviewed_pairs = get_labelled_pairs(reviews, websites, register).filter(
        "label is not null"
    )
    ground_truth, keys = materialize_all(reviewed_pairs, get_key_abn_pairs(register))
    pages = materialize(
        websites.join(
            ground_truth.select("website_id").distinct(), "website_id", "left_semi"
        )
    )
    pairs = materialize(
        with_name_key(
            lookup(
                ground_truth, pages.select("website_id", "company_name"), "website_id"
            )
        )
    )

    def match_by_containment() -> DataFrame:
        pair_titles = pairs.select(*PAIR_KEYS, short_id(col("key")).alias("title"))
        candidates = lookup(
            pair_titles, find_longest_contained_keys(pairs, keys), "title", "inner"
        )
        return (
            lookup(candidates, keys, ["key", "abn"], "left_semi")
            .select(*PAIR_KEYS)
            .distinct()
        )

    rules = {
        "website_abr_mapping": lambda: with_exists_flag(
            pairs, register, ["company_name", "abn"], "hit"
        ).filter("hit"),
        "normalized_name_mapping": lambda: lookup(
            pairs, keys, ["key", "abn"], "left_semi"
        ),
        "title_contains_name_mapping": match_by_containment,
        "fuzzy_name_mapping": lambda: by_closest_name(pages, register),
        "tiered_mapping": lambda: strongest_links(pages, register),
    }
    return materialize(
        compute_confusion_counts(
            dict(zip(rules, run_concurrently(*rules.values()))), ground_truth
        )
    )


def compute_confusion_counts(
    predictions: Mapping[str, DataFrame], ground_truth: DataFrame
) -> DataFrame:
    """Return one row of metrics per method. Links must be distinct; pairs without a `label` are ignored."""
    predicted = union_all(
        links.select(*PAIR_KEYS, lit(method).alias("method"))
        for method, links in predictions.items()
    )
    positive_counts = (
        predicted.join(ground_truth, PAIR_KEYS)
        .groupBy("method")
        .agg(
            expr("count_if(label) as true_pos"),
            expr("count_if(not label) as false_pos"),
        )
    )
    totals = ground_truth.selectExpr(
        "count_if(label) as n_true", "count_if(not label) as n_false"
    )
    methods = totals.withColumn("method", explode(lit(list(predictions))))
    return (
        methods.join(positive_counts, "method", "left")
        .fillna(0)
        .selectExpr(
            "method",
            "true_pos",
            "false_pos",
            "n_true - true_pos as false_neg",
            "n_false - false_pos as true_neg",
            "try_divide(true_pos, true_pos + false_pos) as precision_rate",
            "try_divide(true_pos, n_true) as recall_rate",
        )
    )


def sample_for_review(
    websites: DataFrame, register: DataFrame, n: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `n` pages per stratum (zero, one or multiple matches), each with its sampling `weight`.

    Pages are selected by a hash of their id, so the sample doesn't depend on row order.
    """
    stratum = expr(
        "case n_links when 0 then 'unmatched' when 1 then 'single' else 'ambiguous' end"
    )
    pages = with_link_count(
        websites.select("website_id", "url", "company_name"), register
    )
    pages = pages.select("website_id", stratum.alias("stratum"), "url", "company_name")
    weights = pages.groupBy("stratum").agg(
        greatest(count("*") / n, lit(1.0)).alias("weight")
    )
    sample = top_per_key(
        pages, ["stratum"], [xxhash64("website_id", lit(seed)), "website_id"], n, "draw"
    )
    return sample.join(weights, "stratum").select(*pages.columns, "weight")


def estimate_match_rate(
    records: DataFrame, register: DataFrame, n_sampled: int = RATE_SAMPLE_PAGES
) -> DataFrame:
    """Return, per crawl, the exact number of pages that pass the URL filter and their estimated match rate.

    Pages are counted from their headers alone. About `n_sampled` per crawl are then sampled by a hash of their
    id, so the estimate is deterministic and only the sample is parsed, regardless of crawl size.
    """
    filtered_responses = filter_responses_by_url(records)
    page_counts = materialize(
        filtered_responses.groupBy("crawl").agg(
            count_distinct("record_id").alias("n_pages")
        )
    )
    uniform_hash = xxhash64("record_id") / 2.0**64 + 0.5
    sample = lookup(filtered_responses, page_counts, "crawl", "inner").filter(
        uniform_hash * col("n_pages") <= n_sampled
    )
    names = register.filter("company_name != ''")
    pages = with_exists_flag(
        extract_pages(sample, "crawl"), names, "company_name", "is_match"
    )
    rates = pages.groupBy("crawl").agg(
        (count_if("is_match") / count("*")).alias("match_rate")
    )
    return page_counts.join(rates, "crawl", "left")


def _filter_existing_pairs(
    pairs: DataFrame, websites: DataFrame, register: DataFrame
) -> DataFrame:
    pairs_with_page = lookup(
        pairs, websites.select("website_id"), "website_id", "left_semi"
    )
    return lookup(
        pairs_with_page, register.select("abn").distinct(), "abn", "left_semi"
    )
