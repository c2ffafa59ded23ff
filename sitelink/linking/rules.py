"""Matching rules for pages whose title does not exactly match a registered name.

Each rule matches on distinct names or keys and joins back to the pages last. A name shared by many pages and
companies therefore fans out only when the output requires those pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    size,
    substring_index,
)

from sitelink.crawl.pages import get_current_pages, filter_responses_by_url
from sitelink.functions.abn import quoted_abns
from sitelink.functions.names import key_label, split_name_key, name_key
from sitelink.functions.text import short_id, utf8_text
from sitelink.functions.urls import host_label, host_of
from sitelink.operators.joins import fanout_join, lookup, with_exists_flag
from sitelink.operators.rows import with_columns_computed_once
from sitelink.operators.scratch import materialize, materialize_all


def with_name_key(df: DataFrame) -> DataFrame:
    """Add a `key` column containing the normalized `company_name`."""
    return with_columns_computed_once(df, key=name_key("company_name"))


def get_keyed_pages(websites: DataFrame) -> DataFrame:
    """Return the `website_id`, `company_name` and name `key` of each page."""
    return with_name_key(websites.select("website_id", "company_name"))


def get_keyed_names(register: DataFrame) -> DataFrame:
    """Return distinct (`abn`, `company_name`) pairs with a non-null name `key`."""
    return with_name_key(
        register.select("abn", "company_name").dropna().distinct()
    ).filter("key is not null")


def get_key_abn_pairs(register: DataFrame) -> DataFrame:
    """Return distinct non-null (`key`, `abn`) pairs."""
    return with_name_key(register).select("key", "abn").dropna().distinct()


def get_pages_with_host(websites: DataFrame) -> DataFrame:
    """Add a `host` column parsed from the URL and drop pages without one."""
    return with_columns_computed_once(websites, host=host_of("url")).filter(
        "host is not null"
    )


def match_by_name_key(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Left join pages to companies on the name key and label each row with its `match_kind`."""
    companies = (
        get_keyed_names(register)
        .groupBy("key", "abn")
        .agg(collect_list("company_name").alias("spellings"))
    )
    case_sql = "case when abn is null then 'none' when array_contains(spellings, company_name) then 'exact'"
    pairs = fanout_join(get_keyed_pages(websites), companies, "key", "left")
    return pairs.selectExpr(
        "website_id", "abn", f"{case_sql} else 'normalized' end as match_kind"
    )


def find_longest_contained_keys(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Find the longest name keys of two or more words that appear as consecutive words in each title `key`.

    Returns `title` (the `short_id` of the title's key), the name's `key` and `n_words`. The bigram at each
    title position is first joined to the name prefixes to get the candidate lengths for that position,
    so the cost is linear in the title length. `names` is read twice and should be materialized.
    """
    n_words = size(split_name_key("key")).alias("n_words")
    prefixes = (
        names.select(substring_index("key", " ", 2).alias("opening"), n_words)
        .filter("n_words > 1")
        .distinct()
    )
    titles = materialize(
        titles.select("key").filter(col("key").contains(" ")).distinct()
    )
    titles = titles.select(
        short_id(col("key")).alias("title"), split_name_key("key").alias("words")
    )
    bigrams = titles.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) as place"
    ).selectExpr(
        "title", "place", "concat(words[place - 1], ' ', words[place]) as opening"
    )
    candidates = (
        lookup(bigrams, prefixes, "opening", "inner")
        .join(titles, "title")
        .filter("place + n_words - 1 <= size(words)")
        .selectExpr(
            "title", "n_words", "array_join(slice(words, place, n_words), ' ') as key"
        )
    )
    matches = lookup(candidates, names.select("key").distinct(), "key", "left_semi")
    rank = F.rank().over(Window.partitionBy("title").orderBy(desc("n_words")))
    return (
        matches.withColumn("rank", rank)
        .filter("rank = 1")
        .select("title", "key", "n_words")
        .distinct()
    )


def by_contained_name(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Match each page to the companies with the longest name contained in its title."""
    pages, names = materialize_all(
        get_keyed_pages(websites).drop("company_name"), get_key_abn_pairs(register)
    )
    matches = (
        fanout_join(find_longest_contained_keys(pages, names), names, "key")
        .drop("key")
        .distinct()
    )
    page_titles = pages.select("website_id", short_id(col("key")).alias("title"))
    return fanout_join(page_titles, matches, "title").select(
        "website_id", "abn", "n_words"
    )


def match_by_host_label(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Match host labels to company names, including each host's page count."""
    hosts = (
        get_pages_with_host(websites).groupBy("host").agg(count("*").alias("n_pages"))
    )
    labels = (
        with_name_key(register)
        .select(key_label("key").alias("label"), "abn")
        .dropna()
        .distinct()
    )
    return fanout_join(
        hosts.withColumn("label", host_label("host")), labels, "label"
    ).select("host", "abn", "n_pages")


def match_by_abn_mention(records: DataFrame, register: DataFrame) -> DataFrame:
    """Return the ABNs mentioned in each URL's captures, flagging those that exist in the register."""
    mentions = filter_responses_by_url(records).select(
        "record_id", "url", explode(quoted_abns(utf8_text(col("payload")))).alias("abn")
    )
    counts = mentions.groupBy("url", "abn").agg(
        count_distinct("record_id").alias("n_captures")
    )
    return with_exists_flag(counts, register, "abn", "in_register").select(
        *counts.columns, "in_register"
    )


def compare_abn_mentions_to_titles(
    records: DataFrame, register: DataFrame
) -> DataFrame:
    """Compare each registered ABN mentioned in a URL's latest capture with the title's name key matches.

    `verdict` is 'confirms' if the title's key matches that company, 'contradicts' if it matches only other
    companies, and 'adds' if it matches none. This validates name matching without manual review.
    """
    pages = get_current_pages(
        records.withColumn("abns", quoted_abns(utf8_text(col("payload"))))
    )
    mentions = with_name_key(pages).select(
        "url", "company_name", "key", explode("abns").alias("abn")
    )
    mentions, names = materialize_all(mentions, get_key_abn_pairs(register))
    mentions = lookup(mentions, register.select("abn").distinct(), "abn", "left_semi")
    flagged = with_exists_flag(
        with_exists_flag(mentions, names, ["key", "abn"], "holds"),
        names,
        "key",
        "is_held",
    )
    verdict_sql = "case when holds then 'confirms' when is_held then 'contradicts' else 'adds' end as verdict"
    return flagged.selectExpr("url", "company_name", "abn", verdict_sql)


def match_by_alias(websites: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match pages to company aliases on the name key, including the `alias_kind`."""
    alias_keys = with_name_key(aliases).select("key", "abn", "alias_kind").distinct()
    return fanout_join(
        get_keyed_pages(websites).drop("company_name"), alias_keys, "key"
    ).drop("key")


def match_by_name_as_of_date(websites: DataFrame, periods: DataFrame) -> DataFrame:
    """Match pages to company names as of the crawl or extraction date, including each company's latest name.

    Validity ranges are checked once per distinct name and date rather than once per page.
    """
    as_of_date = coalesce("crawl_date", col("extracted_at").cast("date"))
    pages = websites.filter("company_name != ''").select(
        "website_id", "company_name", as_of_date.alias("day")
    )
    periods = materialize(periods)
    latest_names = periods.filter("valid_to is null").selectExpr(
        "acn", "company_name as latest_name"
    )
    matches = fanout_join(
        pages.drop("website_id").distinct(), periods, "company_name"
    ).filter("valid_from <= day and (valid_to is null or day < valid_to)")
    return fanout_join(
        pages, lookup(matches, latest_names, "acn", "inner"), ["company_name", "day"]
    ).selectExpr(
        "website_id",
        "acn",
        "abn",
        "latest_name",
        "latest_name != company_name as renamed_since",
    )
