"""Fuzzy name matching. All three similarity joins are exact: no qualifying pair is missed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    length,
    log1p,
    sort_array,
)

from sitelink.functions.names import split_name_key
from sitelink.functions.text import short_id
from sitelink.linking.rules import get_keyed_names, get_keyed_pages, with_name_key
from sitelink.operators.cosine import cosine_join
from sitelink.operators.edit_distance import edit_distance_join
from sitelink.operators.jaccard import similar_trigram_pairs
from sitelink.operators.joins import fanout_join, lookup
from sitelink.operators.rows import first_per_key
from sitelink.operators.scratch import materialize_all


def by_closest_name(
    websites: DataFrame, register: DataFrame, max_edits: int = 2, min_chars: int = 8
) -> DataFrame:
    """Return the `abn`, edit `distance` and confidence score of each page's closest match within `max_edits`.

    Keys shorter than `min_chars` are excluded, since unrelated short keys are only a few edits apart.
    """
    has_min_length = length("key") >= min_chars
    pages, names = materialize_all(
        get_keyed_pages(websites).filter(has_min_length).drop("company_name"),
        with_name_key(register.filter("abn is not null"))
        .filter(has_min_length)
        .groupBy("key")
        .agg(F.min("abn").alias("abn")),
    )
    # Skip the fuzzy search for titles whose key already has an exact match.
    unmatched = (
        pages.select("key").distinct().join(names, "key", "left").filter("abn is null")
    )
    candidates = edit_distance_join(
        unmatched.select("key"), names.select("key"), max_edits
    )
    candidates = lookup(
        candidates, names.withColumnRenamed("key", "right"), "right", "inner"
    )
    closest_matches = first_per_key(
        candidates, ["left"], ["distance", "abn", "right"]
    ).selectExpr(
        "left as key",
        "abn",
        "distance",
        "1 - distance / greatest(length(left), length(right)) as confidence_score",
    )
    exact_matches = names.selectExpr(
        "key", "abn", "0 as distance", "1D as confidence_score"
    )
    return lookup(pages, exact_matches.union(closest_matches), "key", "inner").drop(
        "key"
    )


def by_weighted_words(
    websites: DataFrame, register: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Match pages to companies whose names have an IDF-weighted cosine `similarity` of at least `threshold`.

    Names are compared as word sets. A word that appears in d of the register's N names has weight
    ln(1 + N / d). Out-of-vocabulary words get the maximum weight (d = 1).
    """
    word_set = array_join(sort_array(array_distinct(split_name_key("key"))), " ").alias(
        "words"
    )
    pages, names = materialize_all(
        get_keyed_pages(websites).dropna().select("website_id", word_set),
        get_keyed_names(register).select("abn", word_set),
    )
    n_names = names.count()
    words = names.select(explode(split_name_key("words")).alias("word"))
    weights = words.groupBy("word").agg(log1p(n_names / count("*")).alias("weight"))
    pairs = cosine_join(
        pages.select("words"),
        names.select("words"),
        weights,
        math.log1p(n_names),
        threshold,
    )

    companies = names.select(short_id(col("words")).alias("right"), "abn").distinct()
    matches = (
        fanout_join(pairs, companies, "right")
        .groupBy("left", "abn")
        .agg(F.max("similarity").alias("similarity"))
    )
    return fanout_join(
        pages.select("website_id", short_id(col("words")).alias("left")),
        matches,
        "left",
    ).drop("left")


def find_similar_names(register: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return pairs of registered name keys with a trigram Jaccard `similarity` of at least `threshold`."""
    pairs = similar_trigram_pairs(with_name_key(register).select("key"), threshold)
    return pairs.selectExpr(
        "least(left, right) as key_a", "greatest(left, right) as key_b", "similarity"
    )
