"""Estimate the probability that a page belongs to a company from name and URL match features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    substring_index,
    transform,
    when,
    xxhash64,
)

from sitelink.functions.names import key_label, split_name_key, name_key
from sitelink.functions.text import short_id
from sitelink.functions.urls import host_label, host_of
from sitelink.learning.mixture import estimate_match_probabilities
from sitelink.learning.patterns import (
    PatternClassifier,
    assign_fold,
    encode_feature_bitmask,
)
from sitelink.linking.evaluation import PAIR_KEYS
from sitelink.linking.rules import find_longest_contained_keys, with_name_key
from sitelink.linking.tiers import ACTIVE_STATUS
from sitelink.operators.edit_distance import edit_distance_join
from sitelink.operators.joins import lookup
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import first_per_key, top_per_key, union_all
from sitelink.operators.scratch import materialize, materialize_all
from sitelink.register.cleaning import get_current_register

_MAX_EDIT_DISTANCE = 2
_MIN_FUZZY_MATCH_CHARS = 8
_MIN_PREFIX_CHARS = 4

# Page-company match features. `lead` is the first word of the company's name key, `opening` the first two.
TITLE_MATCH_FEATURES = {
    "title_is_name": "title = company_name and key is not null",
    "title_has_same_key": "title_key = key",
    "title_holds_key": "contains(concat(' ', title_key, ' '), concat(' ', key, ' '))",
    "title_is_near_key": f"length(key) >= {_MIN_FUZZY_MATCH_CHARS} and levenshtein(title_key, key, {_MAX_EDIT_DISTANCE}) >= 0",
    "title_holds_opening": "contains(concat(' ', title_key, ' '), concat(' ', opening, ' '))",
    "title_holds_lead": "contains(concat(' ', title_key, ' '), concat(' ', lead, ' '))",
}
HOST_MATCH_FEATURES = {
    "host_spells_key": "host_label = key_label",
    "host_begins_alike": (
        f"least(length(host_label), length(key_label)) >= {_MIN_PREFIX_CHARS}"
        " and (startswith(host_label, key_label) or startswith(key_label, host_label))"
    ),
    "host_holds_lead": "length(lead) >= 4 and contains(host_label, lower(lead))",
}
_TITLE_AGREES, _HOST_AGREES = (
    f"({' or '.join(names)})" for names in (TITLE_MATCH_FEATURES, HOST_MATCH_FEATURES)
)
_TITLE_OR_HOST_AGREES = f"({_TITLE_AGREES} or {_HOST_AGREES})"
CONTEXT_FEATURES = {
    "either_agrees": _TITLE_OR_HOST_AGREES,
    "both_agree": f"{_TITLE_AGREES} and {_HOST_AGREES}",
    "agrees_but_has_namesake": f"{_TITLE_OR_HOST_AGREES} and n_with_key > 1",
    "agrees_but_has_lookalike": f"{_TITLE_OR_HOST_AGREES} and n_with_lead > 1",
    "title_is_missing": "title_key is null",
    "company_is_active": "is_active",
}
FEATURES = (*TITLE_MATCH_FEATURES, *HOST_MATCH_FEATURES, *CONTEXT_FEATURES)


@dataclass(frozen=True)
class LinkEvidence:
    """The page and company attributes used to compute model features. Contains no review data."""

    pages: DataFrame
    companies: DataFrame

    @classmethod
    def gather(cls, websites: DataFrame, register: DataFrame) -> "LinkEvidence":
        """Build page and company attributes, using the latest register row for each company."""
        pages = websites.select(
            "website_id",
            col("company_name").alias("title"),
            name_key("company_name").alias("title_key"),
            host_label(host_of("url")).alias("host_label"),
        )
        companies = materialize(
            with_name_key(get_current_register(register)).select(
                "abn",
                "company_name",
                "key",
                key_label("key").alias("key_label"),
                substring_index("key", " ", 1).alias("lead"),
                substring_index("key", " ", 2).alias("opening"),
                col("business_status").eqNullSafe(ACTIVE_STATUS).alias("is_active"),
            )
        )
        with_counts = companies
        for column in ("key", "lead"):
            with_counts = lookup(
                with_counts,
                companies.groupBy(column).agg(count("*").alias(f"n_with_{column}")),
                column,
            )
        return cls(*materialize_all(pages, with_counts))

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add one column per match feature to pairs of `website_id` and `abn`."""
        return _with_match_features(
            lookup(pairs.join(self.pages, "website_id"), self.companies, "abn", "inner")
        )

    def compare_by_chance(self) -> DataFrame:
        """Like `compare`, but pair each page with a company sampled by hash from the full register."""
        companies = add_row_numbers(self.companies, ["abn"], "slot", start=0)
        company_index = pmod(xxhash64("website_id"), lit(max(companies.count(), 1)))
        return _with_match_features(
            self.pages.withColumn("slot", company_index).join(companies, "slot")
        )

    def patterns(self, pairs: DataFrame) -> DataFrame:
        """Add the feature bitmask (`pattern`) and the page's `fold`."""
        features = {name: expr(CONTEXT_FEATURES.get(name, name)) for name in FEATURES}
        return materialize(
            self.compare(pairs).select(
                *pairs.columns,
                encode_feature_bitmask(features),
                assign_fold("website_id"),
            )
        )


def train_link_model(
    evidence: LinkEvidence, labelled_pairs: DataFrame
) -> tuple[PatternClassifier, DataFrame]:
    """Return the trained model and the pairs with out-of-fold scores. Folds are grouped by page."""
    examples = evidence.patterns(labelled_pairs)
    model = PatternClassifier.fit(examples, len(FEATURES))
    return model, model.score(examples).select(*PAIR_KEYS, "label", "confidence_score")


def train_candidate_ranker(
    examples: DataFrame, candidates: DataFrame
) -> PatternClassifier:
    """Train on labelled pairs, adding the other candidates of pages with a known owner as hard negatives.

    Reviews rarely include near misses. Without these negatives, any matching feature would look decisive.
    """
    labelled = examples.filter("label is not null")
    negatives = candidates.join(
        labelled.filter("label"), "website_id", "left_semi"
    ).join(labelled, PAIR_KEYS, "left_anti")
    return PatternClassifier.fit(
        union_all([labelled, negatives.withColumn("label", lit(False))]), len(FEATURES)
    )


def score_links_unsupervised(evidence: LinkEvidence, pairs: DataFrame) -> DataFrame:
    """Score pairs by fitting a match/non-match mixture model to their title and host agreement levels."""

    def agreement_level(features: dict[str, str]) -> Column:
        levels = (
            when(col(name), len(features) - rank) for rank, name in enumerate(features)
        )
        return coalesce(*levels, lit(0))

    fields = {"title_level": TITLE_MATCH_FEATURES, "host_level": HOST_MATCH_FEATURES}
    level_columns = [
        agreement_level(features).alias(name) for name, features in fields.items()
    ]
    levels = union_all(
        comparisons.select(
            *PAIR_KEYS, lit(is_unrelated).alias("is_unrelated"), *level_columns
        )
        for comparisons, is_unrelated in (
            (evidence.compare(pairs), False),
            (evidence.compare_by_chance(), True),
        )
    )
    n_levels = {name: len(features) + 1 for name, features in fields.items()}
    return estimate_match_probabilities(materialize(levels), n_levels).select(
        *PAIR_KEYS, "confidence_score"
    )


def generate_candidate_links(evidence: LinkEvidence) -> DataFrame:
    """Generate candidate pairs by blocking against the full register.

    A company is a candidate if its name equals the title (raw or normalized), is within two edits of it, is the
    longest name it contains, or equals or is a prefix of the host label. It is also a candidate if the first one or
    two words of its name appear in the title or equal the host label.

    Companies in the same block are indistinguishable to the model if they agree on status and on whether their name
    key is unique. Each such group is represented by its lowest ABN, so a common name or first word yields a few
    candidates instead of being fully expanded or dropped.
    """
    companies = evidence.companies.filter("key is not null")
    by_name = companies.groupBy("company_name", "key", "is_active").agg(
        F.min("abn").alias("abn")
    )
    # Keep two spellings so that at least one differs from the raw title.
    by_key = top_per_key(by_name, ["key", "is_active"], ["abn"], 2, "spelling")
    by_label = companies.withColumn(
        "clue", explode(array("key_label", key_label("lead"), key_label("opening")))
    )
    by_label = by_label.groupBy(
        "clue", "is_active", expr("n_with_key > 1"), expr("clue = key_label")
    )
    by_full_label = companies.groupBy("key", "key_label", "is_active").agg(
        F.min("abn").alias("abn")
    )
    company_blocks = union_all(
        [
            by_name.selectExpr("'name' as kind", "company_name as clue", "abn"),
            by_key.selectExpr("'key' as kind", "key as clue", "abn"),
            by_label.agg(F.min("abn").alias("abn")).selectExpr(
                "'label' as kind", "clue", "abn"
            ),
            by_full_label.selectExpr("'prefix' as kind", "key_label as clue", "abn"),
        ]
    )

    titles = materialize(
        evidence.pages.selectExpr("title_key as key").dropna().distinct()
    )
    fuzzy_matches = edit_distance_join(
        titles,
        companies.select("key").filter(f"length(key) >= {_MIN_FUZZY_MATCH_CHARS}"),
        _MAX_EDIT_DISTANCE,
    )
    key_matches = find_longest_contained_keys(titles, companies).select("title", "key")
    key_matches = key_matches.union(
        fuzzy_matches.select(short_id(col("left")), "right")
    )
    pages = evidence.pages
    page_titles = pages.select("website_id", short_id(col("title_key")).alias("title"))
    bigrams = regexp_extract_all("title_key", lit("(?<![^ ])(?=([^ ]+ [^ ]+))"))
    ngram_labels = transform(concat(split_name_key("title_key"), bigrams), key_label)
    max_label_length = companies.agg(F.max(length("key_label"))).first()[0] or 0
    max_prefix_length = least(length("host_label"), lit(max_label_length))
    prefixes = transform(
        sequence(lit(_MIN_PREFIX_CHARS), max_prefix_length),
        lambda n: left("host_label", n),
    )
    pages_with_prefixes = pages.filter(
        isnotnull("host_label") & (max_prefix_length >= _MIN_PREFIX_CHARS)
    )
    page_blocks = union_all(
        df.select("website_id", lit(kind).alias("kind"), blocking_key.alias("clue"))
        for df, kind, blocking_key in (
            (pages, "name", col("title")),
            (pages, "key", col("title_key")),
            (lookup(page_titles, key_matches, "title", "inner"), "key", col("key")),
            (pages, "label", explode(array_distinct(ngram_labels))),
            (pages, "label", col("host_label")),
            (pages_with_prefixes, "prefix", explode(prefixes)),
        )
    )
    return (
        lookup(page_blocks, company_blocks, ["kind", "clue"], "inner")
        .select(*PAIR_KEYS)
        .distinct()
    )


def select_best_links(
    websites: DataFrame, scored_pairs: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return one row per page with its top-scoring company and score, or nulls if none reaches `min_score`."""
    above_threshold = scored_pairs.filter(col("confidence_score") >= min_score)
    best_links = first_per_key(
        above_threshold, ["website_id"], [desc("confidence_score"), "abn"]
    )
    return (
        websites.select("website_id")
        .join(best_links, "website_id", "left")
        .select(*PAIR_KEYS, "confidence_score")
    )


def _with_match_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            name: expr(sql)
            for name, sql in (TITLE_MATCH_FEATURES | HOST_MATCH_FEATURES).items()
        }
    )
