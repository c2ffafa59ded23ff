"""Link pages to register rows by exact match on company name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from sitelink.functions.abn import numeric_abn
from sitelink.operators.joins import fanout_join, lookup
from sitelink.operators.numbering import row_number_from_ranges, assign_range_ids
from sitelink.operators.rows import ascending, union_all
from sitelink.operators.scratch import materialize
from sitelink.register.cleaning import get_current_register
from sitelink.session import run_concurrently

MATCHED_SCORE = 1.0
UNMATCHED_SCORE = 0.8


def confidence_score(is_matched: Column) -> Column:
    """Return `MATCHED_SCORE` if a company was found, otherwise `UNMATCHED_SCORE`."""
    return (
        when(is_matched, MATCHED_SCORE)
        .otherwise(UNMATCHED_SCORE)
        .alias("confidence_score")
    )


def score_exact_matches(
    pages: DataFrame, register: DataFrame, match_blank: bool = True
) -> DataFrame:
    """Left join pages to the register on company name, adding `abn` and a confidence score.

    Matching is case- and whitespace-sensitive, and null never matches. A blank title matches every register row
    whose missing name was filled with '', which causes fan-out on real data; `match_blank=False` prevents that.
    """
    names = _get_matchable_names(register, match_blank).withColumn(
        "is_matched", lit(True)
    )
    pairs = fanout_join(pages, names, "company_name", "left")
    return pairs.select(*pages.columns, "abn", confidence_score(col("is_matched")))


def build_scored_mapping(
    websites: DataFrame, register: DataFrame, match_blank: bool = True
) -> DataFrame:
    """Build the mapping table of scored pairs, with consecutive ids ordered by `website_id`, then `abn`.

    Range offsets are derived from the register's row counts per name, so the pairs are computed only once.
    """
    pages = websites.select("website_id", "company_name")

    def compute_ranges() -> tuple[Column, dict[int, int]]:
        range_id = assign_range_ids(pages, "website_id")
        match_counts = lookup(
            pages,
            _get_matchable_names(register, match_blank).groupBy("company_name").count(),
            "company_name",
        )
        return range_id, dict(
            match_counts.groupBy(range_id)
            .agg(F.sum(coalesce("count", lit(1))))
            .collect()
        )

    pairs, (range_id, range_sizes) = run_concurrently(
        lambda: score_exact_matches(pages, register, match_blank), compute_ranges
    )
    mapping_id = row_number_from_ranges(
        col("range_no"), range_sizes, ascending("website_id", "abn")
    ).alias("mapping_id")
    return pairs.withColumn("range_no", range_id).select(
        mapping_id, "website_id", "abn", "confidence_score"
    )


def get_name_abn_pairs(register: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-blank `company_name` and non-null `abn`."""
    return (
        register.filter("company_name != '' and abn is not null")
        .select("company_name", "abn")
        .distinct()
    )


def get_matched_companies(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Return the name-ABN pairs whose name matches at least one page."""
    return lookup(
        get_name_abn_pairs(register),
        websites.select("company_name").distinct(),
        "company_name",
        "left_semi",
    )


def join_pages_to_companies(websites: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each `website_id` to every row of `companies` with the same company name."""
    return fanout_join(
        websites.select("website_id", "company_name"), companies, "company_name"
    ).drop("company_name")


def with_link_count(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Add `n_links`, the number of companies matching each page's name, without generating the pairs."""
    counts = (
        get_name_abn_pairs(register)
        .groupBy("company_name")
        .agg(count("*").alias("n_links"))
    )
    return lookup(websites, counts, "company_name").fillna(0, ["n_links"])


def build_url_mapping(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Build the compact mapping of distinct `url` and numeric `abn` pairs."""
    pages = websites.filter("url is not null").select("url", "company_name").distinct()
    companies = get_name_abn_pairs(register.withColumn("abn", numeric_abn(col("abn"))))
    return fanout_join(pages, companies, "company_name").select("url", "abn").distinct()


def enrich_pages(websites: DataFrame, register: DataFrame) -> DataFrame:
    """Left join each page to the current details of every company with the same name."""
    pages = websites.select("website_id", "url", "company_name", "industry")
    companies = (
        get_current_register(register).filter("company_name != ''").drop("updated_at")
    )
    detail_columns = ("abn", "business_status", "entity_type", "postcode")
    return fanout_join(pages, companies, "company_name", "left").select(
        *pages.columns, *detail_columns
    )


def link_changes(
    websites: DataFrame, old_register: DataFrame, new_register: DataFrame
) -> DataFrame:
    """Return the links that a new register adds or removes, with the `reason`.

    The registers are diffed first, so only changed name-ABN pairs are joined to the pages.
    """
    versions = union_all(
        register.filter("abn is not null").select(
            "company_name", "abn", lit(is_new).alias("is_new")
        )
        for register, is_new in ((old_register, False), (new_register, True))
    )
    name_abn_pairs = materialize(
        versions.groupBy("company_name", "abn").agg(
            bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")
        )
    )
    reason = (
        when(~bool_or("in_old"), "new_abn")
        .when(~bool_or("in_new"), "dropped_abn")
        .otherwise("renamed")
    )
    changes = name_abn_pairs.filter(
        "company_name != '' and in_old != in_new"
    ).selectExpr("company_name", "abn", "if(in_new, 'added', 'removed') as change")
    return join_pages_to_companies(
        websites,
        lookup(
            changes, name_abn_pairs.groupBy("abn").agg(reason.alias("reason")), "abn"
        ),
    )


def _get_matchable_names(register: DataFrame, match_blank: bool) -> DataFrame:
    names = register.select("company_name", "abn")
    return names if match_blank else names.filter("company_name != ''")
