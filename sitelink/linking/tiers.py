"""Select one company per page using the highest-priority rule that matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    zeroifnull,
)

from sitelink.functions.names import key_label
from sitelink.functions.text import short_id
from sitelink.functions.urls import host_label, host_of
from sitelink.linking.rules import find_longest_contained_keys, with_name_key
from sitelink.operators.cohorts import Cohorts
from sitelink.operators.joins import lookup, with_exists_flag
from sitelink.operators.scratch import materialize, tidily

TIERS = ("exact", "normalized", "contained", "host")
ACTIVE_STATUS = "REGD"


@tidily
def strongest_links(websites: DataFrame, register: DataFrame, *keep: str) -> DataFrame:
    """Return one row per page with the `abn` and `n_candidates` of the first matching `tier`, or tier 'none'.

    Ties prefer active companies, then the lowest ABN. Each rule's candidates are counted and reduced to one
    per name before joining to the pages. `keep` lists page columns to pass through to the output.
    """
    flagged = with_exists_flag(
        register,
        register.filter(col("business_status") == ACTIVE_STATUS),
        "abn",
        "is_active",
    )
    ranked = flagged.selectExpr(
        "abn", "company_name", "struct(not is_active as is_inactive, abn) as preference"
    )
    names = materialize(
        with_name_key(ranked).dropna().withColumn("label", key_label("key"))
    )
    forms = names.unpivot(
        "preference", ["company_name", "key", "label"], "form", "text"
    )
    by_form = materialize(
        forms.distinct()
        .groupBy("form", "text")
        .agg(_best_candidate_agg(count("*")).alias("offer"))
    )

    def get_candidates(form: str, tier: str) -> DataFrame:
        return by_form.filter(col("form") == form).selectExpr(
            f"text as {form}", f"offer as by_{tier}"
        )

    titles = with_name_key(websites.select("company_name").distinct()).dropna()
    by_title = titles.join(
        get_candidates("company_name", "exact"), "company_name", "left"
    )
    by_title = materialize(lookup(by_title, get_candidates("key", "normalized"), "key"))
    contained = _get_containment_candidates(
        by_title.filter("by_normalized is null"), names
    )
    by_title = lookup(
        by_title.withColumn("title", short_id(col("key"))), contained, "title"
    ).drop("key", "title")
    columns = dict.fromkeys(["website_id", "company_name", *keep])
    pages = websites.select(*columns, host_label(host_of("url")).alias("label"))
    page_candidates = lookup(
        lookup(pages, get_candidates("label", "host"), "label"),
        by_title,
        "company_name",
    )

    best_match = coalesce(
        *(col(f"by_{tier}").withField("tier", lit(tier)) for tier in TIERS)
    )
    return page_candidates.select(
        "website_id",
        *keep,
        best_match["abn"].alias("abn"),
        coalesce(best_match["tier"], lit("none")).alias("tier"),
        zeroifnull(best_match["n_candidates"]).alias("n_candidates"),
    )


def _best_candidate_agg(n_candidates: Column) -> Column:
    return struct(
        F.min("preference")["abn"].alias("abn"), n_candidates.alias("n_candidates")
    )


def _get_containment_candidates(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Return the best containment match and the candidate count for each title.

    A title may contain several names of one company. Cohorts count it once without expanding every pair.
    """
    contained = materialize(find_longest_contained_keys(titles, names).drop("n_words"))
    cohorts = Cohorts.form(
        names.select("key", "preference").distinct(), contained, "preference", "key"
    )
    sizes = (
        cohorts.holdings.dropna()
        .groupBy("cohort")
        .agg(
            count_distinct("preference").alias("n_abns"),
            F.min("preference").alias("best"),
        )
    )
    candidates = lookup(
        cohorts.distinct_links(cohorts.links(contained), ["title"]), sizes, "cohort"
    ).selectExpr(
        "title",
        "if(preference is null, n_abns, 1) as n_abns",
        "coalesce(preference, best) as preference",
    )
    return candidates.groupBy("title").agg(
        _best_candidate_agg(F.sum("n_abns")).alias("by_contained")
    )
