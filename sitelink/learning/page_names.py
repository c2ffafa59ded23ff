"""Extract the owner's name from pages whose title doesn't contain it.

Training uses distant supervision instead of manual labels. When a title contains a registered name, that name
labels the phrases in the page's headings and footer. A classifier trained on these labels then ranks the
phrases of the other pages. Whether a phrase is registered is not a feature, so it also finds trading names.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    count_distinct,
    desc,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    split,
    transform,
    when,
)

from sitelink.crawl.pages import extract_pages
from sitelink.functions import markup
from sitelink.functions.abn import quoted_abns
from sitelink.functions.names import LEGAL_FORMS
from sitelink.functions.text import short_id, stripped, utf8_text
from sitelink.functions.urls import host_label
from sitelink.learning.patterns import (
    PatternClassifier,
    assign_fold,
    encode_feature_bitmask,
)
from sitelink.linking.rules import (
    get_pages_with_host,
    find_longest_contained_keys,
    with_name_key,
)
from sitelink.operators.joins import lookup, with_exists_flag
from sitelink.operators.rows import with_columns_computed_once, first_per_key, union_all
from sitelink.operators.scratch import materialize
from sitelink.register.cleaning import get_current_register

# An unregistered phrase found on at least this many hosts, such as 'Home' or 'Contact', is considered generic.
MIN_GENERIC_HOSTS = 5

ELEMENTS = {"heading": "h1", "subheading": "h[2-6]", "footer": "footer"}

FEATURES = {
    "in_heading": "source = 'heading'",
    "in_subheading": "source = 'subheading'",
    "in_footer": "source = 'footer'",
    "is_quoted_company": "source = 'quoted_abn'",
    "comes_first": "place = 0",
    "has_legal_form": rf"upper(company_name) rlike '\\b({'|'.join(LEGAL_FORMS)})\\b'",
    "is_one_word": "not contains(key, ' ')",
    "is_long": "length(key) > 60",
    "has_digits": "key rlike '[0-9]{3}'",
    "host_holds_lead": "contains(host_label, lower(substring_index(key, ' ', 1)))",
    "is_generic": "is_generic",
}

# Footer links are removed, as they name other pages and sites. Text is split on punctuation, greetings and legal notices.
_ANCHOR_TAG_PATTERN = r"(?is)<a\s[^>]*+>[^<]*+</a\s*+>"
_PHRASE_DELIMITER_PATTERN = (
    r"(?i)[|»«·•–—:;\n]|\s-\s|(?:©|\bcopyright\b)[\s©]*+(?:[0-9]{4}(?:-[0-9]{4})?)?"
    r"|\bwelcome to\b|\ball rights reserved\b|\b(?:ABN|ACN)\b[ :0-9]*+"
)


@dataclass(frozen=True)
class PageNameResult:
    """The trained model, its held-out scores on pages with a known owner, and the extracted names."""

    model: PatternClassifier
    held_out: DataFrame
    names: DataFrame


def find_page_names(
    records: DataFrame, register: DataFrame, min_score: float = 0.5
) -> PageNameResult:
    """Predict the owner's name for each HTTP 200 page whose title is missing, unusable or generic.

    `names` has one row per such `record_id`, with its `url` and `title` and the predicted `company_name`,
    `source` and `confidence_score`. The last three are null if no phrase reaches `min_score`.
    """
    companies = materialize(
        with_name_key(get_current_register(register))
        .select("abn", "company_name", "key")
        .dropna()
    )
    pages = materialize(
        with_name_key(get_pages_with_host(_extract_page_texts(records)))
    )
    phrases = materialize(_extract_candidate_names(pages, companies))
    owners = materialize(find_longest_contained_keys(pages, companies))

    occurrences = union_all(df.select("key", "host") for df in (pages, phrases))
    generic_keys = occurrences.groupBy("key").agg(
        count_distinct("host").alias("n_hosts")
    )
    generic_keys = with_exists_flag(
        generic_keys.filter(col("n_hosts") >= MIN_GENERIC_HOSTS),
        companies,
        "key",
        "is_registered",
    )
    generic_keys = materialize(generic_keys.filter("not is_registered"))

    candidates = with_exists_flag(
        phrases, generic_keys, "key", "is_generic"
    ).withColumn("host_label", host_label("host"))
    candidates = with_exists_flag(
        with_exists_flag(candidates, owners, "title", "has_owner"),
        owners,
        ["title", "key"],
        "is_owner",
    )
    examples = materialize(
        candidates.select(
            "record_id",
            "company_name",
            "source",
            when(col("has_owner"), col("is_owner")).alias("label"),
            encode_feature_bitmask({name: expr(sql) for name, sql in FEATURES.items()}),
            assign_fold("host"),
        )
    )
    model = PatternClassifier.fit(examples, len(FEATURES))
    scored = model.score(examples)

    above_threshold = scored.filter(col("confidence_score") >= min_score)
    best_names = first_per_key(
        above_threshold,
        ["record_id"],
        [desc("confidence_score"), "company_name", "source"],
    )
    unnamed_pages = with_exists_flag(pages, generic_keys, "key", "is_generic").filter(
        "key is null or is_generic"
    )
    names = unnamed_pages.selectExpr("record_id", "url", "company_name as title").join(
        best_names.select("record_id", "company_name", "source", "confidence_score"),
        "record_id",
        "left",
    )
    return PageNameResult(model, scored, names)


def _extract_page_texts(records: DataFrame) -> DataFrame:
    """Return the HTTP 200 pages with the plain text of their headings, subheadings and footers."""
    html = utf8_text(col("payload"))
    elements = {
        source: markup.extract_all_elements(html, tag)
        for source, tag in ELEMENTS.items()
    }
    elements["footer"] = array_append(elements["footer"], markup.footer(html))
    ok_records = with_columns_computed_once(
        records.filter("http_status = 200"), **elements
    )
    texts = {
        source: array_join(transform(source, markup.inner_markup), "\n")
        for source in ELEMENTS
    }
    texts["footer"] = regexp_replace(texts["footer"], _ANCHOR_TAG_PATTERN, "\n")
    plain_texts = {
        source: markup.unescaped(
            markup.strip_tags(text, "\n" if source == "footer" else " ")
        )
        for source, text in texts.items()
    }
    return extract_pages(ok_records.withColumns(plain_texts), *ELEMENTS, url_marker="")


def _extract_candidate_names(pages: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each page's candidate names: its phrases, plus the registered name if its footer has exactly one ABN."""
    page_columns = ["record_id", "host", short_id(col("key")).alias("title")]
    texts = pages.select(*page_columns, *ELEMENTS).unpivot(
        ["record_id", "host", "title"], None, "source", "text"
    )
    phrases = texts.select(
        "*",
        posexplode(split("text", _PHRASE_DELIMITER_PATTERN)).alias("place", "phrase"),
    )
    phrases = with_name_key(
        phrases.withColumn("company_name", stripped("phrase")).drop("text", "phrase")
    )

    footer_abns = pages.select(
        *page_columns, quoted_abns("footer").alias("abns")
    ).filter("size(abns) = 1")
    abn_matches = lookup(
        footer_abns.withColumn("abn", get("abns", 0)).drop("abns"),
        companies,
        "abn",
        "inner",
    )
    abn_matches = abn_matches.drop("abn").withColumn("source", lit("quoted_abn"))
    return union_all([phrases.filter("key is not null"), abn_matches])
