"""Tests for title and industry extraction on HTML edge cases. All pages are synthetic, many deliberately malformed."""

import random
import time

import pytest
from pyspark.errors import SparkRuntimeException

from sitelink.crawl.pages import build_page_table, with_page_fields
from tests.brute_force import page_fields
from tests.helpers import make_df, tuples

KNOWN_PAGES = {
    "<TITLE lang='a>b'>\n A &amp; B&nbsp;</TITLE >": ("A & B", None, None),
    "<!--><title>T</title>": ("T", None, None),
    "<!---><title>T</title>": ("T", None, None),
    "<!-- a --!><title>T</title>": ("T", None, None),
    '<meta name="&#105;ndustry" content="Mining">': (None, "Mining", None),
    "<p>No title</p>": (None, None, None),
    "<title>  </title>": ("", None, None),
    "<!-- <title>X</title> --><title>Y</title><title>Z</title>": ("Y", None, None),
    "<script>t = '<title>X</title>'</script><a title='<title>X'><titles>": (
        None,
        None,
        None,
    ),
    "<title>&apos;&#150;&copy &#x41;&lt;b&gt; 1 < 2</title>": (
        "'–© A<b> 1 < 2",
        None,
        None,
    ),
    "<title>A<!-- <b> -->B</title>": ("AB", None, None),
    "<title>Never closed": ("Never closed", None, None),
    "<title>&#" + "9" * 5000 + ";</title>": ("�", None, None),
    '<meta content=" Mining " name="industry">': (None, " Mining ", None),
    '<meta name="Industry" content="Mining">': (None, None, None),
    '<meta content="name=industry "><meta data-name=industry content=X>': (
        None,
        None,
        None,
    ),
    "<meta name=industry content><meta name=industry content=Second>": (None, "", None),
    "<title></title><meta name=industry>": (None, None, "empty_title"),
    "<title>A <b>B</b></title><meta name=industry content=X>": (
        None,
        None,
        "tags_in_title",
    ),
    '<title>A</title><meta name="industry" data-content="X" alt="content=X">': (
        None,
        None,
        "no_content",
    ),
}

FRAGMENTS = [
    *(
        "<title>",
        "<TITLE id=a>",
        "</title>",
        "</Title >",
        "<title/>",
        "<b>",
        "</b>",
        "<br/>",
        "<svg>",
    ),
    *(
        "<!-- <title>Old</title> -->",
        "<script>'<title>S</title><!--'</script>",
        "<style>a>b{}<title></STYLE>",
    ),
    *(
        "<a href='<title>'>",
        '<img alt="a > b" src=x>',
        "<a href=x?a='b>",
        "<script src=x />",
    ),
    *(
        "<meta name=industry>",
        "<meta name='industry' content='A &amp; B'>",
        '<META CONTENT="a>b" NAME="industry"/>',
    ),
    *(
        "<meta name = industry content = Bare>",
        "<meta name=industry content=1 content=2>",
        "<meta name=industry name=x>",
    ),
    *(
        "<meta name=industry2 content=X>",
        "<metas name=industry>",
        '<meta name=industry content="it\'s\nlong">',
    ),
    *(
        '<meta name="&#105;ndustr&#X79" content=R>',
        "<meta name=&#73;ndustry>",
        "<meta name=i&#x6edustry>",
    ),
    *("Acme", " ", "\n", "&amp;", "&#8211;", "&nbsp;", "é", " < ", "industry"),
]


def run_field_extraction(spark, pages):
    fields_df = with_page_fields(
        make_df(spark, "n int, payload binary", list(enumerate(pages)))
    )
    return [
        row[1:]
        for row in sorted(
            tuples(fields_df.select("n", "company_name", "industry", "reject_reason"))
        )
    ]


def test_extracts_expected_fields_from_known_pages(spark):
    assert (
        dict(
            zip(
                KNOWN_PAGES,
                run_field_extraction(spark, [page.encode() for page in KNOWN_PAGES]),
            )
        )
        == KNOWN_PAGES
    )


def test_invalid_bytes_are_dropped_before_parsing(spark):
    assert run_field_extraction(spark, [b"<ti\xfftle>a\xffb</title>"]) == [
        ("ab", None, None)
    ]


def test_extraction_matches_html_parser_on_random_markup(spark):
    rng = random.Random(3)
    pages = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))).encode()
        for _ in range(10_000)
    ]
    results = zip(pages, run_field_extraction(spark, pages), map(page_fields, pages))
    assert not [
        (page, actual, expected)
        for page, actual, expected in results
        if actual != expected
    ][:3]


def test_large_pathological_pages_parse_in_linear_time(spark):
    fillers = [
        "<p>x</p>",
        "<",
        "<a b='c' ",
        "<meta name=industry2 a ",
        "<!--x-->",
        "<script></script>",
        " ",
        "<!-",
    ]
    pages = [
        f"{filler * 200_000}><title>End</title><meta name=industry content=X>".encode()
        for filler in fillers
    ]
    start_time = time.monotonic()
    assert run_field_extraction(spark, pages) == [("End", "X", None)] * len(pages)
    assert time.monotonic() - start_time < 120


def test_build_page_table_raises_on_null_url(spark):
    pages_df = make_df(
        spark, "url string, company_name string, industry string", [(None, "A", None)]
    )
    with pytest.raises(SparkRuntimeException, match="no url"):
        build_page_table(pages_df).collect()
