"""Tests for column functions on edge-case inputs."""

import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from sitelink.functions import abn, dates, names, text, urls
from tests import brute_force
from tests.helpers import make_df, tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in tuples(df.select(function(col("value"))))]


CASES = {
    urls.host_of: {
        "HTTPS://WWW.Acme.com.au:8080/a": "www.acme.com.au",
        "http://a b.com.au?x=://y": "a b.com.au",
        "acme.com.au/": None,
        "https:///path": None,
        None: None,
    },
    urls.host_label: {
        "www.www.acme.com": "www",
        "acme-tools.com.au": "acmetools",
        "wwwacme.com": "wwwacme",
    },
    names.industry_key: {
        " Real Estate ": "real estate",
        "\tMining": "\tmining",
        "  ": None,
        None: None,
    },
    dates.index_timestamp: {
        "20231001023000": datetime(2023, 10, 1, 2, 30),
        "20230229000000": None,
        "20230101240000": None,
        "20230101000060": None,
        "202301010000": None,
        "20230101000000\n": None,
    },
    dates.warc_timestamp: {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29 23:59:59": None,
    },
    dates.register_date: {
        "10/10/1582": date(1582, 10, 10),
        "31/04/2020": None,
        "1/4/2020": None,
        "01/01/0000": None,
    },
    dates.compact_date: {"20200229": date(2020, 2, 29), "2020-02-29": None},
    abn.abn_problem: {
        "51824753556": None,
        "51 824 753 556": "spacing",
        "51824753557": "checksum",
        "01824753556": "checksum",
        "5182475355٦": "malformed",
        "51824753556\n": "malformed",
        " 0": "placeholder",
        " ": "missing",
        None: "missing",
    },
    abn.numeric_abn: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        "1 ": None,
        "": None,
    },
    abn.quoted_abns: {
        "abn: 51 824 753 556 and ABN51824753556.": ["51824753556"],
        "ABN 518247535561": [],
        "ABN 51  824 753 556": [],
        "ABN 51824753556 7": ["51824753556"],
    },
    text.stripped: {"　\xa0 a  b\n\x1f": "a  b", "​a": "​a"},
    text.stored_length: {" é🌏  ": 3, "a\t": 2},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    assert (
        dict(
            zip(
                CASES[function], apply_column_function(spark, function, CASES[function])
            )
        )
        == CASES[function]
    )


def test_in_domain_matches_only_domain_and_subdomains(spark):
    hosts = ["com.au", "a.com.au", "telecom.au", "a.com.au.invalid", None]
    assert apply_column_function(
        spark, lambda host: urls.in_domain(host, "*.com.au"), hosts
    ) == [True, True, False, False, False]


def test_name_key_matches_reference_implementation(spark):
    parts = [
        "Pty",
        "LTD",
        "limited",
        "Proprietary",
        "ltda",
        "é",
        "ß",
        "首页",
        "7",
        " ",
        ".",
        "_",
        "-",
        "\n",
        "🌏",
    ]
    rng = random.Random(1)
    values = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(2000)]
    assert apply_column_function(spark, names.name_key, values) == [
        brute_force.name_key(value) for value in values
    ]


def test_utf8_text_drops_invalid_bytes_like_python_decode(spark):
    # Synthetic, deliberately malformed UTF-8.
    parts = [b"a", b"\x01", b"\x02", b"\x03", "�".encode(), "é".encode(), "🌏".encode()]
    parts += [
        bytes([byte])
        for byte in b"\x80\x90\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\xf5\xff"
    ]
    rng = random.Random(2)
    values = [b"".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    assert apply_column_function(spark, text.utf8_text, values, "binary") == [
        value.decode(errors="ignore") for value in values
    ]


def test_flat_name_produces_reversible_non_hidden_filenames(spark):
    paths = [
        "a/b.warc.gz",
        "../up",
        "_hidden",
        "50% off+more*",
        "ü:[1]",
        "a%2Fb.warc.gz",
    ]
    filenames = apply_column_function(spark, urls.flat_name, paths)
    assert not [
        name for name in filenames if name[0] in "._" or set(name) & set("/*:[ ")
    ]
    assert apply_column_function(spark, urls.unflattened, filenames) == paths


def test_load_time_is_utc(spark):
    timestamp = datetime(2024, 1, 1, 10, tzinfo=timezone(timedelta(hours=10)))
    assert apply_column_function(spark, lambda _: dates.load_time(timestamp), [""]) == [
        timestamp.astimezone(UTC).replace(tzinfo=None)
    ]
