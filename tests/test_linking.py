"""Tests for linking on high-frequency names and for sampling-based reports."""

import random
from functools import partial

import pytest

from sitelink.linking import ownership, similarity, tiers
from sitelink.linking.evaluation import estimate_match_rate, sample_for_review
from sitelink.linking.rules import by_contained_name
from sitelink.operators import cohorts
from sitelink.queries import links_sql, reports_sql
from sitelink.queries.dataset import tables
from sitelink.schemas import ABR_DATA, WEBSITES
from sitelink.session import run_concurrently
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def common_words(spark, tmp_path_factory):
    """Write a dataset whose names share a small vocabulary, so every blocking key has many candidates."""
    rng = random.Random(10)
    words = "north south metal works group trade first".split()

    def random_name():
        return " ".join(rng.sample(words, rng.randint(1, 3)))

    rows = {
        "websites": [(n, None, random_name()) for n in range(80)],
        "abr_data": [(str(n % 70), random_name()) for n in range(80)],
    }
    return write_dataset(tmp_path_factory.mktemp("common"), **rows)


def test_splitting_large_blocks_preserves_weighted_matches(
    spark, common_words, monkeypatch
):
    monkeypatch.setattr(
        similarity, "cosine_join", partial(similarity.cosine_join, pairs_per_row=1)
    )
    links_df = similarity.by_weighted_words(
        *tables(spark, common_words, "websites", "abr_data")
    )
    assert_matches_sql(
        links_df.toArrow(), common_words, links_sql.WEIGHTED_WORD_MAPPING
    )


def test_splitting_large_blocks_preserves_similar_name_pairs(
    spark, common_words, monkeypatch
):
    monkeypatch.setattr(
        similarity,
        "similar_trigram_pairs",
        partial(similarity.similar_trigram_pairs, pairs_per_row=4),
    )
    pairs_df = similarity.find_similar_names(*tables(spark, common_words, "abr_data"))
    assert_matches_sql(pairs_df.toArrow(), common_words, links_sql.APPROX_SIMILAR_NAMES)


def test_name_shared_by_all_hosts_and_companies_avoids_join_explosion(spark):
    """The inputs imply 3.6 billion links, so any job that materialized them would not finish."""
    n = 60_000
    websites_df = spark.range(n).selectExpr(
        "id as website_id",
        "concat('https://', id + 100000, '/') as url",
        "'SAME NAME' as company_name",
        "'Retail' as industry",
        "cast(null as timestamp_ntz) as extracted_at",
    )
    register_df = spark.range(n).selectExpr(
        "string(id + 100000) as abn",
        "'SAME NAME' as company_name",
        "'' as business_status",
    )

    def assert_grouped_result(job, columns, expected):
        result_df = job(websites_df, register_df).selectExpr(*columns)
        assert tuples(result_df.groupBy(result_df.columns).count()) == [expected]

    run_concurrently(
        partial(
            assert_grouped_result,
            ownership.host_owners,
            ["abn", "n_candidates"],
            ("100000", n, n),
        ),
        partial(
            assert_grouped_result,
            ownership.web_profiles,
            ["n_pages", "industry"],
            (n, "retail", n),
        ),
        partial(
            assert_grouped_result,
            ownership.site_clusters,
            ["n_hosts", "n_abns"],
            (n, n, 2 * n),
        ),
        partial(
            assert_grouped_result, ownership.official_sites, ["host = abn"], (True, n)
        ),
        partial(
            assert_grouped_result,
            tiers.strongest_links,
            ["abn", "n_candidates"],
            ("100000", n, n),
        ),
    )


def test_shared_name_avoids_join_explosion_when_companies_also_have_unique_names(spark):
    """Every host has the shared name. Host i also has the unique name of the i-th company from the end."""
    n = 60_000
    names_expr = "explode(array('SAME NAME', concat('OWN ', {}))) as company_name"
    websites_df = (
        spark.range(100_000, 100_000 + n)
        .selectExpr("id", names_expr.format("259999 - id"))
        .selectExpr(
            "concat('https://', id, '/', company_name) as url",
            "company_name",
            "'Retail' as industry",
            "cast(null as timestamp_ntz) as extracted_at",
        )
    )
    register_df = spark.range(100_000, 100_000 + n).selectExpr(
        "string(id) as abn", names_expr.format("id")
    )

    def assert_grouped_result(job, columns, expected):
        result_df = job(websites_df, register_df).selectExpr(*columns)
        assert tuples(result_df.groupBy(result_df.columns).count()) == [expected]

    is_own_expr = "int(host) + int(abn) = 259999 as is_own"
    run_concurrently(
        partial(
            assert_grouped_result,
            ownership.host_owners,
            [is_own_expr, "n_candidates", "share"],
            (True, n, 1.0, n),
        ),
        partial(
            assert_grouped_result,
            ownership.web_profiles,
            ["n_pages", "n_hosts"],
            (n + 1, n, n),
        ),
        partial(
            assert_grouped_result,
            ownership.official_sites,
            [is_own_expr, "n_pages"],
            (True, 2, n),
        ),
    )


def test_mixed_high_and_low_frequency_names_match_reference_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohorts, "MAX_LISTED", 5)
    rng = random.Random(12)

    def random_name():
        return f"N {int(rng.paretovariate(0.4))}"

    pages = [
        (
            n,
            f"https://{rng.randrange(25)}/{rng.randrange(4)}",
            random_name(),
            rng.choice([None, *"abc"]),
        )
        for n in range(150)
    ]
    pages += [
        (n, None, f"{random_name()} and {random_name()}") for n in range(150, 200)
    ]
    data_dir = write_dataset(
        tmp_path,
        websites=pages,
        abr_data=[(str(rng.randrange(40)), random_name()) for _ in range(120)],
    )
    inputs = tables(spark, data_dir, "websites", "abr_data")
    owners, profiles, links, sites = run_concurrently(
        lambda: ownership.host_owners(*inputs).drop("n_winners").toArrow(),
        lambda: ownership.web_profiles(*inputs).toArrow(),
        lambda: tiers.strongest_links(*inputs).toArrow(),
        lambda: ownership.official_sites(*inputs).toArrow(),
    )
    assert_matches_sql(owners, data_dir, links_sql.HOST_OWNER)
    assert_matches_sql(profiles, data_dir, reports_sql.COMPANY_WEB_PROFILE)
    assert_matches_sql(links, data_dir, links_sql.TIERED_MAPPING)
    assert_same_rows(sites, brute_force.official_site_assignment(data_dir))


def test_long_titles_match_in_linear_time_without_truncation(spark):
    filler = " ".join(f"W{n}" for n in range(150_000))
    long_name = filler[: filler.index(" W2000 ")]
    websites_df = make_df(
        spark,
        WEBSITES,
        [(1, None, f"X{filler} Acme Tools"), (2, None, f"{long_name}S")],
    )
    register_df = make_df(spark, ABR_DATA, [("11", "ACME TOOLS"), ("12", long_name)])
    jobs = (by_contained_name, similarity.by_weighted_words, similarity.by_closest_name)
    actual = run_concurrently(
        *(
            lambda job=job: tuples(
                job(websites_df, register_df).select("website_id", "abn")
            )
            for job in jobs
        )
    )
    assert actual == [[(1, "11")], [(2, "12")], [(2, "12")]]


def test_review_sample_is_independent_of_row_order(spark, datasets):
    websites_df, register_df = tables(
        spark, str(datasets / "sf0.01"), "websites", "abr_data"
    )
    shuffled_sample_df = sample_for_review(
        websites_df.repartition(5, "url"), register_df.repartition(3)
    )
    assert_same_rows(
        shuffled_sample_df, tuples(sample_for_review(websites_df, register_df))
    )


def test_estimated_match_rate_is_close_to_exact_rate(spark, datasets):
    data_dir = str(datasets / "sf0.1")
    estimates_df = estimate_match_rate(
        *tables(spark, data_dir, "warc_records", "abr_data"), n_sampled=2000
    )
    for estimated, exact in zip(
        sorted(tuples(estimates_df)),
        sorted(tuples(run_sql(data_dir, reports_sql.EXACT_MATCH_RATE))),
        strict=True,
    ):
        assert estimated[:2] == exact[:2] and 0 < abs(estimated[2] - exact[2]) < 0.03
