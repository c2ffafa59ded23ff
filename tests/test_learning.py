"""Tests for held-out model quality and label leakage in the ML jobs."""

from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sitelink.learning.links import (
    LinkEvidence,
    generate_candidate_links,
    train_link_model,
)
from sitelink.learning.mixture import fit_mixture
from sitelink.learning.patterns import PatternClassifier
from sitelink.linking.evaluation import get_labelled_pairs
from sitelink.plans import training
from sitelink.queries.dataset import table, tables
from sitelink.queries.learned import learned_mapping, unlabelled_link_score
from sitelink.schemas import ABR_DATA, WEBSITES
from sitelink.session import run_concurrently
from tests.guarantees import labels, roc_auc
from tests.helpers import assert_same_rows, make_df, tuples

REVIEW_INPUT_TABLES = ("link_reviews", "websites", "abr_data")


@pytest.fixture
def large(datasets):
    return str(datasets / "sf0.1")


def test_link_scores_meet_quality_thresholds_and_match_saved_model(
    spark, large, tmp_path
):
    reviews, websites, register = tables(spark, large, *REVIEW_INPUT_TABLES)
    scores = training.score_reviewed_links(reviews, websites, register, str(tmp_path))
    labelled_scores = tuples(
        scores.filter("label is not null").select("label", "confidence_score")
    )
    auc = roc_auc(labelled_scores)
    brier_score = mean((label - score) ** 2 for label, score in labelled_scores)
    assert auc >= 0.88 and brier_score <= 0.13
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quality")),
        [(len(labelled_scores), auc, brier_score)],
    )

    features_df = LinkEvidence.gather(websites, register).patterns(
        scores.drop("confidence_score")
    )
    assert_same_rows(
        PatternClassifier.load(str(tmp_path / "model"))
        .score(features_df)
        .select(*scores.columns),
        tuples(scores),
    )


def test_score_is_independent_of_own_page_labels_and_row_order(spark, datasets):
    reviews, websites, register = tables(
        spark, str(datasets / "sf0.01"), *REVIEW_INPUT_TABLES
    )
    evidence = LinkEvidence.gather(websites, register)
    labelled_df = get_labelled_pairs(reviews, websites, register)
    is_target_page = (
        col("website_id")
        == labelled_df.filter("label").agg(F.min("website_id")).first()[0]
    )
    flipped_df = labelled_df.withColumn(
        "label", col("label") != is_target_page
    ).repartition(5)
    before, after = (
        train_link_model(evidence, pairs)[1].drop("label")
        for pairs in (labelled_df, flipped_df)
    )
    assert sorted(tuples(before.filter(is_target_page))) == sorted(
        tuples(after.filter(is_target_page))
    )
    assert sorted(tuples(before)) != sorted(tuples(after))


def test_unsupervised_scores_agree_with_ground_truth(spark, large):
    ground_truth = labels(large)
    scores = [
        (ground_truth[page, abn], score)
        for page, abn, score in tuples(unlabelled_link_score(spark, large))
    ]
    labelled_scores = [(label, score) for label, score in scores if label is not None]
    assert roc_auc(labelled_scores) >= 0.8
    assert abs(mean(score - label for label, score in labelled_scores)) <= 0.15


def test_mixture_accepts_title_only_matches_from_large_site():
    match_probs = fit_mixture(
        np.array([[3000.0, 200.0], [3000.0, 1200.0]]),
        np.array([[9990.0, 5.0], [5.0, 0.0]]),
    )
    assert (
        match_probs[0, 0] < 0.2
        and min(match_probs[1, 0], match_probs[0, 1], match_probs[1, 1]) > 0.9
    )


def test_learned_mapping_meets_precision_and_recall_thresholds(spark, large):
    ground_truth = labels(large)
    link_labels = [
        ground_truth.get((page, abn))
        for page, abn, _ in tuples(learned_mapping(spark, large))
    ]
    assert link_labels.count(True) >= 0.85 * (
        link_labels.count(True) + link_labels.count(False)
    )
    assert link_labels.count(True) >= 0.6 * list(ground_truth.values()).count(True)


def test_recall_is_robust_to_decoy_companies_sharing_first_word(spark, large, tmp_path):
    reviews, websites, register = tables(spark, large, *REVIEW_INPUT_TABLES)
    first_words = register.selectExpr(
        "substring_index(company_name, ' ', 1) as lead"
    ).distinct()
    decoys = first_words.selectExpr(
        "'0' || md5(lead)", "lead || ' DECOY'", "'REGD'"
    ).toDF(*register.columns[:3])
    register_with_decoys = register.unionByName(decoys, allowMissingColumns=True)
    ground_truth = labels(large)
    link_dfs = run_concurrently(
        lambda: training.choose_links(
            reviews, websites, register, str(tmp_path / "plain")
        ),
        lambda: training.choose_links(
            reviews, websites, register_with_decoys, str(tmp_path / "crowded")
        ),
    )
    n_correct_baseline, n_correct_with_decoys = (
        sum(ground_truth.get(link[:2]) is True for link in tuples(df))
        for df in link_dfs
    )
    # Allow some recall loss: the decoys make pages that show only the first word ambiguous.
    assert n_correct_with_decoys >= 0.9 * n_correct_baseline


def test_candidates_cover_every_exact_and_fuzzy_name_group(spark):
    register = [
        ("1", "ACME TOOLS PTY LTD", "REGD"),
        ("2", "ACME TOOLS PTY LTD", "REGD"),
        ("3", "ACME TOOLS PTY LTD", "DRGD"),
        ("4", "Acme Tools", "REGD"),
        ("5", "ZENITH BOATS", "REGD"),
        ("6", "ZENITH CARS AND VANS", "REGD"),
    ]
    titles = ["Acme Tools", "Zennith Boots", "About Zenith Cars", "Home"]
    websites = make_df(
        spark, WEBSITES, [(n, None, title) for n, title in enumerate(titles)]
    )
    evidence = LinkEvidence.gather(websites, make_df(spark, ABR_DATA, register))
    assert_same_rows(
        generate_candidate_links(evidence),
        [(0, "1"), (0, "3"), (0, "4"), (1, "5"), (2, "5"), (2, "6")],
    )
    assert_same_rows(evidence.compare_by_chance().select("website_id"), zip(range(4)))


def test_candidates_include_companies_whose_full_name_is_host_prefix(spark):
    # The companies and hosts are synthetic.
    names = [
        "ZENITH BOATS PTY LTD",
        "ZENITH",
        "ZENITH CARS",
        "ZEN",
        "ZENITH BOATS AND SAILS",
    ]
    register = make_df(
        spark, ABR_DATA, [(str(n), name, "REGD") for n, name in enumerate(names)]
    )
    urls = [
        "https://www.zenith-boatshq.com.au/",
        "https://zenhq.com.au/",
        "https://ze.com.au/",
        None,
    ]
    websites = make_df(
        spark, WEBSITES, [(n, url, "Home") for n, url in enumerate(urls)]
    )
    assert_same_rows(
        generate_candidate_links(LinkEvidence.gather(websites, register)),
        [(0, "0"), (0, "1")],
    )


def test_industry_classifier_meets_held_out_accuracy_threshold(spark, large, tmp_path):
    predictions = tuples(
        training.classify_hosts(table(spark, large, "websites"), str(tmp_path))
    )
    is_correct = [label == predicted for _, label, predicted in predictions if label]
    assert len(is_correct) >= 500 and mean(is_correct) >= 0.7
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quality")),
        [(len(is_correct), mean(is_correct))],
    )


@pytest.mark.parametrize(
    ("declared", "predicted"),
    [
        (["mining", "retail", None], ["retail", "mining", "mining"]),
        (["mining", None], [None, "mining"]),
    ],
)
def test_industry_prediction_excludes_own_host_label(
    spark, tmp_path, declared, predicted
):
    rows = [
        (n, f"https://{n}.com.au/", f"word{'x' * n}", industry)
        for n, industry in enumerate(declared)
    ]
    predictions = training.classify_hosts(make_df(spark, WEBSITES, rows), str(tmp_path))
    assert [row[2] for row in sorted(tuples(predictions))] == predicted
