import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit

from sitelink.llm import queries
from sitelink.llm.quality import (
    QualityClassifier,
    SitePriors,
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
    url_site,
)
from sitelink.llm.sampling import stratified_sample
from sitelink.llm.text_signals import SIGNALS
from tests.helpers import assert_same_rows, make_df, read_table, tuples
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, write_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, datasets, tmp_path):
    labels = read_table(datasets / "sf0.1", "labels")
    write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        read_table(datasets / "sf0.1", "documents"),
    )
    scores = queries.quality_scores(
        spark, write_table(tmp_path, "labels", LABELS_SCHEMA, labels[::2])
    )
    keep_by_id = dict(tuples(scores.select("doc_id", "keep")))
    keep_rates = [
        np.mean(
            [
                keep_by_id[label["doc_id"]]
                for label in labels[1::2]
                if label["quality"] == q
            ]
        )
        for q in (0, 1)
    ]
    assert len(keep_by_id) == 10_000 and keep_rates[0] < 0.03 and keep_rates[1] > 0.995


def test_priors_track_large_sites_and_shrink_sparse_sites(spark):
    rng = random.Random(1)
    rows = [
        ([f"host{host}", path], 9.0 if rng.random() < positive_rate else -9.0)
        for host in range(30)
        for path, positive_rate in zip("ab", (0.95, 0.7) if host % 3 else (0.3, 0.05))
        for _ in range(100)
    ]
    sites = [
        ("host1", "a"),
        ("host1", "b"),
        ("host0", "a"),
        ("host0", "new"),
        ("host0", "b"),
    ]
    sites += [("tiny", "a"), (None, None)]
    rows += [(["tiny", "a"], -9.0), *((list(site), 0.0) for site in sites)]
    rows = make_df(spark, "site array<string>, evidence double", rows)
    priors = SitePriors(rows, base_rate=0.5)
    scored_df = priors.judge(rows)
    prior = {
        tuple(row.site): row.prior for row in scored_df.filter("evidence = 0").collect()
    }

    assert (
        prior["host1", "a"]
        > prior["host1", "b"]
        > prior["host0", "a"]
        > prior["host0", "new"]
        > prior["host0", "b"]
    )
    assert (
        prior["host0", "b"]
        < prior["tiny", "a"]
        < prior[None, None]
        == pytest.approx(priors.mean)
    )
    assert scored_df.filter(
        "keep != if(evidence = 0, prior >= 0.5, evidence > 0)"
    ).isEmpty()


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    labels_by_host = [rng.random(20) < rng.beta(6, 4) for _ in range(1500)]
    rows = [
        ([str(host)], 30.0 if is_positive else -30.0)
        for host, labels in enumerate(labels_by_host)
        for is_positive in labels
    ]
    priors = SitePriors(
        make_df(spark, "site array<string>, evidence double", rows),
        base_rate=0.5,
        n_levels=1,
    )
    assert priors.mean == pytest.approx(0.6, abs=0.02) and priors.strengths == [
        pytest.approx(10, rel=0.2)
    ]


def test_only_borderline_documents_are_joined_to_site_priors(spark, at_scale):
    # Texts of one to four words get evidence scores of -9, -1, 1 and 9, respectively.
    weights = np.outer(np.array(SIGNALS) == "words", [8.0, 2.0, 8.0])
    classifier = QualityClassifier(
        np.tile([1.5, 2.5, 3.5], (len(SIGNALS), 1)), weights, bias=-9.0, base_rate=0.5
    )
    good_host_word_counts = [1, 2, 3, 4] + [4] * 96
    bad_host_word_counts = [1, 2, 3, 4] + [1] * 96
    docs = documents(
        spark,
        [
            (doc_id, "word " * n)
            for doc_id, n in enumerate(good_host_word_counts + bad_host_word_counts)
        ],
    )
    site_cols = [col("doc_id") < 100]
    with patch.object(
        SitePriors, "judge", autospec=True, side_effect=SitePriors.judge
    ) as judge_spy:
        filtered_df = drop_low_quality(docs, classifier, site_cols)
    expected = [(doc_id,) for doc_id in [*range(1, 100), 103]]
    assert_same_rows(filtered_df.select("doc_id"), expected)
    assert_same_rows(
        score_quality(docs, classifier, site_cols).filter("keep").select("doc_id"),
        expected,
    )
    assert_same_rows(
        judge_spy.call_args.args[1].select("payload.doc_id"),
        [(1,), (2,), (101,), (102,)],
    )


def test_filter_handles_edge_case_rows_and_preserves_schema(spark, datasets):
    training_dfs = [
        queries.read_corpus_table(spark, str(datasets / "sf0.01"), name)
        for name in ("documents", "labels")
    ]
    high_quality_text = training_dfs[0].filter("doc_id = 1").first().text
    rows = [
        (1, high_quality_text),
        (1, high_quality_text),
        (None, high_quality_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "BUY!! NOW!! " * 300_000),
    ]
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(
        docs, fit_quality_classifier(*training_dfs), [col("site"), lit(None)]
    )
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[:3])


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (None, 1), (2, None), (99, 1)]]
)
def test_keeps_nonblank_texts_when_training_data_lacks_a_class(spark, labels):
    for rows, expected in ([(1, "a"), (2, None)], [(1, True), (2, False)]), ([], []):
        docs = documents(spark, rows)
        classifier = fit_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))
        scores = score_quality(docs, classifier, [lit("host"), lit("path")])
        assert_same_rows(scores.select("doc_id", "keep"), expected)


def test_url_site_extracts_host_and_path_prefix(spark):
    urls = make_df(
        spark,
        "url string",
        [
            ("https://A.example/blog/1/x?q",),
            ("http://b.example/top",),
            ("::",),
            (None,),
        ],
    )
    expected = [
        ("a.example", "/blog/"),
        ("b.example", None),
        (None, None),
        (None, None),
    ]
    assert tuples(urls.select(*url_site(col("url")))) == expected


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    label_expr = "case when id < 7 then 'rare' when id > 9 then 'usual' end as label"
    df = spark.range(5000).selectExpr("least(id, 3000) as id", label_expr)
    sample = stratified_sample(df, "label", 50, col("id"))
    assert_same_rows(
        sample.groupBy("label").agg(count_distinct("id")), [("rare", 7), ("usual", 50)]
    )
    assert_same_rows(
        stratified_sample(df.repartition(5), "label", 50, col("id")), tuples(sample)
    )
