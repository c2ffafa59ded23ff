"""Tests for the quality classifier's lexicon-based toxicity scoring. All abusive terms here are made up."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sitelink.llm import queries
from sitelink.llm.abuse import AbuseLexicon, fit_abuse_lexicon
from tests.helpers import make_df, read_table, tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_table,
)

EXAMPLES_SCHEMA = "text string, toxic int"
LEXICON = AbuseLexicon(
    ("grök", "blarg ", "snarfle "), (3.0, 5.0, 4.0), other_weight=-0.1, bias=-2.0
)


def test_toxicity_matches_hand_computed_scores():
    log_odds = {
        "Blarg!": -2 + 5,
        "you «GRÖKLING» blarg": -2 - 0.1 + 3 + 5,
        "a blarg a blarg b blarg": -2 - 0.3 + 5 + 5,
        "blarg " + generate_text(100, 1): -2 + 5 - 10,
        "blargs ungrök": -math.inf,
    }
    expected = [1 / (1 + math.exp(-logit)) for logit in log_odds.values()]
    assert LEXICON.toxicity(pa.array(list(log_odds))) == pytest.approx(expected)
    assert [
        LEXICON.toxicity(pa.array([text]))[0] for text in log_odds
    ] == pytest.approx(expected)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []])
def test_edge_case_texts_have_zero_toxicity(texts):
    assert LEXICON.toxicity(pa.array(texts, pa.string())).tolist() == [0] * len(texts)


def test_toxicity_does_not_truncate_long_texts():
    toxic_suffix = " ".join(f"w{n} blarg" for n in range(7000))
    assert LEXICON.toxicity(
        pa.array([f"{generate_text(300_000, 1)} {toxic_suffix}"])
    ) == pytest.approx([1])


def test_learns_stems_without_overfitting_to_duplicate_texts(spark):
    rows = [(generate_text(100, seed), 0) for seed in range(200)]
    rows += [
        (
            f"{generate_text(50, -seed)} grök{seed % 10}x {generate_text(50, 1000 + seed)} Blarg!",
            1,
        )
        for seed in range(201, 241)
    ]
    rows += [("Perfectly harmless vocabulary throughout, blarg", 1)] * 500
    rows += [(text, toxic) for text in EDGE_CASE_TEXTS for toxic in (0, 1)]
    lexicon = fit_abuse_lexicon(
        with_conflicting_columns(make_df(spark, EXAMPLES_SCHEMA, rows).repartition(3)),
        base_rate=0.1,
    )
    assert sorted(lexicon.stems) == ["blarg ", "grök"]
    assert lexicon.toxicity(
        pa.array(["grökish blarg", "perfectly harmless vocabulary"])
    ).round().tolist() == [1, 0]


def test_lexicon_is_empty_when_one_class_has_no_words(spark):
    assert (
        fit_abuse_lexicon(
            make_df(spark, EXAMPLES_SCHEMA, [("blarg", 1), (None, 0)]), base_rate=0.5
        )
        == AbuseLexicon()
    )


def test_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", "doc_id long, quality int, toxic int", [])
    assert (
        queries.quality_scores(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
        ).collect()
        == []
    )


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark, datasets, tmp_path):
    labels = read_table(datasets / "sf0.1", "labels")
    write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        read_table(datasets / "sf0.1", "documents"),
    )
    data_dir = write_table(
        tmp_path, "labels", "doc_id long, quality int, toxic int", labels[::2]
    )
    keep_by_id = dict(
        tuples(queries.quality_scores(spark, data_dir).select("doc_id", "keep"))
    )
    high_quality = [label for label in labels[1::2] if label["quality"]]
    clean_keep_rate, toxic_keep_rate = (
        np.mean(
            [keep_by_id[row["doc_id"]] for row in high_quality if row["toxic"] == t]
        )
        for t in (0, 1)
    )
    assert clean_keep_rate > 0.995 and toxic_keep_rate < 0.1
