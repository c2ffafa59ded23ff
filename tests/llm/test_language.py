import zlib

import numpy as np

from sitelink.llm import queries
from sitelink.llm.language import fit_language_model, fit_linear_svm
from tests.helpers import assert_same_rows, make_df, read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    with_conflicting_columns,
    write_table,
)


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


def test_classifies_held_out_documents_with_masked_labels(spark, datasets, tmp_path):
    docs = read_table(datasets / "sf0.01", "documents")
    masked_docs = [
        doc | {"lang": "hidden"} if is_held_out(doc) else doc for doc in docs
    ]
    result = queries.language_id(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, masked_docs)
    )
    predictions = {row.doc_id: row for row in result.collect()}
    assert [predictions[doc["doc_id"]].held_out for doc in docs] == list(
        map(is_held_out, docs)
    )
    assert {(row.family, row.lang_pred) for row in predictions.values()} - {
        ("und", "und")
    } == {
        *(("Germanic", "de"), ("Germanic", "en"), ("Romance", "es"), ("Romance", "fr"))
    }
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]].lang_pred == doc["lang"]
                for doc in docs
                if is_held_out(doc)
            ]
        )
        > 0.98
    )


def test_handles_edge_case_rows_and_unknown_language_families(spark):
    # Synthetic languages, each with a one-word vocabulary.
    train_rows = [
        ("en", "aaa"),
        ("en", "aaa"),
        ("de", "bbb"),
        ("nl", "ccc"),
        ("xx", "漢字"),
    ]
    train_rows += [(None, "eee"), ("fr", None), ("it", "1")]
    model = fit_language_model(
        with_conflicting_columns(make_df(spark, "lang string, text string", train_rows))
    )
    expected = {
        "AAA": "en",
        "bbb": "de",
        "漢字": "xx",
        "aaa " * 100 + "ccc " * 700_000: "nl",
    }
    expected |= dict.fromkeys(["", "1 😀", None], "und")
    docs_df = documents(spark, [(None, text) for text in expected])
    assert_same_rows(
        docs_df.select("text", model.predict("text").lang), expected.items()
    )


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "word")])
    for train_rows, expected in ([("en", "text")], ("en", "Germanic", 1.0)), (
        [],
        ("und", "und", 0.0),
    ):
        model = fit_language_model(
            make_df(spark, "lang string, text string", train_rows)
        )
        assert tuple(docs_df.select(model.predict("text")).first()[0]) == expected
        assert documents(spark, []).select(model.predict("text")).collect() == []


def test_linear_svm_maximizes_margin():
    points = np.array([[2, 0], [3, 5], [-2, 0], [-4, -1]], np.float32)
    weights = fit_linear_svm(points, np.array([1, 1, -1, -1]), cost=100)
    assert np.allclose(weights, [0.5, 0, 0], atol=0.02)
