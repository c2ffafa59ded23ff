import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitelink.llm import queries
from sitelink.llm.substrings import find_greedy_factors, remove_repeated_passages
from sitelink.llm.words import Words
from sitelink.session import overridden
from tests.helpers import assert_same_rows, get_physical_plan, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_substring_dedup(rows, window):
    tokenized_texts = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        duplicate_starts = (
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        )
        removed_indices = {i + j for i in duplicate_starts for j in range(window)}
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def test_substring_dedup_matches_brute_force(spark, datasets):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table(datasets / "sf0.01", "documents")
    ]
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_substring_dedup(rows, 35)
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(queries.substring_dedup(spark, str(datasets / "sf0.01")), expected)


@pytest.mark.parametrize("crowd", [2, 20_000])
def test_handles_edge_case_rows_and_skewed_anchors(spark, at_scale, crowd):
    shared_passage = generate_text(35, "shared")
    short_passage = generate_text(34, "short")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (
                100 + i,
                f"{generate_text(i, i)} {shared_passage} {generate_text(9, -i)}\n{short_passage} end{i}",
            )
            for i in range(30)
        ),
        *[(200, generate_text(40, "repeated row"))] * 2,
        (201, "again " * 35),
        (202, "ha " * 500),
        (203, generate_text(60, "one id")),
        (203, shared_passage.replace(" ", "\t\n")),
        (None, f"{generate_text(50, 'no id')} {shared_passage}"),
        (None, None),
        (204, f"{generate_text(150_000, 'long')} {shared_passage}"),
    ]
    result = remove_repeated_passages(documents(spark, rows), crowd=crowd)
    assert_same_rows(result.drop("spans"), brute_force_substring_dedup(rows, 35))


@pytest.mark.parametrize(
    "window, anchor_words, crowd", [(12, 3, 10_000), (12, 5, 20), (9, 12, 3), (1, 1, 5)]
)
def test_handles_two_word_vocabulary_in_small_arrow_batches(
    spark, window, anchor_words, crowd
):
    rows = [
        (i, generate_text(random.Random(i).randrange(60), i, vocabulary=2))
        for i in range(60)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = remove_repeated_passages(
            documents(spark, rows), window, anchor_words, crowd
        )
        assert_same_rows(
            result.drop("spans"), brute_force_substring_dedup(rows, window)
        )


def test_detects_duplicate_across_factor_boundary():
    passages = Words(pa.array(["a b c d e f", "a b c d", "c d e f"]))
    factors = find_greedy_factors(passages, np.zeros(3, bool), window=4)
    assert factors[0].as_py() == [{"skip": 0, "length": 4}, {"skip": 2, "length": 4}]


def test_spans_are_merged_and_use_word_offsets(spark):
    result = remove_repeated_passages(
        documents(spark, [(1, "x a b c d y a b c"), (2, "b c d")]), window=3
    )
    spans = {
        row.doc_id: ([tuple(span) for span in row.spans], row.text)
        for row in result.collect()
    }
    assert spans == {1: ([(1, 5), (6, 9)], "x y"), 2: ([(0, 3)], "")}


def test_texts_are_shuffled_once(spark, datasets, at_scale):
    result = queries.substring_dedup(spark, str(datasets / "sf0.001"))
    result.collect()
    assert "ReusedExchange [doc_id" in get_physical_plan(result)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
