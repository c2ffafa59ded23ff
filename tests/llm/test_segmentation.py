import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from sitelink.llm import queries
from sitelink.llm.segmentation import PieceSampler
from sitelink.llm.tokens import tokenizer_path
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    read_table,
    tuples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def sampler(spark):
    return PieceSampler(tokenizer_path(queries.PIECE_MODEL), alpha=0.1)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


def test_sentencepiece_decodes_query_output_to_original_text(spark, datasets, library):
    result = queries.sampled_segmentation(spark, str(datasets / "sf0.001"))
    decoded = {
        row.doc_id: library.decode(row.ids)
        for row in result.collect()
        if row.is_lossless
    }
    assert decoded == {
        doc["doc_id"]: doc["text"]
        for doc in read_table(datasets / "sf0.001", "documents")
    }
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 2 and "Exchange" not in get_physical_plan(result)


def test_edge_case_texts_round_trip(spark, sampler):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁a ▁",
        " ",
        "<s><0x41></s>",
        "\U0010ffff�",
        "a" * 100_000,
        " " * 300,
        generate_text(400_000, "long"),
    ]
    rows = [*enumerate(texts), (None, "no key"), (1, texts[1])]
    round_trip = sampler.decode(sampler.encode("text", "doc_id"))
    for input_rows in rows, [(1, None)], []:
        assert_same_rows(
            documents(spark, input_rows).select("doc_id", round_trip), input_rows
        )


def test_decode_skips_control_and_invalid_token_ids(spark, sampler, library):
    ids_df = make_df(
        spark, "ids array<int>", [([1, *library.encode("hi"), None, -4, 99_999, 2],)]
    )
    assert tuples(ids_df.select(sampler.decode("ids"))) == [("hi",)]


def test_sample_depends_on_key_and_seed_but_not_on_other_rows(spark, sampler):
    docs = documents(
        spark, [(i, "an unremarkable sentence about segmentation") for i in range(40)]
    )

    def collect_samples(df, seed=0):
        return {
            key: tuple(ids)
            for key, ids in tuples(
                df.select("doc_id", sampler.encode("text", "doc_id", seed))
            )
        }

    assert (
        collect_samples(docs.filter("doc_id > 20").coalesce(1)).items()
        < collect_samples(docs).items()
    )
    assert len(set(collect_samples(docs).values())) > 30 and collect_samples(
        docs, seed=1
    ) != collect_samples(docs)


def test_segmentations_are_sampled_in_proportion_to_weight(spark, sampler, library):
    def enumerate_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := library.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *suffix_ids)
                    for suffix_ids in enumerate_segmentations(text[end:])
                )

    weights = {
        ids: math.exp(sampler.vocabulary.weights[list(ids)].sum())
        for ids in enumerate_segmentations("▁the▁été")
    }
    samples = spark.range(100_000).select(sampler.encode(lit("the été"), "id"))
    sample_counts = Counter(tuple(ids) for (ids,) in tuples(samples))
    assert len(weights) > 50 and set(sample_counts) <= set(weights)
    assert (
        sum(
            abs(sample_counts[ids] / 100_000 - weight / sum(weights.values()))
            for ids, weight in weights.items()
        )
        < 0.03
    )
