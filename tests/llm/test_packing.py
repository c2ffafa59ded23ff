import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitelink.llm import queries
from sitelink.llm.packing import assemble_sequences, pack_documents, pack_tokens
from sitelink.llm.packing_plan import plan_runs, solve_repeat_counts
from sitelink.llm.tokens import token_ids, tokenizer_path
from tests.helpers import assert_same_rows, make_df, read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_table,
)

FRAGMENTS = [
    *"aZé漢1.,!' \n\n\t\r\x0b\x1c\x85\xa0  　😀",
    "  ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sum_contiguous_lengths(chunks, key_col, offset_col):
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        assert [chunk[offset_col] for chunk in group] == [
            0,
            *accumulate(chunk.length for chunk in group[:-1]),
        ]
    return {
        group_key: sum(chunk.length for chunk in group)
        for group_key, group in groups.items()
    }


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)),
    ]
    result = documents(spark, enumerate(texts)).select(
        "doc_id", token_ids("text", tokenizer_path(name), 1)
    )
    assert_same_rows(result, enumerate(map(packed, reference_token_ids(name, texts))))


def test_packs_every_token_exactly_once_with_low_padding(spark, datasets, tmp_path):
    base_texts = [doc["text"] for doc in read_table(datasets / "sf0.01", "documents")]
    texts = [
        *base_texts,
        *EDGE_CASE_TEXTS,
        generate_text(100_000, "long"),
        " a" * 2047,
        *[" b" * 1100] * 500,
    ]
    ids = reference_token_ids(queries.BYTE_TOKENIZER, texts)
    chunks = queries.sequence_packing(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, enumerate(texts))
    ).collect()

    for chunk in chunks:
        assert chunk.doc_tokens == len(ids[chunk.doc_id]) and chunk.length > 0
        assert chunk.ids_crc32 == zlib.crc32(
            packed(ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        )
    assert sum_contiguous_lengths(chunks, "doc_id", "start") == dict(
        enumerate(map(len, ids))
    )
    sequence_lengths = sum_contiguous_lengths(chunks, "sequence_id", "offset").values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def build_sequences(*rows):
        chunks_df = pack_tokens(
            make_df(spark, "doc_id long, ids binary", rows), window=8
        )
        return assemble_sequences(chunks_df, pad_id=9, window=8).select(
            "n_tokens", "offsets", "ids"
        )

    padded_df = build_sequences(
        (None, packed([1] * 3)), (None, packed([1] * 3)), (2, None), (3, b"")
    )
    assert_same_rows(padded_df.drop("offsets"), [(6, packed([1] * 6 + [9, 9]))])
    assert padded_df.first().offsets == [0, 3]
    unpadded_df = build_sequences((1, packed(range(12))))
    assert_same_rows(
        unpadded_df.drop("offsets"), [(8, packed(range(8))), (4, packed(range(8, 12)))]
    )


def test_repeat_counts_satisfy_kkt_conditions():
    combinations = np.array(
        [
            (a, b, 12 - a - b)
            for a in range(13)
            for b in range(a + 1)
            if 0 <= 12 - a - b <= b
        ]
    )
    matrix = np.array([np.bincount(row, minlength=13)[1:] for row in combinations]).T
    for seed in range(20):
        demand = np.random.default_rng(seed).integers(0, 1000, 12) * np.linspace(
            1, seed / 10, 12
        )
        repeat_counts = solve_repeat_counts(combinations, np.append(0, demand))
        gradient = matrix.T @ (demand - matrix @ repeat_counts)
        assert (
            repeat_counts.min() >= 0
            and gradient.max() < 1e-3
            and abs(gradient @ repeat_counts) < 1e-3
        )


def test_plan_packs_most_of_large_corpus_without_splitting():
    histogram = np.append(0, (1e7 * np.exp(-np.arange(2048) / 1500)).astype(int))
    runs = plan_runs(histogram, 2048, max_depth=4)
    assert np.array_equal(
        np.bincount([run.length for run in runs], [run.count for run in runs]),
        histogram,
    )
    assert (
        sum(run.count for run in runs if run.stride == 2048) > 0.99 * histogram.sum()
        and len(runs) < 12_000
    )


def test_handles_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_path(queries.BYTE_TOKENIZER), 1
        ).collect()
        == []
    )
