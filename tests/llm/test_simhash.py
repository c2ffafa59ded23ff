import random

import numpy as np
import pytest
import xxhash

from sitelink.llm import queries, simhash
from tests.helpers import assert_same_rows, make_df, read_table, tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_table,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def classes(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_simhash_dedup_matches_brute_force(spark, datasets, tmp_path):
    texts = [
        *(doc["text"] for doc in read_table(datasets / "sf0.01", "documents")),
        *EDGE_CASE_TEXTS,
        generate_text(400_000, "long"),
    ]
    rows = [
        *enumerate([*texts, "A b C", "a B\nc", "É", "é"]),
        (None, texts[3]),
        (5, texts[5]),
        (5, texts[6]),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = classes(
        fingerprints, find_near_duplicate_pairs(list(set(fingerprints)), 4)
    )
    docs_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id, other_fingerprint in docs_with_ids
                if other_fingerprint in components[fingerprint]
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert max(map(len, components.values())) > 1
    assert_same_rows(
        queries.simhash_dedup(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "max_distance, segment_bits, cell_size",
    [(4, 2, 2048), (4, 4, 60), (2, 8, 12), (0, 2, 5)],
)
def test_preserves_connected_components_with_fine_or_oversized_buckets(
    spark, at_scale, max_distance, segment_bits, cell_size
):
    rng = random.Random(segment_bits)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(900):
        base_fingerprint = (
            fingerprints[0] if rng.random() < 0.3 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = tuples(
        simhash.build_fingerprint_edges(
            fingerprints_df, max_distance, segment_bits, cell_size
        )
    )
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark, at_scale):
    long_text = generate_text(3000, "long")
    other_text = generate_text(50, "other")
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (9, other_text),
        (9, other_text),
        (3, "same id"),
        (5, None),
        (6, " "),
    ]
    docs = documents(spark, [*rows, (None, "alone")])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (3, long_text + " more"),
        (9, other_text),
        (3, "same id"),
        (5, None),
        (None, "alone"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).collect() == []
