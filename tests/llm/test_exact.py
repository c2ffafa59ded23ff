import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from sitelink.llm import exact, queries
from sitelink.llm.exact import DuplicateLedger, drop_exact_duplicates
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_table,
)


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_exact_dedup_matches_brute_force(spark, datasets, tmp_path):
    texts = [
        *(doc["text"] for doc in read_table(datasets / "sf0.01", "documents")),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["\tlead trail ", "lead trail"]
    rows = [
        *enumerate([*texts, *[generate_text(400_000, "long")] * 2]),
        (None, texts[1]),
        (None, "no id"),
        (2, texts[2]),
    ]
    assert_same_rows(
        queries.exact_dedup(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
        ),
        brute_force_exact_dedup(rows),
    )


def test_recovers_state_after_crash_and_keeps_rows_on_hash_collision(
    spark, at_scale, tmp_path
):
    (input_dir := tmp_path / "in box+[1]%20").mkdir()
    batches = [
        [(5, "ab"), (6, "cd"), (7, "ab"), (8, "xyz")],
        [(1, "ab"), (9, "cd"), (2, "ef"), (3, "long")],
    ]

    def make_ledger():
        return DuplicateLedger(
            spark,
            str(input_dir),
            str(tmp_path / "ledger"),
            lambda text: length(text).cast("string"),
        )

    write_table(input_dir, "first", DOCUMENTS_SCHEMA, batches[0])
    make_ledger().catch_up()
    write_table(input_dir, "second", DOCUMENTS_SCHEMA, batches[1])
    with patch.object(exact, "_texts_at", side_effect=InterruptedError), pytest.raises(
        StreamingQueryException
    ):
        make_ledger().catch_up()
    resumed = make_ledger().catch_up()

    groups_df = resumed.groups().select("doc_id", "keep_id", "group_size", "kept")
    assert_same_rows(
        groups_df, [row[:4] for row in brute_force_exact_dedup(sum(batches, []))]
    )
    assert_same_rows(
        resumed.decisions().filter("is_copy").select("doc_id", "first_id"),
        [(7, 5), (1, 5)],
    )
    assert list(
        (tmp_path / "ledger/state/state").rglob("*.changelog")
    ), "the state is not in RocksDB"


def test_deduplication_preserves_all_columns(spark):
    docs_df = documents(
        spark,
        [(2, "a  b"), (1, "a\nb"), (3, None), (4, ""), (5, "c"), (5, "c"), (None, "d")],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(deduped_df.first()[2:]) == {
        "extra"
    }
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "a\nb"), (3, None), (5, "c"), (None, "d")],
    )


def test_handles_empty_table_and_empty_input_directory(spark, tmp_path):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    (tmp_path / "inbox").mkdir()
    assert (
        DuplicateLedger(spark, str(tmp_path / "inbox"), str(tmp_path / "ledger"))
        .catch_up()
        .groups()
        .collect()
        == []
    )
