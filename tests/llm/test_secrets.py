"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from sitelink.llm import queries
from sitelink.llm.automaton import compile_automaton
from sitelink.llm.secrets import (
    DEFAULT_RULES,
    find_secret_spans,
    format_spans,
    without_secrets,
)
from tests.helpers import assert_same_rows, get_physical_plan, read_table
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, write_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

FRAGMENTS = [
    *(
        "token",
        "ToKeN",
        "toKen",
        "secret",
        "passwd",
        "password",
        "api_key",
        "APIKEY",
        "AKIA",
        "ABCDEFGH",
        "ghp_",
    ),
    *(
        "=",
        ":",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
        "abcdef012345",
        "a",
        "xyz",
        ".",
        "@",
        "://",
        "eyJ",
    ),
    *(
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
        "eyJa.eyJb.",
        "://me:",
        "xoxb-",
    ),
]


def reference_scan_result(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        find_all_spans(text),
    )


def find_all_spans(text):
    spans = sorted(
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if re.fullmatch(rule.valid or rule.pattern, match[0], re.ASCII)
    )
    return ",".join(span for *_, span in spans)


def test_secret_scan_matches_regex_reference(spark, datasets, tmp_path):
    rng = random.Random(4)
    texts = [
        *(doc["text"] for doc in read_table(datasets / "sf0.01", "documents")),
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(6000)),
        *EDGE_CASE_TEXTS,
        "é" * 1_500_000 + "token=" + "x" * 5000,
    ]
    rows = [*enumerate(texts), (None, "token=abcdef"), (1, texts[1])]
    result = queries.secret_scan(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    expected = [reference_scan_result(*row) for row in rows]
    assert {
        span.partition(":")[0] for row in expected for span in row[-1].split(",")
    } > {r.kind for r in DEFAULT_RULES}
    assert_same_rows(result, expected)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_match_below_min_length_still_consumes_input(spark):
    docs = documents(
        spark,
        [(1, "secret: token: abcdefgh"), (2, "😀 token=abcdef"), (3, "token=abcde")],
    )
    assert_same_rows(
        docs.select("doc_id", format_spans(find_secret_spans("text"))),
        [(1, ""), (2, "assign:2:14"), (3, "")],
    )


def test_redaction_merges_overlapping_secrets_and_preserves_clean_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, f"é token = {'0f' * 20}Z, then AKIA{'A' * 16}"),
    ]
    redacted_df = documents(spark, rows).select("doc_id", without_secrets("text"))
    assert_same_rows(redacted_df, [*rows[:-1], (-1, "é [SECRET], then [SECRET]")])
    assert documents(spark, []).select(without_secrets("text")).collect() == []


def test_automata_are_minimal():
    dfa = compile_automaton(["(a|b)*abb"])
    equivalent_dfa = compile_automaton(["(a*b*)*ab{2}"])
    assert len(dfa.transitions) == 5 and np.array_equal(
        dfa.transitions, equivalent_dfa.transitions
    )


def test_vectorized_scan_matches_sequential_scan_for_non_synchronizing_automaton():
    parity_dfa = compile_automaton(["(b*ab*a)*b*ab*"])
    data = np.random.default_rng(0).choice(np.frombuffer(b"ab", np.uint8), 3000)
    assert np.array_equal(
        parity_dfa.accepts[parity_dfa.states(data)], np.cumsum(data == ord("a")) % 2
    )


@pytest.mark.parametrize("pattern", [r"(a)\1", r"\bkey", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises((re.error, ValueError)):
        compile_automaton([pattern])
