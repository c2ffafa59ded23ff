"""Finding and masking credentials with one combined automaton.

All rules are compiled into one transition array that travels with the tasks. A single pass over a text's bytes,
from its end, marks where any rule's matches start, at a cost that doesn't depend on the number of rules. Only the
matches themselves are read again, to find their ends. Nothing is shuffled.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

from sitelink.llm.automaton import compile_automaton
from sitelink.llm.batches import (
    to_list_array,
    to_struct_array,
    utf8_bytes,
    apply_arrow_udf,
)

_SEPARATOR = 255


class SecretRule(NamedTuple):
    """A kind of secret. Matches of `pattern` are leftmost, longest and non-overlapping.

    A match that `valid` doesn't accept as a whole is passed over without being reported.
    """

    kind: str
    pattern: str
    valid: str | None = None


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)

# Values given to a telling name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{6,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", "gh[oprsu]_[A-Za-z0-9]+", ".{40,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]+", ".{20,}"),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("url_password", r"://[\w.%-]+:[\w.%+!$-]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Every secret in a text as (`kind`, `start`, `end`), in code points from 0 with the end exclusive.

    Spans are ordered by start, then by rule; those of different rules may overlap. A null or empty text has none.
    Each row is scanned whole and on its own, so no other row or column has any effect.
    """
    return apply_arrow_udf(
        _get_scanner(tuple(rules)).spans,
        "array<struct<kind: string, start: int, end: int>>",
        text,
    )


def without_secrets(
    text: Column | str,
    mask: str = "[SECRET]",
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> Column:
    """The text with one `mask` for each stretch of overlapping secrets. All else stays as it is, a null too."""
    scanner = _get_scanner(tuple(rules))

    def masked(texts: pa.Array) -> pa.Array:
        results = texts.to_pylist()
        for row, spans in enumerate(scanner.spans(texts).to_pylist()):
            kept, position = [], 0
            for span in spans:
                if span["start"] >= position:
                    kept.append(results[row][position : span["start"]])
                position = max(position, span["end"])
            if spans:
                results[row] = mask.join([*kept, results[row][position:]])
        return pa.array(results, pa.string())

    return apply_arrow_udf(masked, "string", text)


def format_spans(spans: Column) -> Column:
    """Spans as one text: kind:start:end, joined by commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


class _Scanner:
    """The combined automaton that finds starts, and per rule one that follows a match to its end."""

    def __init__(self, rules: tuple[SecretRule, ...]) -> None:
        self.kinds = [rule.kind for rule in rules]
        self.starts = compile_automaton(
            [rule.pattern for rule in rules], find_starts=True
        )
        self.followers = []
        for rule in rules:
            table, accepts = compile_automaton(
                [rule.pattern, rule.valid or rule.pattern]
            )
            can_match = accepts & 1 > 0
            while (gained := can_match[table].any(axis=1) & ~can_match).any():
                can_match |= gained
            self.followers.append(
                (table.tolist(), accepts.tolist(), can_match.tolist())
            )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = utf8_bytes(texts)
        data = np.insert(data, bounds[1:], _SEPARATOR)
        bounds = bounds + np.arange(len(bounds))
        starting = self.starts.accepts.take(self.starts.states(data[::-1]))[::-1]
        marked = np.flatnonzero(starting)

        found, content = [], memoryview(data)
        for rule in range(len(self.kinds)):
            end = 0
            for start in marked[starting[marked] >> rule & 1 > 0].tolist():
                if start >= end:
                    end, is_valid = self._follow(rule, content, start)
                    if is_valid:
                        found.append((start, rule, end))

        starts, rules, ends = np.array(sorted(found), np.int64).reshape(-1, 3).T
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        places = np.stack(
            [bounds[np.searchsorted(bounds, starts, "right") - 1], starts, ends]
        )
        origin, start, end = (places - np.searchsorted(continuations, places)).astype(
            np.int32
        )
        spans = to_struct_array(
            kind=pa.array(self.kinds).take(rules),
            start=start - origin,
            end=end - origin,
        )
        return to_list_array(np.searchsorted(starts, bounds), spans)

    def _follow(self, rule: int, content: memoryview, start: int) -> tuple[int, bool]:
        """The end of the longest match from `start`, and whether that match is valid."""
        table, accepts, can_match = self.followers[rule]
        state = 0
        position = start
        longest = (start, False)
        while can_match[state := table[state][content[position]]]:
            position += 1
            if accepts[state] & 1:
                longest = position, accepts[state] == 0b11
        return longest


_get_scanner = cache(_Scanner)
