"""Byte-level BPE tokenization with token ids cached per distinct word."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from sitelink.llm.batches import (
    to_binary_array,
    offsets,
    shared,
    utf8_bytes,
    apply_arrow_udf,
)

ID_BYTES = 4

# Per-worker cache limits: the number of entries (about 150 bytes each) and the longest word worth caching.
MAX_CACHED_WORDS = 750_000
MAX_CACHED_WORD_BYTES = 32

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?)#$%&*"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, tokenizer_file: str, end_id: int) -> Column:
    """Return a text's token ids followed by `end_id`, packed as little-endian 32-bit integers.

    Null text is treated as empty. `tokenizer_file` must be in the `tokenizers` library format. It is read on the
    driver and broadcast.
    """
    return apply_arrow_udf(make_token_encoder(tokenizer_file, end_id), "binary", text)


def make_token_encoder(
    tokenizer_file: str, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Return the equivalent of `token_ids` for Arrow arrays, for tasks that process the ids further in Python."""
    encoder = shared(_CachingEncoder(Path(tokenizer_file).read_text("utf-8")))
    return lambda texts: encoder.value.encode(texts, end_id)


class _CachingEncoder:
    """A tokenizer with a per-word cache. As a broadcast value, it persists on each worker across tasks."""

    def __init__(self, config_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits_at_words = _splits_at_words(json.loads(config_json))
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        data, bounds = utf8_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.splits_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)

        encoded = np.array(list(map(self.known.get, distinct_words)), object)
        is_cache_miss = np.equal(encoded, None)
        encoded[is_cache_miss] = self._learn(distinct_words[is_cache_miss])
        ids, id_bounds = utf8_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        id_bounds = id_bounds[np.searchsorted(word_bounds, bounds)] // ID_BYTES
        ids = np.insert(ids.view("<u4"), id_bounds[1:], end_id)
        return to_binary_array(
            ids.view(np.uint8), (id_bounds + np.arange(len(id_bounds))) * ID_BYTES
        ).cast(pa.binary())

    def _learn(self, words: np.ndarray) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, lengths = [], []
        for batch in np.array_split(words, 1 + len(words) // 4096):
            for encoding in self.tokenizer.encode_batch_fast(
                list(map(bytes.decode, batch)), add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        encoded = to_binary_array(
            np.array(ids, "<u4").view(np.uint8),
            offsets(np.array(lengths, int)) * ID_BYTES,
        )
        encoded = encoded.to_numpy(zero_copy_only=False)
        remaining_capacity = MAX_CACHED_WORDS - len(self.known)
        self.known.update(
            entry
            for entry in zip(words[:remaining_capacity], encoded)
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        return encoded


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer uses standard byte-level pre-tokenization and no added token spans a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            _find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag positions where the tokenizer splits regardless of context, so identical words yield identical chunks."""
    padded = np.pad(data, (3, 1))
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_whitespace_start = ((current == 0x20) | (current == 0x0A)) & ~may_follow_space
    is_letter = (padded | 0x20) - ord("a") < 26
    is_line_start = np.roll(is_whitespace_start, 1) & (prev1 == 0x0A) & is_letter[3:]
    return (
        is_whitespace_start
        | is_line_start
        | is_letter[2:-1] & _IS_PUNCTUATION.take(current)
    )
