"""Language-agnostic, document-level quality signals that separate prose from menus, spam and generated repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitelink.llm.batches import (
    bounds_to_parent_indices,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)
from sitelink.llm.words import Words

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "separators": "|/\\",
    "brackets": "<>[]{}",
    "symbols": "#$%&*+=@^_~",
}

SIGNALS = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)

_PHRASE_WORDS = 4

# Count duplicate words within chunks of this size; otherwise every long text would look repetitive.
_CHUNK_WORDS = 100

_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of SIGNALS per text. All except `words` and `word_length` are fractions; null counts as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    data, bounds = utf8_bytes(texts)
    n_bytes = np.diff(bounds)
    byte_counts = np.bincount(
        np.repeat(np.arange(len(texts)) * 256, n_bytes) + data,
        minlength=256 * len(texts),
    )
    class_ratios = (
        byte_counts.reshape(-1, 256)
        @ _CLASS_OF_BYTE.astype(float)
        / np.maximum(n_bytes, 1)[:, None]
    )

    words = Words(texts)
    word_codes = words.flat.dictionary_encode().indices.to_numpy().astype(np.uint64)
    starts, phrase_bounds = words.windows(_PHRASE_WORDS)
    phrase_hashes = np.zeros(len(starts), np.uint64)
    for shift in range(0, _PHRASE_WORDS, 2):
        phrase_hashes = splitmix64(
            phrase_hashes
            + (word_codes[starts + shift] << 32 | word_codes[starts + shift + 1])
        )
    chunk_ids = (
        concat_ranges(np.zeros_like(words.counts), words.counts) // _CHUNK_WORDS
    ).astype(np.uint64)
    lines = pc.split_pattern(texts, "\n")
    line_codes = (
        lines.flatten().dictionary_encode().indices.to_numpy().astype(np.uint64)
    )
    return np.column_stack(
        [
            class_ratios,
            words.counts,
            n_bytes / np.maximum(words.counts, 1),
            _duplicate_ratio(splitmix64(chunk_ids << 32 | word_codes), words.bounds),
            _duplicate_ratio(phrase_hashes, phrase_bounds),
            _duplicate_ratio(line_codes, lines.offsets.to_numpy()),
        ]
    )


def _duplicate_ratio(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in the same text."""
    shift = np.uint64(64 - len(bounds).bit_length())
    keys = np.sort(
        bounds_to_parent_indices(bounds).astype(np.uint64) << shift
        | codes & (np.uint64(1) << shift) - np.uint64(1)
    )
    duplicate_row_indices = (keys[1:][keys[1:] == keys[:-1]] >> shift).astype(np.int64)
    return np.bincount(duplicate_row_indices, minlength=len(bounds) - 1) / np.maximum(
        np.diff(bounds), 1
    )
