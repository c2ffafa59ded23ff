"""Word splitting and n-gram hashing for batches of text, backed by flat arrays."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitelink.llm.batches import to_list_array, offsets, concat_ranges, splitmix64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts split on ASCII whitespace. The words of text i are `flat[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        parts = split.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        self.flat = parts if is_word.all() else parts.filter(is_word)
        self.bounds = offsets(is_word)[split.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sliding window of `size` words within a text, and per-text offsets into those starts."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), offsets(n_windows)

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        return pc.binary_join(
            to_list_array(
                offsets(lengths), self.flat.take(concat_ranges(starts, lengths))
            ),
            " ",
        )

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each position. Hashes are stable across batches."""
        encoded = self.flat.dictionary_encode()
        word_hashes = xxh64(encoded.dictionary)[encoded.indices.to_numpy()]
        ngram_hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
        for shift in range(size):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
        return splitmix64(ngram_hashes)


def xxh64(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's UTF-8 bytes."""
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )
