"""Exact Jaccard similarity self-join on trigram sets.

As in `cosine`, texts are blocked on the first trigram they could share, rarest first, and oversized blocks are
split on the next one. The trigram vocabulary is limited, so blocks grow with the input, and every split multiplies
their rows. Only blocks too large for a single task are therefore split before the shuffle; the rest are split after.

Each set is also hashed into a bitmap. Every bit that differs between two bitmaps implies an unshared trigram, which
prunes nearly all candidates in a few instructions (Sandes, Teodoro and Melo, "Bitmap filter", Information Systems 2020).
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from sitelink.operators.joins import lookup
from sitelink.operators.rows import repartition_evenly, union_all
from sitelink.operators.scratch import materialize

# Comparing bitmaps is tens of times cheaper than splitting a row.
PAIRS_PER_ROW = 48

# Number of top trigrams ranked by frequency. The rest count as equally rare, as any order gives the exact result.
RANKED_TRIGRAMS = 8192

# A task holds all texts of a block in memory, at about 50 bytes per character.
MAX_BLOCK_CHARS = 8 << 20

_BUCKET_CHARS = 1 << 19
_ITEMS_PER_BATCH = 1 << 16
_PAIRS_PER_SORTED_ROW = 8
_NO_MORE_SHARED = -1
_FLOAT_TOLERANCE = 1e-9
_REFINED_BLOCK_SCHEMA = (
    "text string, block bigint, trigram bigint, passed int, skipped int"
)


def similar_trigram_pairs(
    texts: DataFrame, threshold: float, pairs_per_row: int = PAIRS_PER_ROW
) -> DataFrame:
    """Return each pair (`left`, `right`, `similarity`) at or above `threshold` exactly once.

    `texts` is a single-column DataFrame and is deduplicated first.
    """
    distinct_texts = materialize(
        repartition_evenly(
            texts.toDF("text").where("length(text) >= 3"), "text"
        ).distinct()
    )
    positions = distinct_texts.selectExpr(
        "text", "explode(sequence(1, length(text) - 2)) as place"
    )
    counts = positions.groupBy(expr("substr(text, place, 3) as trigram")).count()
    top_trigrams = (
        counts.orderBy(desc("count")).limit(RANKED_TRIGRAMS).toArrow().to_pydict()
    )
    frequencies = dict(
        zip(
            _encode_trigrams("".join(top_trigrams["trigram"]))[::3].tolist(),
            top_trigrams["count"],
        )
    )
    split_blocks = partial(_refine_blocks, frequencies=frequencies, threshold=threshold)

    rows = distinct_texts.selectExpr(
        "text", "0L as block", "0 as passed", "0 as skipped"
    )
    levels = []
    n_chars = 0
    while True:
        rows = rows.mapInArrow(split_blocks, _REFINED_BLOCK_SCHEMA).withColumn(
            "block", xxhash64("block", "trigram")
        )
        block_sizes = materialize(
            rows.groupBy("block", "trigram").agg(F.sum(length("text")).alias("n_chars"))
        )
        is_oversized = (col("n_chars") > MAX_BLOCK_CHARS) & (
            col("trigram") != _NO_MORE_SHARED
        )
        n_oversized, n_level_chars = block_sizes.agg(
            count_if(is_oversized), F.sum(when(~is_oversized, col("n_chars")))
        ).first()
        rows = rows.drop("trigram")
        n_chars = n_chars + (n_level_chars or 0)
        if not n_oversized:
            break
        oversized = materialize(block_sizes.where(is_oversized).select("block"))
        levels.append(lookup(rows, oversized, "block", "left_anti"))
        rows = materialize(lookup(rows, oversized, "block", "left_semi"))

    def find_bucket_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_similar_pairs(
            pa.Table.from_batches(list(batches)), frequencies, threshold, pairs_per_row
        )

    n_buckets = max(
        n_chars // _BUCKET_CHARS, 4 * texts.sparkSession.sparkContext.defaultParallelism
    )
    blocks = union_all([*levels, rows]).withColumn(
        "bucket", pmod("block", lit(n_buckets))
    )
    buckets = repartition_evenly(blocks, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        find_bucket_pairs, "left string, right string, similarity double"
    )


class _Members(NamedTuple):
    """Block memberships of texts. The blocking key is a text's first `passed` trigrams, minus `skipped` of them."""

    block: np.ndarray
    text: np.ndarray
    passed: np.ndarray
    skipped: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Members":
        return self._make(column[indexer] for column in self)


class _TrigramSets:
    """Trigram sets for a batch of texts, stored as a flat array of ranks with each set sorted rarest first."""

    def __init__(
        self, texts: pa.Array, frequencies: Mapping[int, int], threshold: float
    ) -> None:
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        positions = _expand_ranges(lengths.cumsum() - lengths, lengths - 2)
        code_indices, codes = pd.factorize(
            _encode_trigrams("".join(texts.to_numpy(zero_copy_only=False)))[positions]
        )
        order = np.lexsort(
            (codes, [frequencies.get(code, 0) for code in codes.tolist()])
        )
        self.codes = np.append(codes[order], _NO_MORE_SHARED)
        text_keys = np.arange(len(lengths) + 1) << 32
        entries = np.sort(
            text_keys[:-1].repeat(lengths - 2) | order.argsort()[code_indices]
        )
        self.entries = entries[np.diff(entries, prepend=-1) != 0]
        self.ranks = self.entries.astype(np.uint32)
        bounds = self.entries.searchsorted(text_keys)
        self.starts = bounds[:-1]
        self.sizes = np.diff(bounds)
        self.slack = (self.sizes * (1 - threshold + _FLOAT_TOLERANCE)).astype(np.int64)
        # Each set's share of a pair's maximum symmetric difference; also the most trigrams the smaller set can skip.
        self.spare = self.sizes * ((1 - threshold) / (1 + threshold) + _FLOAT_TOLERANCE)

    def split(self, rows: _Members) -> tuple[_Members, np.ndarray]:
        """Return one row per candidate next shared trigram, along with its rank.

        Skipping all remaining trigrams means no more are shared.
        """
        n_candidates = (
            np.minimum(
                self.slack[rows.text] - rows.skipped,
                self.sizes[rows.text] - rows.passed,
            )
            + 1
        )
        block, text, passed, skipped = (column.repeat(n_candidates) for column in rows)
        position = _expand_ranges(rows.passed, n_candidates)
        size = self.sizes[text]
        ranks = np.where(
            position < size,
            self.ranks.take(self.starts[text] + position, mode="clip"),
            len(self.codes) - 1,
        )
        return (
            _Members(
                block, text, np.minimum(position + 1, size), skipped + position - passed
            ),
            ranks,
        )

    def n_shared(
        self, left: np.ndarray, right: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Count, for each pair, how many of the right set's first `n` trigrams are in the left set."""
        search_keys = (left << 32).repeat(n) | self.ranks[
            _expand_ranges(self.starts[right], n)
        ]
        is_shared = (
            self.entries.take(self.entries.searchsorted(search_keys), mode="clip")
            == search_keys
        )
        return np.add.reduceat(is_shared, n.cumsum() - n)


def _refine_blocks(
    batches: Iterator[pa.RecordBatch], frequencies: Mapping[int, int], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Expand each row into one row per candidate next shared trigram."""
    for batch in batches:
        texts = batch["text"]
        sets = _TrigramSets(texts, frequencies, threshold)
        block, passed, skipped = (
            batch[name].to_numpy() for name in ("block", "passed", "skipped")
        )
        rows, ranks = sets.split(
            _Members(block, np.arange(len(texts)), passed, skipped)
        )
        columns = (
            rows.block,
            sets.codes[ranks],
            rows.passed.astype(np.int32),
            rows.skipped.astype(np.int32),
        )
        for chunk in _slice_by_weight(
            pc.binary_length(texts).to_numpy()[rows.text], _BUCKET_CHARS
        ):
            values = [
                texts.take(rows.text[chunk]),
                *(column[chunk] for column in columns),
            ]
            yield pa.record_batch(
                values, ["text", "block", "trigram", "passed", "skipped"]
            )


def _find_similar_pairs(
    bucket: pa.Table,
    frequencies: Mapping[int, int],
    threshold: float,
    pairs_per_row: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs in a bucket of complete blocks.

    To avoid duplicates, a pair is emitted only from the block keyed on its first shared trigrams.
    """
    texts = bucket["text"].combine_chunks()
    sets = _TrigramSets(texts, frequencies, threshold)
    trigram_bits = np.uint64(1) << (sets.ranks & 63)
    folded_bitmaps = np.bitwise_xor.reduceat(trigram_bits, sets.starts)
    high_bits = np.bitwise_xor.reduceat(
        trigram_bits * (sets.ranks >> 6 & 1), sets.starts
    )
    low_bits = folded_bitmaps ^ high_bits

    block, passed, skipped = (
        bucket[name].to_numpy() for name in ("block", "passed", "skipped")
    )
    members = _Members(pd.factorize(block)[0], np.arange(len(texts)), passed, skipped)
    for rows in _split_large_blocks(
        sets, members.take(np.lexsort((sets.sizes, members.block))), pairs_per_row
    ):
        right_indices, starts, n_candidates = _find_candidate_ranges(sets, rows)
        bitmaps = folded_bitmaps[rows.text]
        max_hamming = np.minimum(2 * sets.spare[rows.text], 64).astype(np.uint8)
        right_bitmaps = bitmaps[right_indices]
        for chunk in _slice_by_weight(n_candidates, _ITEMS_PER_BATCH):
            n = n_candidates[chunk]
            candidates = _expand_ranges(starts[chunk], n)
            hits = np.flatnonzero(
                np.bitwise_count(bitmaps[chunk].repeat(n) ^ right_bitmaps[candidates])
                <= max_hamming[chunk].repeat(n)
            )
            left, right = rows.text[chunk][
                n.cumsum().searchsorted(hits, "right")
            ], rows.take(right_indices[candidates[hits]])
            hamming_distance = sum(
                np.bitwise_count(half[left] ^ half[right.text])
                for half in (low_bits, high_bits)
            )
            is_candidate = hamming_distance <= sets.spare[left] + sets.spare[right.text]
            left, right = left[is_candidate], right.take(is_candidate)
            is_first_block = (
                sets.n_shared(left, right.text, right.passed)
                == right.passed - right.skipped
            )
            left, right = left[is_first_block], right.text[is_first_block]
            n_shared = sets.n_shared(left, right, sets.sizes[right])
            similarity = n_shared / (sets.sizes[left] + sets.sizes[right] - n_shared)
            if (is_similar := similarity >= threshold).any():
                pairs = [
                    texts.take(left[is_similar]),
                    texts.take(right[is_similar]),
                    similarity[is_similar],
                ]
                yield pa.record_batch(pairs, ["left", "right", "similarity"])


def _split_large_blocks(
    sets: _TrigramSets, members: _Members, pairs_per_row: int
) -> Iterator[_Members]:
    """Split oversized blocks while doing so lowers the cost. Input and output are sorted by block, then set size."""
    pending = [members]
    while pending:
        rows = pending.pop()
        rows = rows._replace(
            block=np.cumsum(np.diff(rows.block, prepend=rows.block[0]) != 0)
        )
        n_pairs = np.bincount(rows.block, _find_candidate_ranges(sets, rows)[2])
        should_split = n_pairs > pairs_per_row * np.bincount(rows.block)
        if should_split.any():
            refined, ranks = sets.split(rows.take(should_split[rows.block]))
            parent_blocks = refined.block
            sub_blocks = pd.factorize(refined.block << 32 | ranks)[0]
            refined = refined._replace(block=sub_blocks).take(
                np.sort(sub_blocks << 32 | np.arange(len(sub_blocks))) & 0xFFFFFFFF
            )
            should_split &= (
                np.bincount(
                    parent_blocks,
                    _find_candidate_ranges(sets, refined)[2] + _PAIRS_PER_SORTED_ROW,
                    len(n_pairs),
                )
                < n_pairs
            )
            refined = refined.take(should_split[parent_blocks])
            batch_starts = np.unique(
                refined.block.searchsorted(refined.block[::_ITEMS_PER_BATCH])
            )
            pending += [
                refined.take(slice(*bounds))
                for bounds in pairwise([*batch_starts, len(refined.block)])
            ]
        yield rows.take((~should_split & (n_pairs > 0))[rows.block])


def _find_candidate_ranges(
    sets: _TrigramSets, rows: _Members
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows eligible as a pair's smaller side, and each row's start and count in that array.

    A row's candidates are the eligible rows that precede it in its block.
    """
    is_eligible = rows.skipped <= sets.spare[rows.text]
    n_preceding = is_eligible.cumsum() - is_eligible
    starts = np.maximum.accumulate(
        np.where(np.diff(rows.block, prepend=-1) != 0, n_preceding, 0)
    )
    return np.flatnonzero(is_eligible), starts, n_preceding - starts


def _encode_trigrams(text: str) -> np.ndarray:
    """Encode the trigram at each position of `text` by packing its three code points into one integer."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    return code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return (starts + lengths - lengths.cumsum()).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _slice_by_weight(weights: np.ndarray, size: int) -> list[slice]:
    """Return consecutive slices whose weights each sum to roughly `size`."""
    starts = np.flatnonzero(np.diff((weights.cumsum() - weights) // size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts, len(weights)])]
