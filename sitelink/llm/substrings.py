"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference and is split into blocks small enough for one task. Each document is factored
against every block that could contain a long match. Anchors (minimizers) identify those blocks:

1. A window's anchor is the minimum hash of its word n-grams, so identical windows have the same anchor. Consecutive
   windows with the same anchor form a passage. Passages whose anchor occurs only once cannot be duplicates and are
   filtered out, so most text is never indexed.
2. The remaining passages are partitioned by anchor into reference blocks, and a suffix array is built per block.
   A skewed anchor would produce an oversized block, so its windows are partitioned individually by full-window hash.
3. Each passage is greedily parsed into the longest factors found elsewhere in its block. A standard parse would miss
   duplicates that span two factors, so parsing resumes at the first window that crosses a factor boundary.

Hashes are used only to select the block. Factors are compared word by word, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, inline, xxhash64

from sitelink.llm.batches import (
    to_list_array,
    offsets,
    bounds_to_parent_indices,
    concat_ranges,
    slice_batches,
    to_struct_array,
    apply_arrow_udf,
)
from sitelink.llm.words import Words
from sitelink.operators.rows import with_columns_computed_once
from sitelink.operators.scratch import materialize

_HASH_BUCKETS = 1 << 16
_OCCURRENCES_SCHEMA = "places array<struct<key: long, version: int, start: int>>"
_REMAINDER_SCHEMA = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, anchor_words: int = 12, crowd: int = 2000
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the input.

    Reads `doc_id` and `text` and ignores other columns. For each row, returns `doc_id`, `n_words`, `n_removed`,
    the removed `spans` (zero-based word offsets, end exclusive) and `text`, the remaining words joined by single
    spaces. All occurrences are removed, including repeats within a single document.

    Null text is treated as empty. Each row is a separate document, even if its id is null or duplicated, so
    identical rows count as duplicates of each other. `anchor_words` and `crowd` (the approximate maximum number
    of distinct passages per anchor in a block) affect only performance.
    """
    anchor_words = min(anchor_words, window)
    keyed_docs = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("key"))

    emit_anchors = partial(_emit_anchor_rows, window=window, anchor_words=anchor_words)
    anchors = keyed_docs.select("key", "text").mapInArrow(
        emit_anchors, "key long, anchor long, lot int"
    )
    # The minimum of n random hash buckets (`lot`) is about _HASH_BUCKETS / n. This cardinality estimate separates
    # anchors with many distinct passages from those with many copies of a few passages.
    is_skewed = (count("*") > crowd) & (F.min("lot") < 4 * _HASH_BUCKETS / crowd)
    anchor_stats = anchors.groupBy("anchor").agg(
        count("*").alias("n"), is_skewed.alias("is_crowded")
    )
    repeated_anchors = materialize(anchor_stats.filter("n > 1").drop("n"))
    anchors_by_doc = (
        anchors.join(repeated_anchors, "anchor")
        .groupBy("key")
        .agg(
            collect_set("anchor").alias("repeated"),
            collect_set(expr("if(is_crowded, anchor, null)")).alias("crowded"),
        )
    )

    # Both joins read the same columns of `keyed_docs`, which lets Spark shuffle the texts only once.
    emit_passages = partial(
        _emit_passage_rows, window=window, anchor_words=anchor_words
    )
    factors = (
        keyed_docs.join(anchors_by_doc, "key")
        .withColumn("version", F.hash("text"))
        .mapInArrow(emit_passages, f"route long, passage string, {_OCCURRENCES_SCHEMA}")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_emit_factor_rows, window=window),
            f"{_OCCURRENCES_SCHEMA}, factors array<struct<skip: int, length: int>>",
        )
        .select("factors", inline("places"))
        .select("key", "version", "start", inline("factors"))
    )
    span = expr("struct(version, start + skip as start, length)")
    spans_by_key = factors.groupBy("key").agg(collect_set(span).alias("found"))
    # A secondary hash (`version`) disambiguates rows whose keys collide.
    doc_spans = F.filter("found", lambda span: span.version == col("version"))
    return (
        with_columns_computed_once(
            keyed_docs.join(spans_by_key, "key", "left"), version=F.hash("text")
        )
        .select(
            "doc_id",
            apply_arrow_udf(
                _remove_duplicate_spans, _REMAINDER_SCHEMA, "text", doc_spans
            ).alias("remainder"),
        )
        .select("doc_id", "remainder.*")
    )


def _find_anchored_passages(
    words: Words, ngram_hashes: np.ndarray, window: int, ngrams_per_window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, starting word offset and window count of each passage."""
    rolling_min, covered = ngram_hashes, 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    starts, bounds = words.windows(window)
    anchors = rolling_min[starts].view(np.int64)

    run_bounds = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, bounds)
    # Split long runs, since periodic text can keep the same anchor indefinitely.
    n_parts = -(-np.diff(run_bounds) // ngrams_per_window)
    first_windows = np.repeat(
        run_bounds[:-1], n_parts
    ) + ngrams_per_window * concat_ranges(np.zeros_like(n_parts), n_parts)
    return (
        anchors[first_windows],
        starts[first_windows],
        np.diff(first_windows, append=len(starts)),
    )


def _emit_anchor_rows(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit each passage's anchor and a hash bucket (`lot`) derived from its words.

    The row is emitted twice if the anchor recurs nearby, since the passage may then contain an internal repeat.
    """
    ngrams_per_window = window - anchor_words + 1
    for docs in slice_batches(batches, "text"):
        words = Words(docs["text"])
        ngram_hashes = words.gram_hashes(anchor_words)
        anchors, starts, n_windows = _find_anchored_passages(
            words, ngram_hashes, window, ngrams_per_window
        )
        nearby_hashes = sliding_window_view(
            np.pad(ngram_hashes.view(np.int64), (0, 2 * ngrams_per_window)),
            2 * ngrams_per_window,
        )[starts]
        n_copies = np.minimum(
            np.count_nonzero(nearby_hashes == anchors[:, None], axis=1), 2
        )
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        prefix_sums = np.cumsum(ngram_hashes)
        buckets = (
            prefix_sums[starts + n_windows + ngrams_per_window - 2]
            - prefix_sums[starts]
            + ngram_hashes[starts]
        ) % _HASH_BUCKETS
        anchor_batch = pa.record_batch(
            {
                "key": docs["key"].take(row_indices),
                "anchor": anchors,
                "lot": buckets.astype(np.int32),
            }
        )
        yield anchor_batch.take(np.arange(len(starts)).repeat(n_copies))


def _emit_passage_rows(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit passages with a repeated anchor, deduplicated per batch slice, with their occurrences in `places`."""
    ngrams_per_window = window - anchor_words + 1
    for docs in slice_batches(batches, "text"):
        words = Words(docs["text"])
        anchors, starts, n_windows = _find_anchored_passages(
            words, words.gram_hashes(anchor_words), window, ngrams_per_window
        )
        is_skewed = np.isin(anchors, docs["crowded"].flatten())
        use_anchor_key = np.isin(anchors, docs["repeated"].flatten()) & ~is_skewed
        yield _group_passage_occurrences(
            docs,
            words,
            anchors[use_anchor_key],
            starts[use_anchor_key],
            n_windows[use_anchor_key] + window - 1,
        )
        if is_skewed.any():
            window_starts = concat_ranges(starts[is_skewed], n_windows[is_skewed])
            partition_keys = words.gram_hashes(window)[window_starts].view(np.int64)
            for chunk in np.array_split(
                np.argsort(partition_keys),
                1 + len(window_starts) * window // len(words.flat),
            ):
                yield _group_passage_occurrences(
                    docs,
                    words,
                    partition_keys[chunk],
                    window_starts[chunk],
                    np.full(len(chunk), window),
                )


def _group_passage_occurrences(
    docs: pa.RecordBatch,
    words: Words,
    partition_keys: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    encoded = words.joined(starts, lengths).dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes)
    bounds = offsets(np.bincount(codes))
    row_indices = np.searchsorted(words.bounds, starts[order], "right") - 1
    occurrences = to_struct_array(
        key=docs["key"].take(row_indices),
        version=docs["version"].take(row_indices),
        start=(starts[order] - words.bounds[row_indices]).astype(np.int32),
    )
    return pa.record_batch(
        {
            "route": partition_keys[order[bounds[:-1]]],
            "passage": encoded.dictionary,
            "places": to_list_array(bounds, occurrences),
        }
    )


def _emit_factor_rows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit each block's factors. The last `route` may continue in the next block, so its distinct passages carry over."""
    carryover = []
    for batch in slice_batches(batches, "passage"):
        block = pa.concat_batches([*carryover, batch])
        encoded = block["passage"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_occurrences = np.bincount(
            codes, pc.list_value_length(block["places"]).to_numpy()
        )
        factors = find_greedy_factors(
            Words(encoded.dictionary), n_occurrences > 1, window
        ).take(codes)
        parsed = pa.record_batch({"places": block["places"], "factors": factors})
        yield parsed.filter(pc.greater(pc.list_value_length(factors), 0))

        partition_keys = block["route"].to_numpy()
        last_key_start = np.searchsorted(partition_keys, partition_keys[-1])
        carryover = [
            block.take(
                last_key_start + np.unique(codes[last_key_start:], return_index=True)[1]
            )
        ]


def find_greedy_factors(
    passages: Words, is_duplicated: np.ndarray, window: int
) -> pa.ListArray:
    """Return each passage's factors of at least `window` words, as a word offset (`skip`) and a `length`.

    `is_duplicated` flags passages that occur more than once in the reference.
    """
    starts, bounds = passages.windows(window)
    passage_indices = bounds_to_parent_indices(bounds)
    suffix_lengths = passages.bounds[passage_indices + 1] - starts
    match_lengths = np.where(
        is_duplicated[passage_indices],
        suffix_lengths,
        _longest_match_lengths(passages, starts, suffix_lengths),
    )

    candidates = np.append(np.flatnonzero(match_lengths >= window), len(starts))
    is_factor_start = np.zeros(len(starts), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while len(cursors):
        cursors = candidates[np.searchsorted(candidates, cursors)]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        is_factor_start[cursors] = True
        cursors = cursors + match_lengths[cursors] - window + 1

    factor_starts = np.flatnonzero(is_factor_start)
    word_offsets = factor_starts - bounds[passage_indices[factor_starts]]
    factors = to_struct_array(
        skip=word_offsets.astype(np.int32),
        length=match_lengths[factor_starts].astype(np.int32),
    )
    return to_list_array(offsets(is_factor_start)[bounds], factors)


def _longest_match_lengths(
    passages: Words, starts: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Return the length in words of each suffix's longest common prefix (LCP) with any other suffix.

    The longest match is always adjacent in the suffix array.
    """
    width = int(suffix_lengths.max()) + 1
    symbols = np.pad(
        passages.flat.dictionary_encode().indices.to_numpy() + 1, (0, width)
    )
    suffixes = sliding_window_view(symbols, width)[starts]
    suffixes *= np.arange(width) < suffix_lengths[:, None]
    order = np.argsort(suffixes.view(f"V{suffixes.itemsize * width}").ravel())
    suffixes = suffixes[order]
    lcp = np.argmax((suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0), axis=1)
    match_lengths = np.empty(len(starts), np.int64)
    match_lengths[order] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return match_lengths


def _remove_duplicate_spans(texts: pa.Array, factors: pa.ListArray) -> pa.StructArray:
    """Merge each text's factors into spans and remove those spans from the text."""
    words = Words(texts)
    n_words = len(words.flat)
    flat_factors = factors.flatten()
    n_factors = pc.list_value_length(factors).fill_null(0).to_numpy()
    starts = (
        np.repeat(words.bounds[:-1], n_factors) + flat_factors.field("start").to_numpy()
    )
    ends = starts + flat_factors.field("length").to_numpy()
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_words + 1)
        - np.bincount(ends, minlength=n_words + 1)
    )
    is_retained = coverage[:-1] == 0

    run_bounds = np.union1d(
        np.flatnonzero(is_retained[1:] != is_retained[:-1]) + 1, words.bounds
    )
    is_duplicate_run = ~is_retained[run_bounds[:-1]]
    starts = run_bounds[:-1][is_duplicate_run]
    ends = run_bounds[1:][is_duplicate_run]
    span_bounds = np.searchsorted(starts, words.bounds)
    doc_starts = words.bounds[bounds_to_parent_indices(span_bounds)]
    spans = to_struct_array(
        start=(starts - doc_starts).astype(np.int32),
        end=(ends - doc_starts).astype(np.int32),
    )
    retained_bounds = offsets(is_retained)[words.bounds]
    return to_struct_array(
        n_words=words.counts,
        n_removed=words.counts - np.diff(retained_bounds),
        spans=to_list_array(span_bounds, spans),
        text=pc.binary_join(
            to_list_array(retained_bounds, words.flat.filter(is_retained)), " "
        ),
    )
