"""Near-duplicate detection using SimHash and a similarity join on segment popcounts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment popcounts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. A grid-based range join finds candidate pairs, which are then verified
by exact Hamming distance.

Coordinates are assigned round-robin to g groups. Points within distance d differ in at most d groups, so they share
a cell in at least one of the grids spanning g - d groups. Larger corpora use more groups and therefore finer grids,
and any remaining oversized cells are subdivided until they fit. No pair within the distance threshold is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from sitelink.llm.batches import concat_ranges, apply_arrow_udf, align_batches_by_key
from sitelink.llm.prefilter import split_by_presence
from sitelink.llm.words import Words, xxh64
from sitelink.operators.components import connected_components, merge_components
from sitelink.operators.joins import lookup
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize, tidily

BITS = 64
HASH_SEED = 42

# Grids are sized so that, on average, a point shares its cell with at most this many unrelated points.
EXPECTED_RANDOM_NEIGHBOURS = 32

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash over a text's word shingles, including repeats, after ASCII lowercasing.

    A text with fewer than `shingle_words` words forms a single shingle. Null texts and texts with no words return 0.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


@tidily
def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts with no words have
    fingerprint 0 and are matched like any other. Duplicate rows and ids are preserved. `component_id` is null only
    if every id in the component is null. Columns other than `doc_id` and `text` are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    members = _with_components(fingerprints, max_distance)
    component_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


@tidily
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_classes` component, preserving all columns.

    The row with the smallest `doc_id` is kept (nulls last). Ties are broken by a hash of the text.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    fingerprints = docs.select(
        row_key.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    members = _with_components(materialize(fingerprints), max_distance)
    component_stats = members.groupBy("component").agg(
        F.min("identity").alias("keeper"), F.count("*").alias("n_rows")
    )
    duplicates = lookup(
        members, component_stats.filter("n_rows > 1"), "component", "inner"
    )
    duplicates = materialize(
        duplicates.selectExpr("identity", "identity = keeper as stays").distinct()
    )
    keyed_docs = docs.select(row_key.alias("identity"), struct("*").alias("row"))
    candidates, unique_docs = split_by_presence(keyed_docs, duplicates, ["identity"])
    deduplicated = (
        candidates.join(duplicates, "identity", "left")
        .filter("stays is not false")
        .dropDuplicates(["identity"])
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segment_bits: int = 2,
    cell_size: int = 2048,
) -> DataFrame:
    """Build edges (`src`, `dst`) between distinct `fingerprint` values.

    The edges produce the same connected components as the set of all pairs within `max_distance`. `segment_bits`
    and `cell_size` (the maximum number of points compared per cell) do not affect those components.
    """
    if BITS % segment_bits or not 0 <= max_distance < BITS // segment_bits:
        raise ValueError(
            "segments must divide a fingerprint evenly, and outnumber max_distance"
        )
    distinct = fingerprints.select("fingerprint").distinct()
    points = materialize(
        distinct.withColumn(
            "point", _unary_encode_segments(col("fingerprint"), segment_bits)
        )
    )
    grid_masks = _build_grid_masks(points.count(), max_distance, segment_bits)
    cells = array(
        *(xxhash64(lit(mask), col("point").bitwiseAND(mask)) for mask in grid_masks)
    )
    assignments = points.withColumn("cell", explode(cells))

    final_assignments = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("n_points"), varying_bits.alias("varying")
        )
        is_oversized = (col("n_points") > cell_size) & (
            bit_count("varying") > max_distance
        )
        oversized_cells = materialize(cell_stats.filter(is_oversized).drop("n_points"))
        if oversized_cells.isEmpty():
            break
        final_assignments.append(assignments.join(oversized_cells, "cell", "left_anti"))
        # Split each cell's varying bits into d + 1 groups. Fingerprints within distance d must match on at least one.
        bit_groups = oversized_cells.select(
            "cell",
            explode(_split_mask_round_robin(col("varying"), max_distance + 1)).alias(
                "bits"
            ),
        )
        replicated = assignments.join(bit_groups, "cell")
        subcell = xxhash64("cell", "bits", col("fingerprint").bitwiseAND(col("bits")))
        assignments = materialize(
            replicated.select("fingerprint", "point", subcell.alias("cell"))
        )

    return (
        union_all([assignments, *final_assignments])
        .repartition("cell")
        .sortWithinPartitions("cell", bit_count("point"))
        .mapInArrow(
            partial(_find_edges_in_cells, max_distance=max_distance),
            "src long, dst long",
        )
        .distinct()
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    labelled = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(sizes > 0, words.counts - sizes + 1, 0)
    shingles = words.joined(
        concat_ranges(words.bounds[:-1], n_shingles), np.repeat(sizes, n_shingles)
    )
    hash_bytes = xxh64(shingles, HASH_SEED).astype("<u8").view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_BITS for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _unary_encode_segments(bits: Column, segment_bits: int) -> Column:
    """Replace each segment with its popcount in unary, so Manhattan distance equals the popcount of an XOR."""
    point = lit(0).cast("long")
    for shift in range(0, BITS, segment_bits):
        count = bit_count(
            shiftrightunsigned(bits, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        unary = call_function("shiftleft", lit(1).cast("long"), count) - 1
        point = point.bitwiseOR(shiftleft(unary, shift))
    return point


def _build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the coordinates it spans."""
    n_segments = BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for n_groups in range(max_distance + 1, n_segments + 1):
        if (
            n_points * collision_prob ** (n_segments * (1 - max_distance / n_groups))
            <= EXPECTED_RANDOM_NEIGHBOURS
        ):
            break
    segment_masks = [
        ((1 << segment_bits) - 1) << shift for shift in range(0, BITS, segment_bits)
    ]
    group_masks = [sum(segment_masks[group::n_groups]) for group in range(n_groups)]
    grid_masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _split_mask_round_robin(mask: Column, n_groups: int) -> Column:
    """Distribute a mask's set bits round-robin across `n_groups` masks."""
    single_bits = expr(
        f"transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_group_mask(group: Column) -> Column:
        group_bits = F.filter(set_bits, lambda _, index: index % n_groups == group)
        return aggregate(
            group_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_groups - 1)), build_group_mask)


def _find_edges_in_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Scan each cell in coordinate-sum order and emit an edge from each non-root point to its component root."""
    for batch in align_batches_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        points, fingerprints = (
            batch[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
        )
        sums = np.bitwise_count(points).astype(np.int16)
        roots = left = np.arange(len(batch))
        for gap in range(1, len(batch)):
            left = left[left + gap < len(batch)]
            left = left[
                (cells[left + gap] == cells[left])
                & (sums[left + gap] - sums[left] <= max_distance)
            ]
            if not len(left):
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + gap]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + gap]
                )
                <= max_distance
            ]
            roots = merge_components(roots, matches, matches + gap)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "src": fingerprints[is_non_root].view(np.int64),
                "dst": fingerprints[roots[is_non_root]].view(np.int64),
            }
        )
