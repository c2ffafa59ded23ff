"""Candidate pair generation for similarity joins using recursive blocking.

A similarity join assigns rows to blocks so that every true match shares at least one block. Comparing all pairs in
a block is quadratic, and a frequent word produces a huge block. Instead of being compared or dropped, an oversized
block is split again on the parts of its rows not yet used in the blocking key. No true match is lost, and the
number of comparisons stays proportional to the row count.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct

from sitelink.operators.joins import lookup
from sitelink.operators.rows import repartition_evenly, union_all
from sitelink.operators.scratch import materialize, materialize_all

Splitter = Callable[[DataFrame], DataFrame]

# A block with more rows than this would cause a straggler task even if it produced few pairs.
MAX_BLOCK_ROWS = 20_000


def generate_blocked_pairs(
    left: DataFrame,
    right: DataFrame,
    split_left: Splitter,
    split_right: Splitter,
    pairs_per_row: int,
) -> DataFrame:
    """Return the `item` structs of rows that share a block, as `left` and `right`. Pairs are not deduplicated.

    All rows start in a single `block`. A splitter expands each row into one row per sub-block and sets `is_final`
    when the sub-block cannot be split further, meaning its rows really are similar. A block is split as long as
    it would produce more than `pairs_per_row` pairs per row. Both inputs are read twice, so they should be
    materialized.
    """
    left, right = (
        side.withColumn("block", lit(0).cast("bigint")) for side in (left, right)
    )
    left_levels, right_levels = [], []
    while True:
        left, right = split_left(left), split_right(right)
        oversized = materialize(_find_oversized_blocks(left, right, pairs_per_row))
        if oversized.isEmpty():
            return _join_within_blocks(
                left=[*left_levels, left], right=[*right_levels, right]
            )
        left_levels.append(lookup(left, oversized, "block", "left_anti"))
        right_levels.append(lookup(right, oversized, "block", "left_anti"))
        blocks_to_split = oversized.filter("n_pairs > 0")
        left, right = materialize_all(
            *(
                lookup(side, blocks_to_split, "block", "left_semi")
                for side in (left, right)
            )
        )


def _find_oversized_blocks(
    left: DataFrame, right: DataFrame, pairs_per_row: int
) -> DataFrame:
    block_rows = union_all(
        side.filter("not is_final").select("block", lit(is_left).alias("is_left"))
        for side, is_left in ((left, True), (right, False))
    )
    block_sizes = block_rows.groupBy("block").agg(
        count("*").alias("n_rows"),
        expr("double(count_if(is_left)) * count_if(not is_left) as n_pairs"),
    )
    return block_sizes.filter(
        f"n_pairs > n_rows * {pairs_per_row} or n_rows > {MAX_BLOCK_ROWS}"
    )


def _join_within_blocks(**sides: list[DataFrame]) -> DataFrame:
    """Join both sides on `block`. Structs are flattened first, which makes filtering the pairs several times faster."""
    join_inputs, item_structs = [], []
    for name, levels in sides.items():
        df = union_all(level.select("block", "item.*") for level in levels)
        rename_map = {field: f"{name}_{field}" for field in df.columns[1:]}
        # Force a sort-merge join: size estimates miss the rows added by splitting, so a broadcast is unsafe.
        join_inputs.append(
            repartition_evenly(df.withColumnsRenamed(rename_map), "block").hint("merge")
        )
        item_structs.append(
            struct(
                *(col(column).alias(field) for field, column in rename_map.items())
            ).alias(name)
        )
    return join_inputs[0].join(join_inputs[1], "block").select(*item_structs)
