"""Exact edit distance join.

If a text is split into `max_edits + 1` segments, at least one segment is unchanged by the edits and stays near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Texts are blocked on that segment. Removing it
leaves the two texts within the same distance, so oversized blocks are split recursively on the remaining text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from sitelink.operators.blocking import generate_blocked_pairs
from sitelink.operators.rows import repartition_evenly
from sitelink.operators.scratch import materialize_all

PAIRS_PER_ROW = 64


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_edits: int,
    pairs_per_row: int = PAIRS_PER_ROW,
) -> DataFrame:
    """Return all pairs (`left`, `right`, `distance`) within `max_edits` from two single-column DataFrames of texts."""

    def split_left(df: DataFrame) -> DataFrame:
        # If i segments precede the matching one, at most i edits occur before it and the rest occur after it.
        segment_index = col("piece_no")
        length_diff = col("surplus")
        shifts = df.withColumn("piece_no", _explode_range(0, max_edits)).withColumn(
            "shift", explode(sequence(-segment_index, segment_index))
        )
        return _block_by_segment(
            shifts.filter(
                F.abs(length_diff - col("shift")) <= max_edits - segment_index
            ),
            max_edits,
        )

    def split_right(df: DataFrame) -> DataFrame:
        return _block_by_segment(
            df.withColumn("piece_no", _explode_range(0, max_edits)).withColumn(
                "shift", lit(0)
            ),
            max_edits,
        )

    deduplicated = (
        repartition_evenly(side.toDF("text").dropna().distinct(), xxhash64("text"))
        for side in (left, right)
    )
    left, right = (
        side.selectExpr("struct(text) as item", "text as rest")
        for side in materialize_all(*deduplicated)
    )

    # `surplus` is a text's length minus the length of the right-side texts it is matched against.
    left, right = left.withColumn(
        "surplus", _explode_range(-max_edits, max_edits)
    ), right.withColumn("surplus", lit(0))
    pairs = generate_blocked_pairs(left, right, split_left, split_right, pairs_per_row)
    distances = pairs.selectExpr(
        "left.text as left",
        "right.text as right",
        f"levenshtein(left.text, right.text, {max_edits}) as distance",
    )
    return distances.filter("distance >= 0").distinct()


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _block_by_segment(df: DataFrame, max_edits: int) -> DataFrame:
    """Block each row on one segment of its remaining text, then remove that segment."""
    n_segments = max_edits + 1
    with_bounds = df.selectExpr(
        "*",
        "length(rest) - surplus as width",
        f"int(width * piece_no div {n_segments}) + shift as start",
        f"int(width * (piece_no + 1) div {n_segments}) + shift as stop",
    )
    return with_bounds.filter(
        "width >= 0 and start >= 0 and stop <= width + surplus"
    ).selectExpr(
        "item",
        "surplus",
        "xxhash64(block, width, piece_no, substr(rest, start + 1, stop - start)) as block",
        "concat(left(rest, start), substr(rest, stop + 1)) as rest",
        f"width - (stop - start) < {n_segments} as is_final",
    )
