"""Exact cosine similarity join on weighted word sets.

Each text's words are sorted rarest first. The threshold limits how much of a text's weight can go unmatched, so
the first word it shares with a match must fall in a short prefix (prefix filtering: Bayardo, Ma and Srikant,
WWW 2007). Texts are blocked on that word, and oversized blocks are split on the second shared word, then the third.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    split,
    struct,
)

from sitelink.functions.text import short_id
from sitelink.operators.blocking import generate_blocked_pairs
from sitelink.operators.joins import lookup
from sitelink.operators.rows import with_columns_computed_once, repartition_evenly
from sitelink.operators.scratch import materialize

# Comparing two weighted sets costs about as much as shuffling a few rows.
PAIRS_PER_ROW = 16

_FLOAT_TOLERANCE = 1e-9


def cosine_join(
    left: DataFrame,
    right: DataFrame,
    weights: DataFrame,
    default_weight: float,
    threshold: float,
    pairs_per_row: int = PAIRS_PER_ROW,
) -> DataFrame:
    """Return all pairs (`left`, `right`, `similarity`) at or above `threshold`, identifying texts by `short_id`.

    Both inputs are single-column DataFrames of texts made of distinct words separated by single spaces. `weights`
    contains one positive `weight` per `word`; missing words get `default_weight`.
    """
    texts = (
        left.toDF("text")
        .selectExpr("text", "true as is_left")
        .union(right.selectExpr("*", "false"))
        .distinct()
    )
    words = texts.withColumn("id", short_id(col("text"))).withColumn(
        "word", explode(split("text", " "))
    )
    weighted_words = lookup(words.drop("text"), weights, "word").fillna(
        default_weight, ["weight"]
    )
    vectors = materialize(_build_vectors(weighted_words))

    # The cosine is bounded by the norm of the shared words in either unit vector. Shared words must therefore make
    # up at least this fraction of each squared norm (`mass`), which also bounds the ratio between the two.
    min_overlap = threshold**2 - _FLOAT_TOLERANCE
    initial_columns = {
        "item": struct("id", "mass"),
        "next": lit(0),
        "slack": col("mass") * (1 - min_overlap),
    }
    sides = {"left": vectors.filter("is_left"), "right": vectors.filter("not is_left")}
    pairs = generate_blocked_pairs(
        *(side.withColumns(initial_columns) for side in sides.values()),
        _split_blocks,
        _split_blocks,
        pairs_per_row,
    )
    pairs = pairs.filter(
        least("left.mass", "right.mass")
        >= greatest("left.mass", "right.mass") * min_overlap
    )
    pairs = materialize(
        pairs.selectExpr(
            "left.id as left",
            "right.id as right",
            "sqrt(left.mass * right.mass) as norms",
        ).distinct()
    )
    for name, side in sides.items():
        pairs = lookup(
            pairs,
            side.selectExpr(f"id as {name}", f"words as {name}_words"),
            name,
            "inner",
        )

    left_words = col("left_words")
    right_words = col("right_words")
    shared_words = F.filter(
        left_words, lambda entry: array_contains(right_words["word"], entry["word"])
    )
    cosine = aggregate(
        shared_words, lit(0.0), lambda acc, entry: acc + entry["square"]
    ) / col("norms")
    matches = with_columns_computed_once(pairs, similarity=cosine).filter(
        col("similarity") >= threshold
    )
    return matches.select("left", "right", "similarity")


def _build_vectors(weighted_words: DataFrame) -> DataFrame:
    """Build each text's sparse vector (`words`) and squared norm (`mass`).

    Entries are sorted by descending weight and include the squared weight and its running sum. Each group contains
    the words of a single text, so its size is bounded by that of one input row.
    """
    text_keys = ["is_left", "id"]
    weight_window = Window.partitionBy(*text_keys).orderBy(desc("square"), "word")
    return (
        repartition_evenly(
            weighted_words.withColumn("square", F.pow("weight", 2)), "id"
        )
        .withColumn(
            "so_far",
            F.sum("square").over(
                weight_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*text_keys)
        .agg(
            sort_array(collect_list(struct("so_far", "square", "word"))).alias("words")
        )
        .withColumn("mass", element_at("words", -1)["so_far"])
    )


def _split_blocks(rows: DataFrame) -> DataFrame:
    """Emit one row per candidate next shared word. The index past the last word means no more words are shared."""
    skipped_mass = "zeroifnull(get(words, place - 1).so_far) - zeroifnull(get(words, next - 1).so_far)"
    candidates = rows.selectExpr("*", "explode(sequence(next, size(words))) as place")
    return candidates.filter(f"{skipped_mass} <= slack").selectExpr(
        "item",
        "words",
        f"slack - ({skipped_mass}) as slack",
        "place + 1 as next",
        "xxhash64(block, get(words, place).word) as block",
        "place = size(words) as is_final",
    )
