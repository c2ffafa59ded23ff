"""Prefilter rows to avoid shuffling text when only a few rows have a match in a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# The broadcast bitmap has at most one row per 64 bits, regardless of table size.
FILTER_BITS = 1 << 26


def split_by_presence(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches using a bitmap of the hashed keys in `lookup_df`.

    The false positive rate grows with the number of lookup keys, so possible matches still need an exact join.
    """
    bit_index = pmod(xxhash64(*keys), lit(FILTER_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    may_be_present = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed.filter(may_be_present).drop("_word", "_bits"), probed.filter(
        ~may_be_present
    ).drop("_word", "_bits")
