"""Pack tokenized documents into training sequences with little padding.

Each document is split into full-window chunks and a shorter tail. Full chunks become sequences directly and are never
shuffled. Tails are counted by length, `packing_plan` turns that histogram into a plan, and each tail's position is
looked up in the plan by its rank among tails of the same length.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from sitelink.llm.batches import (
    to_binary_array,
    offsets,
    bounds_to_parent_indices,
    concat_ranges,
    slice_batches,
    utf8_bytes,
)
from sitelink.llm.packing_plan import PlacementRun, plan_runs
from sitelink.llm.tokens import ID_BYTES, make_token_encoder
from sitelink.operators.scratch import materialize
from sitelink.session import shuffle_partitions

# Target number of salt buckets (lanes) per task when ranking tails. Frequent lengths get more buckets to avoid skew.
_LANES_PER_TASK = 8

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_Batches = Iterator[pa.RecordBatch]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    max_depth: int = 4,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id` and pack the ids as in `pack_tokens`. Null text is treated as empty."""
    encode = make_token_encoder(tokenizer_file, eos_id)

    # Fused into one step: separate steps would need two Python workers per task, each eventually holding a tokenizer.
    def tokenize_and_split(batches: _Batches) -> _Batches:
        tokenized = (
            batch.set_column(1, "ids", encode(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        return _split_into_windows(tokenized, window)

    return _split_and_pack(
        docs.select("doc_id", "text"), tokenize_and_split, window, max_depth
    )


def pack_tokens(docs: DataFrame, window: int = 2048, max_depth: int = 4) -> DataFrame:
    """Split each row's `ids` (little-endian 32-bit integers) into chunks and assign each a position in a sequence.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`, `ids`, `doc_tokens`,
    `sequence_id` and `offset`. Every token belongs to exactly one chunk. A sequence's chunks are contiguous from
    offset 0 and total at most `window` tokens. Sequence ids are not consecutive.

    Every row is packed, even if its `doc_id` is null or duplicated; a row with no tokens yields no chunks. Other
    columns are ignored.
    """
    return _split_and_pack(
        docs.select("doc_id", "ids"),
        partial(_split_into_windows, window=window),
        window,
        max_depth,
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate chunks into one row per sequence, with its `n_tokens`, chunk `offsets` and `ids`.

    The ids are padded to `window`, unless the token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window) * ID_BYTES
    )
    padded = rpad(ids, n_bytes.cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _split_and_pack(
    docs: DataFrame,
    split_fn: Callable[[_Batches], _Batches],
    window: int,
    max_depth: int,
) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.mapInArrow(
        split_fn,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long",
    )
    chunks = materialize(
        chunks.withColumn("number", monotonically_increasing_id()), compression="zstd"
    )
    tails = chunks.filter(col("length") < window)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in tails.groupBy("length").count().collect():
        histogram[length] = count

    packed_tails = _assign_tail_positions(
        _rank_tails(tails, histogram), plan_runs(histogram, window, max_depth), window
    )
    full_chunks = chunks.filter(col("length") == window).withColumns(
        {
            "sequence_id": col("number") + int(histogram.sum()),
            "offset": lit(0).cast("long"),
        }
    )
    return packed_tails.select(*_PIECE_COLUMNS).union(
        full_chunks.select(*_PIECE_COLUMNS)
    )


def _split_into_windows(batches: _Batches, window: int) -> _Batches:
    for docs in slice_batches(batches, "ids"):
        data, bounds = utf8_bytes(docs["ids"])
        n_tokens = np.diff(bounds) // ID_BYTES
        n_chunks = -(-n_tokens // window)
        doc_indices = bounds_to_parent_indices(offsets(n_chunks))
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * window
        lengths = np.minimum(n_tokens[doc_indices] - starts, window)
        ids = to_binary_array(data, offsets(lengths) * ID_BYTES).cast(pa.binary())
        columns = [
            docs["doc_id"].take(doc_indices),
            starts,
            lengths,
            ids,
            n_tokens[doc_indices],
        ]
        yield pa.record_batch(columns, _PIECE_COLUMNS[: len(columns)])


def _rank_tails(tails: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the tails of each length from 0, using at most one salt bucket per length plus a few per task."""
    bucket_size = max(
        1, histogram.sum() // (_LANES_PER_TASK * shuffle_partitions(tails.sparkSession))
    )
    n_buckets = get(
        from_json(lit(str((histogram // bucket_size + 1).tolist())), "array<long>"),
        "length",
    )
    salted = tails.withColumn("lane", pmod(xxhash64("number"), n_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    buckets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("number")) - 1
    )
    return salted.join(broadcast(buckets), ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def _assign_tail_positions(
    tails: DataFrame, runs: list[PlacementRun], window: int
) -> DataFrame:
    """Look up each ranked tail's position, splitting any tail that crosses a sequence boundary."""
    plan = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T),
        PlacementRun._fields,
    )
    index_in_run = col("rank") - col("first_rank")
    positioned = (
        tails.join(broadcast(tails.sparkSession.createDataFrame(plan)), "length")
        .filter((index_in_run >= 0) & (index_in_run < col("count")))
        .withColumn("position", col("position") + index_in_run * col("stride"))
    )
    prefix_length = least("length", window - col("position") % window)
    parts = array(
        struct(lit(0).cast("long").alias("skip"), prefix_length.alias("size")),
        struct(
            prefix_length.alias("skip"), (col("length") - prefix_length).alias("size")
        ),
    )
    skip, size = col("skip"), col("size")
    return (
        positioned.select("*", inline(parts))
        .filter(size > 0)
        .withColumns(
            {
                "start": col("start") + skip,
                "length": size,
                "ids": substring(
                    "ids",
                    (skip * ID_BYTES + 1).cast("int"),
                    (size * ID_BYTES).cast("int"),
                ),
                "sequence_id": expr(f"(position + skip) div {window}"),
                "offset": (col("position") + skip) % window,
            }
        )
    )
