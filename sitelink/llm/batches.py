"""Utilities for running vectorised code over Arrow batches in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

# Intermediate arrays use tens of bytes per input byte. A value larger than SLICE_BYTES gets its own slice.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 8192

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice, unless already configured, to keep JVM and Python buffers small."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 7 // 8)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about SLICE_BYTES of the given string or list column each."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_nested(values.type):
            byte_offsets = (
                offsets(pc.list_value_length(values).fill_null(0).to_numpy()) * 4
            )
        else:
            byte_offsets = offsets(pc.binary_length(values).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            n_within_limit = (
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + SLICE_BYTES, "right"
                )
                - 1
                - start
            )
            n_rows = int(np.clip(n_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows
    # Python workers are reused across tasks, so release unused memory before going idle.
    pa.default_memory_pool().release_unused()


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, slicing batches by the size of the first column."""

    def run(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), 0, max_rows
        ):
            yield func(*batch.columns)

    arguments = (
        col(column) if isinstance(column, str) else column for column in columns
    )
    return arrow_udf(run, return_type)(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(arguments)))
    )


def shared(model: object) -> Broadcast:
    """Broadcast a fixed-size object together with its code, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return SparkSession.active().sparkContext.broadcast(CloudpickleWrapper())


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    compact: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so no key spans batches. `compact` may reduce the buffered group."""
    buffered = None
    for batch in filter(len, batches):
        combined = (
            batch
            if buffered is None
            else pa.concat_batches([buffered.cast(batch.schema), batch])
        )
        keys = combined[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield combined.slice(0, last_key_start)
        buffered = compact(combined.slice(last_key_start))
    if buffered is not None:
        yield buffered


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the range in `bounds` that contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from `values`, using `bounds` as offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, using `bounds` as offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
