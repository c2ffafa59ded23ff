"""Running a small Python reader over a table of files, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_ROWS = 10_000
MAX_BATCH_BYTES = 16 << 20


def map_rows(
    rows: DataFrame, read: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each task's rows through `read`, which takes and yields tuples.

    The output leaves Python in Arrow batches limited by rows and by bytes, so a file of any size streams.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            tuple(cell.as_py() for cell in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        held, n_bytes = [], 0
        for row in read(inputs):
            held.append(row)
            n_bytes += sum(len(cell) for cell in row if isinstance(cell, bytes))
            if len(held) >= MAX_BATCH_ROWS or n_bytes >= MAX_BATCH_BYTES:
                yield pa.record_batch(list(zip(*held)), schema=arrow_schema)
                held, n_bytes = [], 0
        if held:
            yield pa.record_batch(list(zip(*held)), schema=arrow_schema)

    return rows.mapInArrow(run, struct)
