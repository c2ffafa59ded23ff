"""Streaming file sources and a helper that splits historical data into batches for backfills."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.types import StructType

from sitelink.sources.folders import FILE_SCHEMA, to_file_listing

# Limits the micro-batch size while a job catches up on a backlog.
MAX_BATCH_BYTES = 1 << 40


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(folder)
    )


def read_file_listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a listing of the files that arrive in a folder, regardless of their modification times."""
    options = {
        "maxBytesPerTrigger": MAX_BATCH_BYTES,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return to_file_listing(
        spark.readStream.load(folder, "binaryFile", FILE_SCHEMA, **options), folder
    )


def split_into_batches(df: DataFrame, arrival_order: Column, n: int) -> list[DataFrame]:
    """Split `df` into `n` consecutive, similarly sized batches by the numeric `arrival_order`, with nulls first."""
    quantiles = [i / n for i in range(1, n)]
    boundaries = (
        df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batch_index = sum(
        (
            when(arrival_order > boundary, 1).otherwise(0)
            for boundary in boundaries or ()
        ),
        lit(0),
    )
    return [df.filter(batch_index == i) for i in range(n)]
