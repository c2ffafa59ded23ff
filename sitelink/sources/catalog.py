"""Register and rebuild tables in the session catalog."""

import json
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitelink import storage
from sitelink.session import qualify_path
from sitelink.sources.folders import require_replaceable

# CSV options for a lossless round trip: whitespace is not trimmed, and line breaks are preserved.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multi-line CSV files are not splittable across tasks, so keep them small.
_CSV_ROWS_PER_FILE = 1_000_000


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located at `folder` if it does not already exist."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder"
    spark.sql(statement, {"name": name, "folder": qualify_path(spark, folder)})


def declare_source(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register existing files as an external table, replacing any previous definition. No files are modified.

    If the format and schema match and no options are given, only the location changes, so the table stays available.
    """
    # Load the path first: the reader fails on a missing path, whereas the catalog treats it as an empty table.
    resolved_schema = spark.read.load(
        path, file_format, schema, **(options or {})
    ).schema
    location = qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
            ).first()[0]
        )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would delete its data"
            )
        if (
            metadata["provider"] == file_format
            and not options
            and spark.table(name).schema == resolved_schema
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
                {"name": name, "location": location},
            )
            return spark.table(name)
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    return spark.catalog.createTable(
        name, location, file_format, resolved_schema, **(options or {})
    )


def rebuild_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in the table's database, and repoint the table once the write succeeds."""
    spark = df.sparkSession
    database, _, table = name.rpartition(".")
    database_location = unquote(
        spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
    )
    folder = storage.UniqueFolder(database_location, table).path
    df.write.parquet(folder)
    return declare_source(spark, name, folder, df.schema)


def export_csv_source(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Overwrite `folder` with `df` as CSV, register it as an external table, and return that table.

    Null is written as an empty field and '' as a pair of quotes.
    """
    require_replaceable(folder, df)
    df.write.mode("overwrite").options(
        **_CSV, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(folder)
    # Empty fields always read as null. So does nullValue (default ''), so use a sentinel that matches no real value.
    options = {**_CSV, "nullValue": uuid.uuid4().hex}
    return declare_source(df.sparkSession, name, folder, df.schema, "csv", options)
