"""Clean raw register rows into abr_data, which has one row per ABN."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit

from sitelink.functions.dates import load_time
from sitelink.operators.rows import ascending, first_per_key

# Mapping from raw column names to abr_data column names, and the defaults for null values.
COLUMN_MAPPING = {
    "raw_abn": "abn",
    "raw_name": "company_name",
    "raw_status": "business_status",
    "raw_type": "entity_type",
}
DEFAULTS = {"company_name": "", "business_status": "Unknown", "entity_type": "Unknown"}

ATTRIBUTE_COLUMNS = tuple(DEFAULTS)


def select_register_columns(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the mapped raw columns under their abr_data names, plus any `extra_cols`."""
    return raw_df.select(*COLUMN_MAPPING, *extra_cols).withColumnsRenamed(
        COLUMN_MAPPING
    )


def deduplicate_by_abn(
    df: DataFrame, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep the first row per exact `abn`, sorted by `order_by` (default: name, status and type ascending).

    All rows with a null ABN form one group, as do all rows with the placeholder ABN.
    """
    return first_per_key(df, ["abn"], order_by or ascending(*ATTRIBUTE_COLUMNS))


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill in missing names, statuses and types."""
    return df.fillna(DEFAULTS)


def with_load_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the columns that a release doesn't supply: a null `postcode` and the run time as `updated_at`."""
    return df.withColumns(
        {"postcode": lit(None).cast("string"), "updated_at": load_time(run_time)}
    )


def clean_release(
    raw_df: DataFrame, run_time: datetime, order_col: str | None = None
) -> DataFrame:
    """Convert a release to abr_data. If given, `order_col` sets the deduplication order and is retained."""
    extra_cols = [order_col] if order_col else []
    return with_load_columns(
        with_defaults(
            deduplicate_by_abn(select_register_columns(raw_df, *extra_cols), extra_cols)
        ),
        run_time,
    ).select(*COLUMN_MAPPING.values(), "postcode", "updated_at", *extra_cols)


def get_current_register(register: DataFrame) -> DataFrame:
    """Return the latest row for each non-null ABN in a stored register."""
    order_by = [desc("updated_at"), *ascending(*ATTRIBUTE_COLUMNS, "postcode")]
    return deduplicate_by_abn(register.filter("abn is not null"), order_by)
