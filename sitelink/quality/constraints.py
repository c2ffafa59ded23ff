"""Table constraints as queries. Each returns its violations, so a check passes when it returns no rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from sitelink.functions.text import stored_length
from sitelink.operators.joins import lookup, with_exists_flag


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count, `n_rows`. Nulls are grouped like any other value."""
    return _count_by_key(df, keys).filter("n_rows > 1")


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys. As with a SQL UNIQUE constraint, keys containing a null are ignored."""
    return find_duplicate_keys(df.dropna(subset=list(keys)), keys)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row per duplicate key and one for all null keys, with the violation type in `problem`."""
    key_col = col(key)
    return (
        _count_by_key(df, [key])
        .filter(key_col.isNull() | (col("n_rows") > 1))
        .select(
            key_col.cast("string").alias("key_value"),
            when(key_col.isNull(), "missing").otherwise("repeated").alias("problem"),
            "n_rows",
        )
    )


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Return rows where a required column is null. Empty strings are allowed."""
    return df.filter(col(column).isNull())


def foreign_key_violations(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the parent's column of the same name."""
    return lookup(
        df.dropna(subset=[column]),
        parent.select(column).distinct(),
        column,
        "left_anti",
    )


def with_foreign_key_checks(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, Column]:
    """Return the DataFrame with an existence flag per foreign key, and a predicate for rows that violate any."""
    for column, parent in parents.items():
        df = with_exists_flag(df, parent, column, f"_has_{column}")
    return df, reduce(
        or_, (col(column).isNotNull() & ~col(f"_has_{column}") for column in parents)
    )


def is_too_long(widths: Mapping[str, int]) -> Column:
    """Return a predicate that is true when any value exceeds its column's width. It is never null."""
    return coalesce(
        reduce(or_, (stored_length(name) > width for name, width in widths.items())),
        lit(False),
    )


def length_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return each row once per value that exceeds its width, with `column_name`, `n_chars` and `max_chars`."""
    lengths = (
        struct(
            lit(name).alias("column_name"),
            stored_length(name).alias("n_chars"),
            lit(width).alias("max_chars"),
        )
        for name, width in widths.items()
    )
    return (
        df.filter(is_too_long(widths))
        .select("*", inline(array(*lengths)))
        .filter("n_chars > max_chars")
    )


def summarize_violations(violations: DataFrame, **labels: str) -> DataFrame:
    """Return one row with the labels, `failures` count and warn and error flags, even if the check passes."""
    label_columns = (lit(value).alias(name) for name, value in labels.items())
    return violations.agg(*label_columns, *verdict_columns(count("*")))


def verdict_columns(failures: Column) -> list[Column]:
    """Return the `failures`, `should_warn` and `should_error` columns. Any failure sets both flags."""
    return [
        failures.alias("failures"),
        (failures > 0).alias("should_warn"),
        (failures > 0).alias("should_error"),
    ]


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))
