"""Data quality audits that run on a register release before it is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from sitelink.functions.abn import abn_problem, is_present
from sitelink.functions.names import name_key
from sitelink.operators.profile import unpivot_columns, list_column_names
from sitelink.operators.rows import union_all

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_WIDENING_TYPES = ["int", "bigint", "double", "string"]


def find_invalid_abns(raw_df: DataFrame) -> DataFrame:
    """Return the rows with an invalid ABN, with the reason in `problem`."""
    audited = raw_df.select(
        "src_row", "raw_abn", abn_problem(col("raw_abn")).alias("problem")
    )
    return audited.filter("problem is not null")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each string column and count values whose leading zeros a cast would drop."""
    value = col("value")
    is_integer = value.rlike(_INTEGER_PATTERN)
    int_value = when(is_integer, value.try_cast("bigint"))
    type_index = (
        when(int_value.between(-(2**31), 2**31 - 1), 0)
        .when(int_value.isNotNull(), 1)
        .when(value.rlike(_NUMBER_PATTERN), 2)
        .when(value.isNotNull(), 3)
    )
    unpivoted = union_all(
        [unpivot_columns(df, df.columns), list_column_names(df, df.columns)]
    )
    return unpivoted.groupBy("column_name").agg(
        coalesce(get(lit(_WIDENING_TYPES), F.max(type_index)), lit("string")).alias(
            "inferred_type"
        ),
        count(value).alias("n_values"),
        count_if(value.rlike(r"\A0[0-9]+\z")).alias("n_leading_zero"),
    )


def find_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the ABNs with conflicting rows, where deduplicating to the first row would lose information."""
    columns_by_alias = {
        "n_names": "raw_name",
        "n_statuses": "raw_status",
        "n_types": "raw_type",
        "n_acns": "raw_acn",
    }
    abn_stats = raw_df.groupBy(col("raw_abn").alias("abn")).agg(
        count("*").alias("n_rows"),
        *(
            count_distinct(column).alias(name)
            for name, column in columns_by_alias.items()
        ),
        min_by(col("raw_current").eqNullSafe("Y"), "src_row").alias("keeps_current"),
    )
    return abn_stats.filter(greatest(*columns_by_alias) > 1)


def reconcile_sources(raw_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Report, per ABN, whether the company list and the bulk extract both contain it and agree on its name.

    Rows are aggregated by name, then name key, then ABN, checking at each level whether both sources are
    present. This avoids comparing an ABN's names pairwise.
    """
    list_df = raw_df.selectExpr(
        "raw_abn as abn", "raw_name as company_name", "1 as n_list", "0 as n_bulk"
    )
    bulk_df = entities.selectExpr("abn", "company_name", "0 as n_list", "1 as n_bulk")
    counts = [F.sum("n_list").alias("n_list"), F.sum("n_bulk").alias("n_bulk")]
    in_both_sources = least("n_list", "n_bulk") > 0

    by_name = (
        list_df.union(bulk_df)
        .filter(is_present(col("abn")))
        .groupBy("abn", "company_name")
        .agg(*counts)
    )
    by_name_key = by_name.groupBy("abn", name_key("company_name").alias("key")).agg(
        *counts,
        bool_or(in_both_sources & col("company_name").isNotNull()).alias("same_name"),
    )
    outcome = (
        when(F.sum("n_bulk") == 0, "only_list")
        .when(F.sum("n_list") == 0, "only_bulk")
        .when(bool_or("same_name"), "same_name")
        .when(bool_or(in_both_sources & col("key").isNotNull()), "same_key")
        .otherwise("different")
    )
    return by_name_key.groupBy("abn").agg(*counts, outcome.alias("outcome"))
