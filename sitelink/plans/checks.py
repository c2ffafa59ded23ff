"""Run data quality checks and write both their violations and their summary results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sitelink import storage
from sitelink.operators.rows import union_all
from sitelink.quality.constraints import summarize_violations
from sitelink.sources.folders import overwrite_parquet


def record_checks(
    violations: Mapping[str, DataFrame], name_column: str, output: str
) -> DataFrame:
    """Write and return the `violations` of multiple checks, with each check's name in `name_column`.

    Also writes one summary row per check to `verdicts`, including checks with no violations.
    """
    all_violations = union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in violations.items()
    )
    stored = overwrite_parquet(all_violations, storage.join(output, "violations")).rows
    check_results = union_all(
        summarize_violations(
            stored.filter(col(name_column) == name), **{name_column: name}
        )
        for name in violations
    )
    overwrite_parquet(check_results, storage.join(output, "verdicts"))
    return stored
