"""Link items to members by name while avoiding join explosion on common names.

A name shared by k items and m members produces k x m links. If either count is small, the links are enumerated
directly. Otherwise the name is *wide* (high fan-out). Members with the same set of wide names form a cohort,
regardless of their other names, and are linked as a group. A member's items are therefore those of its cohort plus
a few direct links.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from sitelink.operators.joins import lookup
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize

# A name is wide if both its item count and its member count exceed this threshold.
MAX_LISTED = 16


@dataclass(frozen=True)
class Cohorts:
    """Distinct (`member`, `name`) pairs in `holdings`, with the member's nullable `cohort` and an `is_wide` flag."""

    holdings: DataFrame
    member: str
    name: str

    @classmethod
    def form(
        cls, holdings: DataFrame, items: DataFrame, member: str, name: str
    ) -> "Cohorts":
        """Build cohorts from the members whose names appear in `items`. `holdings` may have extra columns."""
        occurrences = union_all(
            [holdings.select(name, lit(True).alias("is_held")), items.select(name)]
        )
        counts = occurrences.groupBy(name).agg(
            expr("least(count(is_held), count(*) - count(is_held)) as fewer")
        )
        matched_names = counts.filter("fewer > 0").select(
            name, (col("fewer") > MAX_LISTED).alias("is_wide")
        )
        flagged = lookup(holdings, matched_names, name, "inner")
        # Identify each set of names by a 128-bit hash to avoid collecting the names into a list.
        digest = concat_ws(
            "/", *(bit_xor(xxhash64(lit(seed), name)) for seed in (1, 2))
        )
        cohorts = flagged.filter("is_wide").groupBy(member).agg(digest.alias("cohort"))
        return cls(materialize(lookup(flagged, cohorts, member)), member, name)

    def links(self, items: DataFrame) -> DataFrame:
        """Link each item to every matching member or, for a wide name, every matching `cohort` (with a null member)."""
        direct_member = when(~col("is_wide"), col(self.member)).alias(self.member)
        link_targets = self.holdings.select(
            self.name, "cohort", direct_member
        ).distinct()
        return materialize(
            lookup(items, link_targets, self.name, "inner").drop(self.name)
        )

    def distinct_links(self, links: DataFrame, item: Sequence[str]) -> DataFrame:
        """Deduplicate the links for each `item` key, dropping member links already covered by a cohort link."""
        deduplicated = links.select(*item, "cohort", self.member).distinct()
        cohort_links = deduplicated.filter(isnull(self.member))
        return cohort_links.unionByName(
            lookup(
                deduplicated.dropna(subset=self.member),
                cohort_links,
                [*item, "cohort"],
                "left_anti",
            )
        )
