"""Resolve pointer chains to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from sitelink.operators.joins import lookup
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return the terminal `target` of each unique `node` and the number of `hops` to reach it.

    Both are null if the chain leads into a cycle. Each iteration advances an unresolved node to its target's
    target (pointer jumping), so the iteration count is logarithmic in the length of the longest chain. A longer
    chain always contains a shorter one, so once an iteration resolves nothing, only cyclic chains remain.
    """
    initial = pointers.selectExpr("node", "target", "1L as hops", "false as done")
    unresolved, resolved = materialize(initial), []
    while True:
        successors = union_all([unresolved, *resolved]).select(
            col("node").alias("target"), struct("target", "hops", "done").alias("next")
        )
        advanced = materialize(
            lookup(unresolved, successors, "target").selectExpr(
                "node",
                "coalesce(next.target, target) as target",
                "hops + coalesce(next.hops, 0) as hops",
                "coalesce(next.done, true) as done",
            )
        )
        resolved.append(advanced.filter("done"))
        unresolved = advanced.filter("not done")
        if resolved[-1].isEmpty() or unresolved.isEmpty():
            return union_all([*resolved, unresolved.select("node")]).drop("done")
