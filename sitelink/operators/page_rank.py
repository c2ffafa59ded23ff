"""Iterative PageRank implemented with DataFrame joins."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from sitelink.operators.joins import lookup
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import discard, materialize, tidily


@tidily
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add a PageRank `score` to each distinct `node`, given distinct edges (`src`, `dst`). Scores average 1.

    Random jumps and the scores of dangling nodes are distributed uniformly, which only scales all scores by the same
    factor. Each node therefore starts at 1 and propagates only its delta from the previous iteration, if any, and the
    totals are normalized at the end. Iteration stops when no total has a relative increase above `tolerance`.
    """
    edge_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    edges = materialize(
        lookup(edges, edge_weights, "src").withColumnRenamed("src", "node")
    )
    ranks = materialize(nodes.selectExpr("node", "1D as total", "1D as received"))
    while True:
        # Use a sort-merge join: a broadcast would collect one side on the driver in each of about 100 iterations.
        contribs = edges.hint("merge").join(ranks.filter("received > 0"), "node")
        contribs = contribs.selectExpr(
            "dst as node", "share * received as total", "share * received as received"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("total", "received"))
        next_ranks = (
            union_all([ranks.drop("received"), contribs])
            .groupBy("node")
            .agg(*sum_exprs)
        )
        metrics = Observation()
        next_ranks = next_ranks.observe(
            metrics, expr("max(received / total) as growth"), expr("avg(total) as mean")
        )
        previous_ranks = ranks
        ranks = materialize(next_ranks)
        discard(previous_ranks)
        if (metrics.get["growth"] or 0) <= tolerance:
            score = col("total") / lit(metrics.get["mean"])
            return nodes.join(ranks.select("node", score.alias("score")), "node")
