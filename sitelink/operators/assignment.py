"""Greedy one-to-one assignment of bidders to seats.

The result is equivalent to scanning all (bidder, seat) pairs ordered by weight descending, then bidder, then seat,
and accepting each pair whose bidder and seat are both unassigned. A bid targets either a specific seat or a whole
pool, so a thousand bidders on a thousand interchangeable seats need a thousand rows instead of a million.

Because the algorithm is sequential, the sorted bids are split into slices that are solved in parallel and iterated
to a fixed point. Each slice assumes that earlier slices keep their assignments from the previous iteration, so the
fixed point equals the sequential result. Bids in the same connected component are adjacent, so a dependency chain
of any length within a slice resolves in one iteration. For a pool, only the number of assigned seats is propagated,
so the slices that share it don't wait on each other either.
"""

from collections import defaultdict, deque
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from sitelink.operators.components import connected_components
from sitelink.operators.joins import lookup
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import top_per_key, union_all
from sitelink.operators.scratch import discard, materialize, tidily
from sitelink.operators.sequences import running_totals

# Approximate number of bids that one task processes sequentially.
SLICE_BIDS = 50_000

_ASSIGNMENT_COLUMNS = ("slice", "bidder", "weight", "pool", "seat", "is_named")


@tidily
def greedy_assignment(
    bids: DataFrame, seats: DataFrame, slice_bids: int = SLICE_BIDS
) -> DataFrame:
    """Match `bids` (bidder, weight, pool, seat) to seats and return (bidder, seat, weight).

    `seats` contains the (pool, seat) of every pooled seat. A bid with a null seat applies to every seat in its
    pool. A bid on a specific seat must carry that seat's pool, or null if the seat has no pool.
    """
    bids = materialize(bids.withColumn("is_named", col("seat").isNotNull()))
    is_single_slice = bids.count() <= slice_bids
    bids = (
        bids.withColumn("slice", lit(0))
        if is_single_slice
        else _with_slice_id(bids, slice_bids)
    )
    previous = bids.select(*_ASSIGNMENT_COLUMNS).limit(0)
    while True:
        assignments = _play_slices(bids, seats, previous, slice_bids)
        if (
            is_single_slice
            or assignments.union(previous)
            .groupBy(*_ASSIGNMENT_COLUMNS)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return assignments.select("bidder", "seat", "weight")
        discard(previous)
        previous = assignments


def _with_slice_id(bids: DataFrame, slice_bids: int) -> DataFrame:
    """Add a `slice` column, keeping bids with the same bidder and weight in the same slice."""
    target = coalesce(concat(lit("p"), "pool"), concat(lit("s"), "seat"))
    edges = bids.withColumns({"src": concat(lit("b"), "bidder"), "dst": target})
    labelled = lookup(
        edges, connected_components(edges).withColumnRenamed("node", "src"), "src"
    )
    numbered = add_row_numbers(
        materialize(labelled.drop("src", "dst")),
        ["component", desc("weight"), "bidder"],
        "n",
        0,
    )
    slice_ids = numbered.groupBy("bidder", "weight").agg(
        expr(f"min(n) div {slice_bids} as slice")
    )
    return materialize(
        lookup(numbered, slice_ids, ["bidder", "weight"]).select(*_ASSIGNMENT_COLUMNS)
    )


@tidily
def _play_slices(
    bids: DataFrame, seats: DataFrame, assumed: DataFrame, slice_bids: int
) -> DataFrame:
    """Compute each slice's assignments, given the `assumed` assignments of earlier slices."""
    # Pool bids consume, in order, the seats not assigned to a seat-specific bid. `rank` is the position among those.
    named_seats = (
        assumed.filter("is_named").groupBy("seat").agg(F.min("slice").alias("named_in"))
    )
    is_unreserved = isnull("named_in").cast("long")
    ranked_seats = running_totals(
        seats.join(named_seats, "seat", "left"),
        ["pool"],
        ["seat"],
        {"rank": is_unreserved},
    )
    ranked_seats = materialize(
        ranked_seats.withColumn("rank", col("rank") + 1 - is_unreserved)
    )

    pool_usage = union_all(
        [bids.withColumn("is_bid", lit(True)), assumed.filter("not is_named")]
    ).dropna(subset="pool")
    pool_counts = pool_usage.groupBy("pool", "slice").agg(
        count("is_bid").alias("n_bids"), count("*").alias("n_uses")
    )
    earlier_slices = (
        Window.partitionBy("pool")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pool_counts = pool_counts.withColumn(
        "n_gone", zeroifnull(F.sum(col("n_uses") - col("n_bids")).over(earlier_slices))
    )

    is_available = "coalesce(named_in >= slice, true) and coalesce(rank > n_gone, true)"
    unmatched = lookup(
        bids,
        assumed.groupBy("bidder").agg(F.min("slice").alias("matched_in")),
        "bidder",
    )
    unmatched = unmatched.filter("coalesce(matched_in >= slice, true)")
    seat_bids = lookup(unmatched.filter("is_named"), named_seats, "seat")
    seat_bids = lookup(
        lookup(seat_bids, ranked_seats.select("seat", "rank"), "seat"),
        pool_counts,
        ["pool", "slice"],
    )
    candidate_ranks = pool_counts.withColumn(
        "rank", expr("explode(sequence(n_gone + 1, n_gone + n_bids))")
    )
    available = (
        union_all([seat_bids, candidate_ranks.join(ranked_seats, ["pool", "rank"])])
        .filter(is_available)
        .select(*_ASSIGNMENT_COLUMNS)
    )

    # A slice has at most `slice_bids` (bidder, weight) groups, so no group or pool needs more free seats than that.
    candidates = available.withColumn("list", coalesce("bidder", "pool"))
    top_candidates = top_per_key(
        candidates, ["slice", "list", "weight"], ["seat"], slice_bids, "place"
    )
    slice_inputs = union_all([top_candidates, unmatched.filter("not is_named")]).select(
        *_ASSIGNMENT_COLUMNS
    )
    assignments = slice_inputs.groupBy("slice").applyInArrow(
        _assign_slice_greedily, slice_inputs.schema.toNullable()
    )
    return materialize(assignments)


def _assign_slice_greedily(rows: pa.Table) -> pa.Table:
    """Run greedy assignment on one slice. Rows with a null bidder represent the available seats in its pools."""
    rows = rows.sort_by(
        [("weight", "descending"), ("bidder", "ascending"), ("seat", "ascending")]
    )
    pool_queues = defaultdict(deque)
    assigned_seats = set()
    assignments = {}
    for row in rows.filter(rows["bidder"].is_null()).to_pylist():
        pool_queues[row["pool"]].append(row["seat"])

    def find_available_seat(bid: dict) -> str | None:
        queue = deque([bid["seat"]]) if bid["is_named"] else pool_queues[bid["pool"]]
        while queue and queue[0] in assigned_seats:
            queue.popleft()
        return queue[0] if queue else None

    bids = rows.filter(rows["bidder"].is_valid()).to_pylist()
    for (_, bidder), bid_group in groupby(
        bids, lambda bid: (bid["weight"], bid["bidder"])
    ):
        candidates = [
            bid | {"seat": seat}
            for bid in bid_group
            if (seat := find_available_seat(bid)) is not None
        ]
        if candidates and bidder not in assignments:
            assignments[bidder] = min(
                candidates,
                key=lambda candidate: (candidate["seat"], candidate["is_named"]),
            )
            assigned_seats.add(assignments[bidder]["seat"])
    return pa.Table.from_pylist(list(assignments.values()), rows.schema)
