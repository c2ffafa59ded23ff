"""Tests for the generic operators: parity with reference implementations and handling of data skew."""

import itertools
import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array, spark_partition_id, xxhash64

from sitelink.operators import assignment, jaccard
from sitelink.operators.chains import resolve_chains
from sitelink.operators.cohorts import Cohorts
from sitelink.operators.components import connected_components
from sitelink.operators.edit_distance import edit_distance_join
from sitelink.operators.joins import fanout_join, lookup
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.page_rank import page_rank
from sitelink.operators.rows import ascending, first_per_key, top_per_key
from sitelink.operators.scratch import materialize
from sitelink.operators.sizing import find_hot_keys, compute_key_loads
from sitelink.session import overridden
from tests.brute_force import assign_pairs_greedily, nulls_last
from tests.helpers import assert_same_rows, make_df, get_physical_plan, tuples


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing to keep all shuffle partitions, as with a large table."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_skewed_df(spark, n_rows, id_col="id", hot="7"):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {hot}, id) as key", f"id as {id_col}"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in tuples(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot", ["8", "7", "null"], ids=["matched", "unmatched", "null"]
)
def test_lookup_matches_plain_join(spark, at_scale, how, hot):
    df = make_skewed_df(spark, 300, hot=hot)
    lookup_df = spark.range(0, 300, 2).selectExpr("id as key", "-id as value")
    assert_same_rows(
        lookup(df, lookup_df, "key", how), tuples(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("n_left", "n_right"), [(300, 9), (9, 300), (30, 30), (0, 30), (30, 0)]
)
def test_salted_fanout_join_matches_plain_join(spark, at_scale, how, n_left, n_right):
    left_df, right_df = (
        make_skewed_df(spark, n, id_col).union(make_skewed_df(spark, n, id_col, "null"))
        for n, id_col in ((n_left, "a"), (n_right, "b"))
    )
    assert_same_rows(
        fanout_join(left_df, right_df, "key", how),
        tuples(left_df.join(right_df, "key", how)),
    )


@pytest.mark.parametrize(("n_left", "n_right"), [(30_000, 3), (3, 30_000), (900, 900)])
def test_fanout_join_distributes_hot_key_across_partitions(
    spark, at_scale, uncoalesced, n_left, n_right
):
    left_df = make_skewed_df(spark, n_left, "a")
    right_df = make_skewed_df(spark, n_right, "b")
    assert max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.33
    assert max_partition_fraction(fanout_join(left_df, right_df, "key", "left")) < 0.25


def test_first_per_key_reduces_before_shuffle(spark):
    plan = get_physical_plan(first_per_key(make_skewed_df(spark, 30), ["key"], ["id"]))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_top_per_key_handles_limit_above_window_group_limit_threshold(spark):
    top_df = top_per_key(
        make_skewed_df(spark, 30_000, hot="-1").filter("key = -1"),
        ["key"],
        ["id"],
        1001,
        "position",
    )
    assert_same_rows(top_df, [(-1, 3 * n, n + 1) for n in range(1001)])


def test_aqe_skew_join_applies_to_lookup_between_aggregations(spark, at_scale):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings = {f"spark.sql.adaptive.{name}": "10k" for name in size_configs}
    with overridden(spark, settings | {"spark.sql.shuffle.partitions": "40"}):
        df = make_skewed_df(spark, 60_000).withColumn("id", xxhash64("id"))
        totals_df = (
            lookup(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert len(totals_df.collect()) == 40_000 and "skew=true" in get_physical_plan(
            totals_df
        )


def test_detects_all_hot_keys(spark, at_scale):
    with overridden(spark, {"spark.sql.shuffle.partitions": "1000"}):
        hot_keys, _ = find_hot_keys(
            compute_key_loads(spark.range(3000).selectExpr("id % 300 as key"), ["key"])
        )
    assert len(hot_keys) == 300


def test_broadcast_join_with_large_fanout_is_repartitioned(spark):
    assert (
        max_partition_fraction(
            fanout_join(
                make_skewed_df(spark, 900, "a").coalesce(1),
                make_skewed_df(spark, 900, "b"),
                "key",
            )
        )
        < 0.25
    )


def test_row_numbers_are_consecutive_across_range_partitions_and_ties(
    spark, uncoalesced
):
    df = make_skewed_df(spark, 3000).selectExpr("nullif(key, 11) as key")
    expected = enumerate(sorted((key for (key,) in tuples(df)), key=nulls_last), 5)
    numbered_df = add_row_numbers(df, ascending("key"), "n", start=5)
    assert_same_rows(numbered_df, expected)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_connected_components_handles_chain_star_pair_and_self_loop(spark):
    expected = [
        [f"chain{n}" for n in range(400)],
        ["hub", *(f"leaf{n}" for n in range(200))],
        ["a", "b"],
        ["alone"],
    ]
    edges = [
        *itertools.pairwise(expected[0]),
        *(("hub", leaf) for leaf in expected[1][1:]),
    ]
    edges += [("a", "b"), ("b", "a"), ("alone", "alone")]
    random.Random(5).shuffle(edges)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}):
        labels = tuples(
            connected_components(
                make_df(spark, "src string, dst string", edges), chunk_edges=60
            )
        )
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = [(n, n + 1) for n in range(70)] + [
        (100, 100),
        (101, 102),
        (102, 103),
        (103, 102),
    ]
    expected = [(n, 70, 70 - n) for n in range(70)] + [
        (n, None, None) for n in range(100, 104)
    ]
    assert_same_rows(
        resolve_chains(make_df(spark, "node int, target int", edges)), expected
    )


def test_cohorts_group_by_high_frequency_names_only(spark, at_scale):
    names_by_member = {"1": "a", "2": "ax", "3": "ac", "4": "acy", "5": "c", "6": "z"}
    member_names_df = make_df(
        spark,
        "member string, name string",
        [
            (member, name)
            for member in names_by_member
            for name in names_by_member[member]
        ],
    )
    cohorts = Cohorts.form(
        member_names_df,
        make_df(spark, "name string", zip("aaccxxyz")),
        "member",
        "name",
    )
    cohort_members_df = (
        cohorts.holdings.dropna()
        .groupBy("cohort")
        .agg(sort_array(collect_set("member")))
    )
    assert sorted(members for _, members in tuples(cohort_members_df)) == [
        ["1", "2"],
        ["3", "4"],
        ["5"],
    ]


def run_greedy_assignment(spark, bids, seats, slice_bids):
    bids_df = make_df(
        spark, "bidder string, weight bigint, pool string, seat string", bids
    )
    return assignment.greedy_assignment(
        bids_df, make_df(spark, "pool string, seat string", seats), slice_bids
    )


@pytest.mark.parametrize("slice_bids", [25, 1000], ids=["many_slices", "one_slice"])
def test_greedy_assignment_matches_sequential_reference(spark, slice_bids):
    rng = random.Random(6)
    pool_by_seat = {
        f"s{n:02d}": rng.choice([*"aaaaaabbbcdefg", None, None]) for n in range(45)
    }
    bids = [
        (f"b{n:02d}", rng.choice([1, 1, 2]), *target)
        for n in range(50)
        for seat in [rng.choice(list(pool_by_seat))]
        for target in rng.sample(
            [("a", None), (rng.choice("bcdefg"), None), (pool_by_seat[seat], seat)], 2
        )
    ]
    pairs = [
        (bidder, seat, weight)
        for bidder, weight, pool, requested_seat in bids
        for seat in pool_by_seat
        if pool_by_seat[seat] == pool and requested_seat in (None, seat)
    ]
    seats = [(pool, seat) for seat, pool in pool_by_seat.items() if pool]
    assert_same_rows(
        run_greedy_assignment(spark, bids, seats, slice_bids),
        assign_pairs_greedily(pairs),
    )


def test_greedy_assignment_resolves_long_chain_in_few_passes(spark):
    pairs = [(f"b{(n + 1) // 2}", f"s{n // 2}", 5000 - n) for n in range(3000)]
    with patch.object(
        assignment, "_play_slices", wraps=assignment._play_slices
    ) as pass_spy:
        actual_df = run_greedy_assignment(
            spark,
            [(bidder, weight, None, seat) for bidder, seat, weight in pairs],
            [],
            1001,
        )
    assert_same_rows(actual_df, assign_pairs_greedily(pairs))
    assert pass_spy.call_count <= 4


def test_page_rank_converges_with_cycles_and_dangling_nodes(spark):
    nodes_df = make_df(spark, "node string", zip("abcd"))
    edges_df = make_df(spark, "src string, dst string", ["ab", "ba", "ca"])
    scores = dict(tuples(page_rank(nodes_df, edges_df, damping=0.5, tolerance=1e-4)))
    assert scores == pytest.approx(
        {"a": 32 / 21, "b": 28 / 21, "c": 12 / 21, "d": 12 / 21}, rel=1e-3
    )


def test_page_rank_iterations_do_not_broadcast(spark):
    nodes_df = make_df(spark, "node string", zip("abc"))
    edges_df = make_df(spark, "src string, dst string", ["ab", "bc"])
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    with patch("sitelink.operators.page_rank.materialize", materialize_spy):
        page_rank(nodes_df, edges_df)
    iteration_plans = [plan for plan in plans if "CollectMetrics" in plan]
    assert len(iteration_plans) == 3 and "Broadcast" not in "".join(iteration_plans)


@pytest.mark.parametrize(
    ("block_chars", "threshold"), [(1 << 20, 0.7), (1 << 20, 0.4), (400, 0.7)]
)
def test_trigram_blocks_are_split_before_shuffle_only_when_oversized(
    spark, block_chars, threshold
):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("abé🌏", k=rng.randint(3, 12))) + rng.choice(["", " co"])
        for _ in range(900)
    }
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for text in sorted(texts)
    }
    pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(trigrams, 2)
    ]
    with patch.object(jaccard, "MAX_BLOCK_CHARS", block_chars), patch.object(
        jaccard, "lookup", wraps=lookup
    ) as lookup_spy:
        actual_df = jaccard.similar_trigram_pairs(
            make_df(spark, "text string", zip(texts)), threshold, pairs_per_row=1
        )
    assert lookup_spy.called == (block_chars == 400)
    normalized_df = actual_df.selectExpr(
        "least(left, right)", "greatest(left, right)", "similarity"
    )
    assert_same_rows(normalized_df, [pair for pair in pairs if pair[2] >= threshold])


@pytest.mark.parametrize(("max_edits", "pairs_per_row"), [(2, 1000), (2, 2), (1, 1)])
def test_edit_distance_join_matches_brute_force(spark, max_edits, pairs_per_row):
    rng = random.Random(7)
    left, right = (
        {
            "".join(rng.choices("abé🌏", k=rng.randrange(6)))
            + rng.choice(["", " services"])
            for _ in range(120)
        }
        for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    input_dfs = (
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (left, right)
    )
    assert_same_rows(edit_distance_join(*input_dfs, max_edits, pairs_per_row), expected)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
