"""Test generic operators against brute-force results. Grouped operators run on both small and hot (skewed) groups."""

from fractions import Fraction
from itertools import combinations, pairwise
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.operators import groups as groups_module
from lapledger.operators.changes import diff_snapshots
from lapledger.operators.graphs import connected_components, compute_hop_distances
from lapledger.operators.groups import MAX_GROUP_ROWS_SETTING, Groups, split_by_size
from lapledger.operators.intervals import count_overlaps
from lapledger.operators.joins import as_of_lookup, lookup
from lapledger.operators.ordered import (
    order_by_number,
    min_after,
    sum_before,
    with_rank,
    with_running_aggregates,
    with_trailing_aggregates,
)
from lapledger.operators.pairs import (
    count_cooccurring_members,
    count_concordant,
    deduplicate_groups_by_members,
    generate_pairs_per_group,
)
from lapledger.operators.quantiles import MEDIAN, compute_exact_quantiles
from lapledger.operators.ranges import explode_range
from lapledger.operators.similarity import find_nearest_within_two_edits
from lapledger.workspace import session_settings
from tests.support.checks import assert_rows_equal, get_physical_plan, table
from tests.support.plain_cleaning import group_by

_random = Random(7)
ROWS = [
    (
        _random.choice("aaaabbc"),
        row_id,
        _random.randrange(-40, 40),
        _random.randrange(9),
    )
    for row_id in range(120)
]
ROWS.append(("alone", 500, 0, 0))
GROUPS = group_by(ROWS, itemgetter(0))


@pytest.fixture(scope="module")
def rows(spark):
    return table(spark, ROWS, "key string, id bigint, value bigint, grade int")


@pytest.fixture(params=[False, True], ids=["small", "hot"])
def groups(request):
    return Groups(["key"], hot=request.param)


def test_only_groups_over_row_limit_are_hot(spark, rows, monkeypatch):
    def get_keys_by_hot_flag():
        return {
            grouping.hot: {row.key for row in split_df.collect()}
            for split_df, grouping in split_by_size(rows, ["key"])
        }

    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: str(len(GROUPS["b"]))}):
        assert get_keys_by_hot_flag() == {True: {"a"}, False: {"b", "c", "alone"}}
        monkeypatch.setattr(groups_module, "MAX_LISTED_GROUPS", 0)
        assert get_keys_by_hot_flag() == {True: set(GROUPS)}


def test_running_aggregates(rows, groups):
    result_df = with_running_aggregates(
        rows,
        order_by_number(groups, "id", 16),
        before=sum_before("value"),
        after=min_after("value"),
    )
    expected = [
        (
            *row,
            sum(other[2] for other in group[:index]),
            min((other[2] for other in group[index + 1 :]), default=None),
        )
        for group in GROUPS.values()
        for index, row in enumerate(group)
    ]
    assert_rows_equal(result_df.select(*rows.columns, "before", "after"), expected)


def test_ties_share_a_rank(rows, groups):
    expected = [
        (*row, 1 + sum(other[2] < row[2] for other in GROUPS[row[0]])) for row in ROWS
    ]
    assert_rows_equal(
        with_rank(rows, order_by_number(groups, "value", 7), "rank"), expected
    )


def test_trailing_aggregates_span_block_boundaries(rows, groups):
    result_df = with_trailing_aggregates(
        rows,
        order_by_number(groups, "id", 16),
        5,
        {"recent": F.max("value")},
        block_rows=3,
    )
    expected = [
        (*row, max((other[2] for other in group[:index][-5:]), default=None))
        for group in GROUPS.values()
        for index, row in enumerate(group)
    ]
    assert_rows_equal(result_df.select(*rows.columns, "recent"), expected)


def test_quantiles_are_exact(rows):
    probabilities = {
        "least": Fraction(0),
        "median": MEDIAN,
        "p90": Fraction(9, 10),
        "greatest": Fraction(1),
    }
    expected = [
        (key, *np.quantile([row[2] for row in group], [0, 0.5, 0.9, 1]))
        for key, group in GROUPS.items()
    ]
    assert_rows_equal(
        compute_exact_quantiles(rows, ["key"], "value", 3, **probabilities), expected
    )


def test_counts_overlaps_without_generating_pairs(rows, groups):
    def get_expected_counts(key, row_id, start, grade):
        others = [
            (row[2], row[2] + row[3] + 1) for row in GROUPS[key] if row[1] != row_id
        ]
        n_overlaps = sum(
            begin < start + grade + 1 and start < end for begin, end in others
        )
        return (
            key,
            row_id,
            n_overlaps,
            sum(begin <= start < end for begin, end in others),
        )

    intervals_df = rows.selectExpr(
        "key", "id", "value AS start", "value + grade + 1 AS end"
    )
    assert_rows_equal(
        count_overlaps(intervals_df, groups, "id", 5),
        [get_expected_counts(*row) for row in ROWS],
    )


def test_counts_concordant_pairs_without_generating_pairs(rows, groups):
    def get_expected_counts(group):
        signs = [
            (left[2] - right[2]) * (left[3] - right[3])
            for left, right in combinations(group, 2)
        ]
        return (
            len(signs),
            sum(sign > 0 for sign in signs),
            sum(sign < 0 for sign in signs),
        )

    expected = [
        (key, *get_expected_counts(group))
        for key, group in GROUPS.items()
        if len(group) > 1
    ]
    assert_rows_equal(count_concordant(rows, groups, "grade", "value", 7), expected)


def test_bucketed_group_generates_each_pair_once(rows):
    expected = [
        (left[1], right[1])
        for group in GROUPS.values()
        for left, right in combinations(group, 2)
    ]
    assert_rows_equal(
        generate_pairs_per_group(rows, ["key"], "id", hand_rows=20).selectExpr(
            "a.id AS a", "b.id AS b"
        ),
        expected,
    )


def test_cooccurring_members_are_counted_once_across_groups(spark):
    teams = [set(Random(team).sample(range(200), 1 + team)) for team in range(40)]
    entries = [
        (team, member) for team, members in enumerate(teams) for member in members
    ]
    expected = [
        (member, len(set().union(*(team for team in teams if member in team))) - 1)
        for member in set().union(*teams)
    ]
    assert_rows_equal(
        count_cooccurring_members(
            table(spark, entries, "team int, member int"), ["team"], "member"
        ),
        expected,
    )


def test_deduplicates_small_groups_with_identical_members(spark):
    teams = {1: "ab", 2: "ba", 3: "ac", 4: "a", 5: "abc", 6: "abc", 7: "ab"}
    entries = [(team, member) for team, members in teams.items() for member in members]
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: "2"}):
        deduplicated_df = deduplicate_groups_by_members(
            table(spark, entries, "team int, member string"), ["team"], "member"
        )
    assert_rows_equal(
        deduplicated_df, [entry for entry in entries if entry[0] not in (2, 7)]
    )


def test_counts_cooccurring_members_in_large_group_without_generating_pairs(spark):
    entries_df = spark.range(200_000).selectExpr("0 AS team", "int(id) AS member")
    entries_df = entries_df.unionByName(
        table(spark, [(1, 0), (1, 1), (1, -1)], "team int, member int")
    )
    counts_df = (
        count_cooccurring_members(entries_df, ["team"], "member")
        .groupBy("n_companions")
        .count()
    )
    assert_rows_equal(counts_df, [(2, 1), (199_999, 199_998), (200_000, 2)])


def test_as_of_lookup_applies_rule_until_superseded(spark):
    rules_df = table(
        spark,
        [("a", 2020, "first"), ("a", 2022, None), (None, 2000, "x")],
        "id string, since int, v string",
    )
    expected = [
        ("a", 2019, None),
        ("a", 2020, "first"),
        ("a", 2021, "first"),
        ("a", 2030, None),
        (None, 2021, None),
    ]
    seasons_df = table(spark, [row[:2] for row in expected], "id string, season int")
    assert_rows_equal(
        as_of_lookup(seasons_df, rules_df, ["id"], at="season", since="since"), expected
    )


def test_lookup_of_own_aggregates_uses_skew_join(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    with session_settings(spark, skew_join_settings):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_snapshot_diff_is_null_safe(spark):
    old_df = table(
        spark, [(1, "a"), (2, None), (3, "c"), (4, "d")], "id int, text string"
    )
    new_df = table(
        spark, [(1, "a"), (2, None), (3, None), (5, None)], "id int, text string"
    )
    changes = ["unchanged", "unchanged", "updated", "deleted", "inserted"]
    assert_rows_equal(
        diff_snapshots(old_df, new_df, ["id"]),
        zip(range(1, 6), ["a", None, None, None, None], changes),
    )


def test_explodes_counts_into_rows(spark):
    counts_df = table(spark, [(None,), (-1,), (0,), (1,), (7,)], "n int")
    assert_rows_equal(
        explode_range(counts_df, "n", "number", block=3),
        [(1, 1), *((7, number) for number in range(1, 8))],
    )


def test_hop_distances_handle_long_chains_and_cycles(spark):
    chain = [(node, [node + 1, 0, 99], node == 0) for node in range(9)]
    unreachable = [(20, [21], False), (21, [20, 3], False)]
    nodes_df = table(
        spark, [*chain, *unreachable], "node int, targets array<int>, is_seed boolean"
    )
    assert_rows_equal(
        compute_hop_distances(nodes_df),
        [*((node, node) for node in range(9)), (20, None), (21, None)],
    )


def test_connected_components_span_arrow_batches(spark):
    edges = [
        *pairwise(range(100)),
        *((200, leaf) for leaf in range(201, 260)),
        (301, 300),
        (300, 301),
        (400, 400),
    ]
    components = [range(100), range(200, 260), range(300, 302)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        result_df = connected_components(table(spark, edges, "source int, target int"))
    assert_rows_equal(
        result_df,
        [(node, nodes[0], len(nodes)) for nodes in components for node in nodes],
    )


def edit_distance(left, right):
    costs = range(len(right) + 1)
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for index, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[index] + (left_char != right_char),
                    prev_costs[index + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_matches_every_text_within_two_edits(spark):
    rng = Random(3)
    names = ["".join(rng.choices("abcd", k=rng.randrange(1, 20))) for _ in range(60)]

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index] + rng.choice(["", "x"]) + name[index + rng.randrange(2) :]
            )
        return name

    variants = {add_typos(name) for name in names * 10}
    nearest = {
        text: min(
            (edit_distance(text, name), label) for label, name in enumerate(names)
        )
        for text in variants
    }
    texts_df = table(
        spark,
        [(group, text) for text in variants for group in "gh"],
        "series string, form string",
    )
    candidates_df = table(
        spark,
        [("g", *entry) for entry in enumerate(names)],
        "series string, label int, form string",
    )
    expected = [
        ("g", text, label, distance)
        for text, (distance, label) in nearest.items()
        if text and distance <= 2
    ]
    assert_rows_equal(
        find_nearest_within_two_edits(
            texts_df, candidates_df, ["series"], "form", "label"
        ),
        expected,
    )
