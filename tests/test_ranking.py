"""Tests for the bounded top-k search, checked against a brute-force sum over all lists."""

import random
from collections import Counter
from unittest.mock import patch

import pytest

from playtally.operators import ranking
from playtally.operators.ranking import top_k_by_sum
from playtally.sources.schema import LONG, Table
from playtally.sources.tables import create_small_df
from tests.support import assert_rows_equal

HOLDINGS = Table("holdings", {"owner": LONG, "key": LONG})
LISTS = Table("lists", {"key": LONG, "item": LONG, "rank": LONG, "points": LONG})


def run_top_k_search(spark, holdings, lists, k, first_depth):
    return top_k_by_sum(
        create_small_df(spark, HOLDINGS, holdings),
        create_small_df(spark, LISTS, lists),
        k,
        first_depth,
    )


def brute_force_top_k(holdings, lists, k):
    for owner in {owner for owner, _ in holdings}:
        owned_keys, sums = {
            key for key_owner, key in holdings if key_owner == owner
        }, Counter()
        for key, item, rank, points in lists:
            if key in owned_keys and item not in owned_keys:
                sums[item, rank] += points
        top_entries = sorted(sums, key=lambda entry: (-sums[entry], entry[1]))[:k]
        yield from (
            (owner, *entry, sums[entry], position)
            for position, entry in enumerate(top_entries, 1)
        )


@pytest.mark.parametrize(("first_depth", "most_points"), [(1, 2), (3, 1000), (200, 5)])
def test_top_k_matches_brute_force_at_any_depth_including_ties(
    spark, first_depth, most_points
):
    rng = random.Random(first_depth)
    ranks = rng.sample(range(150), 150)
    lists = [
        (key, item, ranks[item], rng.randint(1, most_points))
        for key in range(25)
        for item in rng.sample(range(150), rng.choice([1, 2, 20, 150]))
    ]
    holdings = [
        (owner, key)
        for owner in range(200)
        for key in rng.sample(range(28), rng.choice([1, 2, 3, 20]))
    ]
    assert_rows_equal(
        run_top_k_search(spark, holdings, lists, 3, first_depth),
        brute_force_top_k(holdings, lists, 3),
    )


def test_item_ranked_low_in_every_list_can_have_highest_sum(spark, no_broadcast):
    top_entries = [
        (key, 100 * key + i, 100 * key + i, 10) for key in (1, 2) for i in range(6)
    ]
    lists = [*top_entries, (1, 7, 7, 6), (2, 7, 7, 6)]
    assert_rows_equal(
        run_top_k_search(spark, [(0, 1), (0, 2)], lists, 1, 2), [(0, 7, 7, 12, 1)]
    )


def test_top_k_reads_only_head_of_popular_list_with_long_tail_of_ties(spark):
    holdings = spark.range(500).selectExpr("id AS owner", "-1L AS key")
    lists = spark.range(20_000).selectExpr(
        "-1L AS key", "id AS item", "id AS rank", "1L AS points"
    )
    with patch.object(ranking, "_placed", side_effect=ranking._placed) as ranking_spy:
        actual = top_k_by_sum(holdings, lists, 2, first_depth=4)
    assert sum(call.args[0].count() for call in ranking_spy.call_args_list) == 500 * 4
    assert_rows_equal(
        actual,
        [(owner, item, item, 1, item + 1) for owner in range(500) for item in (0, 1)],
    )


def test_top_k_is_empty_when_either_input_is_empty(spark):
    assert run_top_k_search(spark, [], [(1, 2, 2, 1), (1, 3, 3, 1)], 2, 1).isEmpty()
    assert run_top_k_search(spark, [(0, 1)], [], 2, 1).isEmpty()


def test_top_k_rejects_non_positive_k(spark):
    with pytest.raises(ValueError, match="positive"):
        run_top_k_search(spark, [], [], 0, 1)
