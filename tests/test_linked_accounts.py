"""Tests for linked accounts against brute force and on groups too large to compare pairwise."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import make_sportsbook, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    total_shuffle_write_bytes,
)
from wagerlake.core.components import find_component_roots
from wagerlake.operators import linked_accounts
from wagerlake.operators.linked_accounts import linked_account_groups
from wagerlake.queries import players, sql_definitions

SMALL_TILES_CONFIG = {"MAX_JOINED_CLASSES": 0, "BLOCK_CLASSES": 3}
TILES_AND_JOINS_CONFIG = {
    "MAX_JOINED_CLASSES": 2,
    "MAX_CARRIED_SLIPS": 4,
    "BLOCK_CLASSES": 3,
}


@pytest.mark.parametrize(
    "seed, favourites, limits",
    [
        (0, 1, {}),
        (1, 1, {}),
        (2, 3, {}),
        (3, 5, {}),
        (0, 1, SMALL_TILES_CONFIG),
        (1, 1, TILES_AND_JOINS_CONFIG),
    ],
)
def test_groups_match_brute_force(
    spark, tmp_path, monkeypatch, seed, favourites, limits
):
    """Users bet on popular selections or ones shared with nearby user IDs; some have identical bets."""
    for name, value in limits.items():
        monkeypatch.setattr(linked_accounts, name, value)
    rng = random.Random(seed)
    timestamps = ("2024-01-01 10:00:00", "2024-01-01 10:00:59", "2024-01-01 10:01:00")

    def pick_selection(user):
        return rng.choice(
            [-rng.randrange(favourites), *range(user // 4, user // 4 + 3)]
        )

    slips = [
        (user, pick_selection(user), rng.choice(timestamps))
        for user in range(80)
        for _ in range(rng.randint(2, 9))
    ]
    slips += [
        (user + id_offset, *slip)
        for user, *slip in slips
        if user % 9 == 0
        for id_offset in (100, 200)
    ]
    input_dir = write_tables(
        tmp_path,
        bets=[
            {"user_id": user, "placed_ts": placed_ts} for user, _, placed_ts in slips
        ],
        bet_selections=[
            {"bet_id": n, "selection_id": s[1]} for n, s in enumerate(slips, start=1)
        ],
    )
    groups_df = players.linked_account_groups(spark, input_dir)
    assert groups_df.select("group_id").distinct().count() > 1
    assert_matches_sql(groups_df, sql_definitions()["linked_account_groups"], input_dir)


def test_large_groups_avoid_pairwise_comparison(spark, without_broadcasts):
    """Each user bets on three of four popular selections and is linked to all with the same three.

    Two popular selections and one unique to the pair also link each user to one adjacent user ID.
    """
    num_users = 100_000
    legs_df = spark.range(4 * num_users).selectExpr(
        "id AS bet_id",
        "id DIV 4 AS user_id",
        "IF(id % 4 = user_id % 4, 4 + user_id DIV 2, id % 4) AS selection_id",
        "'single' AS bet_type",
        "10.00 AS stake",
        "TIMESTAMP_NTZ '2024-06-22 15:00:00' AS placed_ts",
    )
    book = make_sportsbook(spark).replacing(
        bets=legs_df.drop("selection_id"), bet_selections=legs_df
    )
    assert_rows_equal(
        linked_account_groups(book).groupBy("group_id", "group_size", "links").count(),
        [
            (group_id, num_users // 2, num_users // 4, num_users // 2)
            for group_id in (0, 2)
        ],
    )


def test_candidate_pairs_are_not_shuffled_for_diverse_selections(
    spark, without_broadcasts
):
    """Each user bets on six of thirty popular selections, so nearly all selection sets are distinct."""
    rng, num_users = random.Random(0), 5000
    user_selections = [
        (user, selection)
        for user in range(num_users)
        for selection in rng.sample(range(30), 6)
    ]
    book = make_sportsbook(
        spark,
        bets=[{"user_id": user} for user, _ in user_selections],
        bet_selections=[
            {"bet_id": n, "selection_id": s}
            for n, (_, s) in enumerate(user_selections, 1)
        ],
    )
    incidence_matrix = np.zeros((num_users, 30), np.float32)
    incidence_matrix[tuple(zip(*user_selections))] = 1
    link_counts = (
        (incidence_matrix @ incidence_matrix.T >= 3).sum(axis=1) - 1
    ).tolist()
    num_candidate_pairs = (incidence_matrix.sum(axis=0) ** 2).sum() / 2

    bytes_before = total_shuffle_write_bytes(spark)
    groups_df = linked_account_groups(book)
    assert_rows_equal(
        groups_df,
        [(user, 0, num_users, count) for user, count in enumerate(link_counts)],
    )
    assert 0 < total_shuffle_write_bytes(spark) - bytes_before < num_candidate_pairs


def test_connected_components_on_long_randomly_ordered_chain(spark):
    nodes = random.Random(0).sample(range(10, 1010), 1000)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (1, 2), (2, 1), (5, 5)], "a long, b long"
    )
    assert_rows_equal(
        find_component_roots(edges_df),
        [(2, 1), *((node, 10) for node in range(11, 1010))],
    )
