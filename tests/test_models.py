"""Tests for models against held-out outcomes, their defining equations and brute-force results."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_sportsbook, table
from tests.support import assert_rows_equal, load_competition_legs, database, sample_dir
from wagerlake import Period, Sportsbook
from wagerlake.models import (
    clusters,
    forecast,
    next_month,
    ratings,
    recommendations,
    uplift,
)
from wagerlake.queries import models as reports

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture(scope="module")
def large_book(spark):
    return Sportsbook.from_parquet(spark, sample_dir("sf0.1"))


def snapshot_as_of(book, cutoff_date):
    """Return the tables as they would appear in an export taken at the start of the cutoff date."""
    is_before_cutoff = Period.before(cutoff_date).covers

    def mask_future_updates(ts_col, initial_status, *columns):
        keep_values = F.coalesce(is_before_cutoff(ts_col), F.lit(True))
        masked_cols = {
            name: F.when(keep_values, F.col(name)) for name in (ts_col, *columns)
        }
        return masked_cols | {
            "status": F.when(keep_values, F.col("status")).otherwise(initial_status)
        }

    users_df = book.users.where(is_before_cutoff("registration_ts"))
    transactions_df = book.wallet_transactions.where(is_before_cutoff("created_ts"))
    bets_df = book.bets.where(is_before_cutoff("placed_ts"))
    return book.replacing(
        users=users_df.drop("last_login_ts", "first_deposit_ts"),
        bets=bets_df.withColumns(
            mask_future_updates("settled_ts", "pending", "actual_payout")
        ),
        wallet_transactions=transactions_df.withColumns(
            mask_future_updates("completed_ts", "pending")
        ),
    )


def roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_churn_model_beats_baselines_without_data_leakage(large_book, warehouse):
    result = next_month.predict_churn(large_book, warehouse, MAY)
    players_pdf = result.players.toPandas()
    metrics = {row[0]: row for row in result.quality.collect()}
    brier_score = ((players_pdf.churn_probability - players_pdf.churned) ** 2).mean()
    auc = roc_auc(players_pdf.churn_probability, players_pdf.churned)
    assert metrics["model"][1:] == pytest.approx((auc, brier_score))
    assert auc > metrics[
        "idle_share_of_month"
    ].auc and brier_score < 0.9 * players_pdf.churned.var(ddof=0)

    snapshot_result = next_month.predict_churn(
        snapshot_as_of(large_book, JUNE), warehouse, MAY
    )
    assert_rows_equal(
        snapshot_result.players.drop("churned"),
        result.players.drop("churned").collect(),
    )


def test_stakes_model_beats_baselines_without_data_leakage(large_book, warehouse):
    result = next_month.predict_stakes(large_book, warehouse, MAY)
    log_pdf = np.log1p(result.players.drop("user_id").toPandas().astype(float))
    msle = {
        "model": ((log_pdf.predicted_stakes - log_pdf.next_stakes) ** 2).mean(),
        "same_again": ((log_pdf.stakes - log_pdf.next_stakes) ** 2).mean(),
        "best_constant": log_pdf.next_stakes.var(ddof=0),
    }
    assert_rows_equal(result.quality, msle.items())
    assert msle["model"] < 0.8 * min(msle["same_again"], msle["best_constant"])

    snapshot_result = next_month.predict_stakes(
        snapshot_as_of(large_book, JUNE), warehouse, MAY
    )
    assert_rows_equal(
        snapshot_result.players.drop("next_stakes"),
        result.players.drop("next_stakes").collect(),
    )


@pytest.mark.parametrize("earlier_users", [[], [7], [1], [1, 7]])
def test_predictions_stay_in_range_with_minimal_history(
    spark, warehouse, earlier_users
):
    bets = table("user_id stake placed_ts", (1, -5, "2024-05-31"), (2, 8, "2024-05-01"))
    bets += [{"user_id": user, "placed_ts": "2024-04-02"} for user in earlier_users]
    book = make_sportsbook(spark, bets=bets)
    churn_rows = next_month.predict_churn(book, warehouse, MAY).players.collect()
    stakes_rows = (
        next_month.predict_stakes(book, warehouse, MAY)
        .players.orderBy("user_id")
        .collect()
    )
    assert [0 < row.churn_probability < 1 for row in churn_rows] == [True, True]
    assert [row.stakes for row in stakes_rows] == [0, 8]
    assert all(0 <= row.predicted_stakes < 100 for row in stakes_rows)


def test_clusters_are_compact_and_deterministic(spark, settings):
    result_df = reports.player_clusters(spark, sample_dir())
    players_pdf = result_df.toPandas()
    features = np.column_stack(
        [
            players_pdf.recency_days,
            np.log1p(players_pdf.frequency),
            np.log1p(players_pdf.monetary.astype(float).clip(0)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[players_pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(7)
        ]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        (features - centroids[players_pdf.cluster_id]) ** 2
    ).sum() < 0.2 * features.size
    assert (nearest_cluster == players_pdf.cluster_id).mean() > 0.97

    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_rows_equal(reports.player_clusters(spark, sample_dir()), result_df.collect())


@pytest.mark.parametrize(
    "stakes, expected", [([5], [0]), ([5, 5], [0, 0]), ([5, 5, 90], [0, 0, 1])]
)
def test_identical_players_share_cluster_in_training_and_inference(
    spark, warehouse, stakes, expected
):
    bets = [{"user_id": user, "stake": stake} for user, stake in enumerate(stakes)]
    assignments_df = clusters.cluster_players(
        make_sportsbook(spark, bets=bets), warehouse, JUNE
    )
    assert [
        row.cluster_id for row in assignments_df.orderBy("user_id").collect()
    ] == expected

    new_player_df = clusters.build_rfm_features(
        make_sportsbook(spark, bets=[{"stake": stakes[-1]}]), JUNE
    )
    model_table = warehouse.table("player_cluster_model")
    assert (
        clusters.assign_clusters(new_player_df, model_table).first().cluster_id
        == expected[-1]
    )


def recommendations_by_user(result):
    recommended = defaultdict(list)
    for row in result.picks.orderBy("pick_rank").collect():
        recommended[row.user_id].append(row.competition_id)
    return recommended


def split_plays_at_cutoff(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, competition, placed_ts in load_competition_legs(data_dir):
        (train if placed_ts.date() < JUNE else holdout)[user].add(competition)
    return train, holdout


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    large_book, warehouse
):
    result = recommendations.recommend_competitions(large_book, warehouse, JUNE)
    recommended = recommendations_by_user(result)
    train, holdout = split_plays_at_cutoff(sample_dir("sf0.1"))
    user_counts = Counter(
        competition for played in train.values() for competition in played
    )
    popular = sorted(
        user_counts, key=lambda competition: (-user_counts[competition], competition)
    )
    hits = Counter()
    for user, played in train.items():
        hits["model"] += bool(holdout[user] & set(recommended[user]))
        hits["popularity"] += bool(
            holdout[user] & set([c for c in popular if c not in played][:3])
        )
    assert_rows_equal(result.hit_rates.select("recommender", "hits"), hits.items())
    assert hits["model"] > 1.1 * hits["popularity"]

    snapshot_result = recommendations.recommend_competitions(
        snapshot_as_of(large_book, JUNE), warehouse, JUNE
    )
    assert_rows_equal(snapshot_result.picks, result.picks.collect())


def test_recommends_three_unseen_competitions_or_all_available(
    spark, data_dir, warehouse
):
    book = Sportsbook.from_parquet(spark, data_dir)
    recommended = recommendations_by_user(
        recommendations.recommend_competitions(book, warehouse, JUNE)
    )
    train, _ = split_plays_at_cutoff(data_dir)
    assert recommended.keys() <= train.keys()
    for user, played in train.items():
        candidates = set().union(*train.values()) - played
        assert (
            len(recommended[user])
            == len(candidates & set(recommended[user]))
            == min(3, len(candidates))
        )


def test_forecast_beats_mean_baseline_without_data_leakage(large_book):
    start = date(2024, 6, 17)
    result_df = forecast.forecast_daily_stakes(large_book, start)
    daily_pdf = result_df.toPandas()
    actual = daily_pdf.actual_stakes.astype(float)
    assert (
        abs(daily_pdf.forecast_stakes - actual).sum()
        < 0.9 * abs(daily_pdf.baseline_stakes - actual).sum()
    )

    snapshot_result_df = forecast.forecast_daily_stakes(
        snapshot_as_of(large_book, start), start
    )
    assert_rows_equal(
        snapshot_result_df.drop("actual_stakes"),
        result_df.drop("actual_stakes").collect(),
    )


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(70)]
    bets = [
        {"placed_ts": day, "stake": 200 if day.weekday() >= 5 else 100} for day in days
    ]
    book = make_sportsbook(
        spark, users=[{}], bets=[*bets, {"placed_ts": days[12], "stake": 1_000_000}]
    )
    forecast_df = forecast.forecast_daily_stakes(
        book, date(2024, 3, 11), days=7
    ).orderBy("forecast_date")
    stakes = [row.forecast_stakes for row in forecast_df.collect()]
    assert stakes == pytest.approx([100] * 5 + [200] * 2, rel=0.1)


def test_forecast_actuals_and_baselines_match_brute_force(spark, data_dir):
    start, stakes = date(2024, 6, 17), Counter()
    sql = "SELECT country_code, placed_ts::DATE, stake FROM bets JOIN users USING (user_id)"
    for country, day, stake in database(data_dir).sql(sql).fetchall():
        stakes[country, (day - start).days] += stake
    baselines = {
        country: float(sum(stakes[country, -lag] for lag in range(1, 29)) / 28)
        for country in {country for country, offset in stakes if offset < 0}
    }
    result_df = reports.daily_stakes_forecast(spark, data_dir)
    assert_rows_equal(
        result_df.where("forecast_stakes >= 0").drop("forecast_stakes"),
        [
            (country, start + timedelta(offset), stakes[country, offset], baseline)
            for country, baseline in baselines.items()
            for offset in range(14)
        ],
    )


def test_state_projection_matches_transition_matrix_power(spark, data_dir):
    bet_counts = defaultdict(lambda: np.zeros(26))
    sql = """SELECT user_id, (placed_ts::DATE - DATE '2024-01-01') // 7 FROM bets
             WHERE user_id IS NOT NULL AND placed_ts::DATE BETWEEN '2024-01-01' AND '2024-06-30'"""
    for user, week in database(data_dir).sql(sql).fetchall():
        bet_counts[user][week] += 1
    transitions = np.zeros((4, 4))
    state_counts = np.zeros(4)
    for weekly_counts in bet_counts.values():
        states = np.digitize(np.trim_zeros(weekly_counts, "f"), [1, 3, 10])
        np.add.at(transitions, (states[:-1], states[1:]), 1)
        state_counts[states[-1]] += 1
    transitions += np.diag(transitions.sum(axis=1) == 0)
    expected = []
    for week in range(1, 27):
        state_counts = state_counts @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
        expected += zip([week] * 4, ["idle", "light", "regular", "heavy"], state_counts)
    assert_rows_equal(reports.player_state_projection(spark, data_dir), expected)


def test_odds_model_converges_to_loss_minimum(spark, data_dir):
    selections = database(data_dir).sql(
        """SELECT market_type, -ln(odds - 1) AS x, (result = 'win')::INT AS won
           FROM selections JOIN markets USING (market_id)
           WHERE result IN ('win', 'lose') AND odds > 1 AND odds <= 1000"""
    )
    fits = {
        row.market_type: row
        for row in reports.odds_win_model(spark, data_dir).collect()
    }
    for market_type, group in selections.df().groupby("market_type"):
        fit = fits.pop(market_type)
        intercept = math.log(fit.chance_at_2 / (1 - fit.chance_at_2))
        slope = fit.slope
        residual = 1 / (1 + np.exp(-intercept - slope * group.x)) - group.won
        gradient = (residual.sum() + intercept, residual @ group.x + slope - 1)
        assert gradient == pytest.approx((0, 0), abs=1e-8)
        assert (fit.selections, fit.wins) == (len(group), group.won.sum())
        assert fit.chance_at_10 == pytest.approx(
            1 / (1 + math.exp(-intercept) * 9**slope)
        )
    assert not fits


def assert_ratings_fit_points(book, ratings_df):
    team_ratings = {row[:2]: row for row in ratings_df.collect()}
    match_counts = Counter()
    points = Counter()
    expected_points = Counter()
    for match in book.sport_events.where(
        "status = 'settled' AND home_team != away_team"
    ).collect():
        if score := re.fullmatch("([0-9]{1,3})-([0-9]{1,3})", match.result or ""):
            team_keys = [
                (match.competition_id, name)
                for name in (match.home_team, match.away_team)
            ]
            home_outcome = np.sign(int(score[1]) - int(score[2]))
            for team, opponent, outcome in [
                (*team_keys, home_outcome),
                (*team_keys[::-1], -home_outcome),
            ]:
                match_counts[team] += 1
                points[team] += (1 + outcome) / 2
                expected_points[team] += 1 / (
                    1 + team_ratings[opponent].strength / team_ratings[team].strength
                )
    assert team_ratings and team_ratings.keys() == match_counts.keys()
    for team, row in team_ratings.items():
        assert (row.played, row.points) == (match_counts[team], points[team])
        expected_with_prior = expected_points[team] + row.strength / (row.strength + 1)
        assert expected_with_prior == pytest.approx(row.points + 0.5, abs=1e-8)


def test_ratings_satisfy_bradley_terry_equations(spark, data_dir):
    book = Sportsbook.from_parquet(spark, data_dir)
    assert_ratings_fit_points(book, ratings.team_strength_ratings(book))


@pytest.mark.parametrize("teams", [13, 50, 120])
def test_ratings_stay_finite_for_chain_of_one_sided_results(spark, teams):
    matches = [
        {
            "home_team": f"T{n}",
            "away_team": f"T{n + 1}",
            "status": "settled",
            "result": "1-0",
        }
        for n in range(teams - 1)
    ]
    book = make_sportsbook(spark, sport_events=matches * 300)
    assert_ratings_fit_points(book, ratings.team_strength_ratings(book))


def test_uplift_model_targets_players_with_positive_treatment_effect(spark, warehouse):
    """The treatment raises the deposit rate only for players who bet in the preceding weeks."""
    rng, users = random.Random(0), range(1, 4001)
    active_users = set(users[::2])
    treated_users = set(rng.sample(users, 2000))
    lift = {
        user: (0.4 if user in active_users else -0.1) * (user in treated_users)
        for user in users
    }
    book = make_sportsbook(
        spark,
        users=[{} for _ in users],
        experiments=table("metric status", ("first_deposit_rate", "completed")),
        experiment_assignments=[
            {
                "user_id": user,
                "variant": "treatment" if user in treated_users else "control",
            }
            for user in users
        ],
        bets=[{"user_id": user, "placed_ts": "2023-12-30"} for user in active_users],
        wallet_transactions=[
            {"user_id": user, "status": "completed", "created_ts": "2024-01-05"}
            for user in users
            if rng.random() < 0.3 + lift[user]
        ],
    )
    result = uplift.model_uplift(book, warehouse, datetime(2024, 1, 2))
    assert {
        row.user_id for row in result.rollout.where("target").collect()
    } == active_users
    effects_df = result.validation.selectExpr("target", "treatment_mean - control_mean")
    assert dict(effects_df.collect()) == pytest.approx(
        {True: 0.4, False: -0.1}, abs=0.06
    )
