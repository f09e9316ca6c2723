"""Markov chain model of players' weekly activity levels."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.functions.periods import Period, day_of
from wagerlake.sources.sportsbook import Sportsbook

# Minimum weekly bet count for each activity state.
STATES = {"idle": 0, "light": 1, "regular": 3, "heavy": 10}

_STATE_NUMBERS = range(len(STATES))


def _count_transitions(book: Sportsbook, start_date: date, weeks: int) -> DataFrame:
    """Count ``players`` per ``state`` and ``next_state``, which is null for the last week."""
    period = Period.between(start_date, start_date + timedelta(weeks=weeks))
    week = F.floor(F.datediff(day_of("placed_ts"), F.lit(start_date)) / 7).cast("int")
    state = sum(
        (F.count("*") >= min_bets).cast("int")
        for min_bets in STATES.values()
        if min_bets
    )
    return (
        book.placed_in(period)
        .where("user_id IS NOT NULL")
        .groupBy("user_id", week.alias("week"))
        .agg(state.alias("state"))
        .groupBy("user_id")
        .agg(
            F.min("week").alias("first_week"),
            F.map_from_entries(F.collect_list(F.struct("week", "state"))).alias(
                "states"
            ),
        )
        .withColumn("week", F.explode(F.sequence("first_week", F.lit(weeks - 1))))
        .groupBy(
            F.expr("zeroifnull(states[week]) AS state"),
            F.expr(
                f"IF(week + 1 < {weeks}, zeroifnull(states[week + 1]), NULL) AS next_state"
            ),
        )
        .agg(F.count("*").alias("players"))
    )


def _sum_players_where(condition: str) -> Column:
    return F.expr(f"double(zeroifnull(sum(players) FILTER (WHERE {condition})))")


def _transition_probability(from_state: int, to_state: int) -> Column:
    """Estimate a transition probability. A state with no observed transitions is absorbing."""
    transitions = _sum_players_where(
        f"state = {from_state} AND next_state = {to_state}"
    )
    total = _sum_players_where(f"state = {from_state} AND next_state IS NOT NULL")
    return F.coalesce(
        F.try_divide(transitions, total), F.lit(float(from_state == to_state))
    )


def project_player_states(
    book: Sportsbook, start_date: date, weeks_observed: int, weeks_ahead: int
) -> DataFrame:
    """Forecast the player count per activity state and week, assuming no new players join.

    Each player is tracked from their first week with a bet. Transition probabilities are
    estimated from the ``weeks_observed`` weeks beginning on ``start_date``.
    """
    markov_chain = _count_transitions(book, start_date, weeks_observed).agg(
        F.array(
            *(
                _sum_players_where(f"state = {state} AND next_state IS NULL")
                for state in _STATE_NUMBERS
            )
        ).alias("today"),
        *(
            _transition_probability(i, j).alias(f"chance_{i}_{j}")
            for i in _STATE_NUMBERS
            for j in _STATE_NUMBERS
        ),
    )

    def apply_transition_matrix(state_counts: Column, _week: Column) -> Column:
        return F.array(
            *(
                sum(state_counts[i] * F.col(f"chance_{i}_{j}") for i in _STATE_NUMBERS)
                for j in _STATE_NUMBERS
            )
        )

    forecast = F.aggregate(
        F.sequence(F.lit(1), "weeks_ahead"), "today", apply_transition_matrix
    )
    forecast_by_state = F.map_from_arrays(F.lit(list(STATES)), forecast)
    return markov_chain.withColumn(
        "weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead)))
    ).select(
        "weeks_ahead", F.explode(forecast_by_state).alias("state", "expected_players")
    )
