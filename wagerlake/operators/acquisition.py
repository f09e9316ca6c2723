"""Acquisition funnels from registration to first deposit and first bet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.core.ranking import exact_medians
from wagerlake.core.scratch import materialise
from wagerlake.functions.betting import is_completed_deposit
from wagerlake.functions.periods import ALL_TIME, Period, day_of, month_label, month_of
from wagerlake.sources.sportsbook import Sportsbook


def _flag_users(facts: DataFrame, flag_col: str) -> DataFrame:
    return facts.select("user_id").distinct().withColumn(flag_col, F.lit(True))


def depositors(book: Sportsbook) -> DataFrame:
    """Return one row per user with a completed deposit, flagged ``has_deposited``."""
    return _flag_users(
        book.wallet_transactions.where(is_completed_deposit()), "has_deposited"
    )


def registrations(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Return accounts registered in a period, flagging whether each ever deposited or bet."""
    return (
        book.users.where(period.covers("registration_ts"))
        .select("user_id", day_of("registration_ts").alias("reg_date"))
        .join(depositors(book), "user_id", "left")
        .join(_flag_users(book.bets, "has_bet"), "user_id", "left")
        .fillna(False, ["has_deposited", "has_bet"])
    )


def acquisition_funnel(book: Sportsbook, period: Period = ALL_TIME) -> DataFrame:
    """Count registrations per day, and how many of those users ever deposited and ever bet.

    The two stages are independent, so bettors can outnumber depositors.
    """
    return (
        registrations(book, period)
        .groupBy("reg_date")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if("has_deposited").alias("first_depositors"),
            F.count_if("has_bet").alias("first_bettors"),
        )
    )


def _with_next_funnel_step(
    players: DataFrame, prev_ts_col: str, facts: DataFrame, ts_col: str
) -> DataFrame:
    """Add each player's earliest ``ts_col`` in ``facts`` at or after their ``prev_ts_col``."""
    eligible_players = players.select("user_id", prev_ts_col).where(
        F.isnotnull(prev_ts_col)
    )
    conversions = (
        join_dimension(facts.select("user_id", ts_col), eligible_players, "user_id")
        .where(F.col(ts_col) >= F.col(prev_ts_col))
        .groupBy("user_id")
        .agg(F.min(ts_col).alias(ts_col))
    )
    return materialise(players.join(conversions, "user_id", "left"))


def ordered_funnel(book: Sportsbook) -> DataFrame:
    """Compute funnel counts and exact median conversion times per registration month and country.

    A deposit counts only at or after registration, and a bet only at or after that deposit.
    """
    cohort_keys = ["reg_month", "country_code"]
    players = book.users.select(
        "user_id",
        "registration_ts",
        month_of("registration_ts").alias("reg_month"),
        "country_code",
    )
    deposits = book.wallet_transactions.where(is_completed_deposit())
    players = _with_next_funnel_step(players, "registration_ts", deposits, "created_ts")
    players = _with_next_funnel_step(players, "created_ts", book.bets, "placed_ts")

    def seconds_between(start_col: str, end_col: str) -> Column:
        return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")

    durations = {
        "median_seconds_to_deposit": seconds_between("registration_ts", "created_ts"),
        "median_seconds_to_bet": seconds_between("created_ts", "placed_ts"),
    }
    unpivoted = players.withColumns(durations).unpivot(
        cohort_keys, list(durations), "wait", "seconds"
    )
    medians = (
        exact_medians(unpivoted, [*cohort_keys, "wait"], "seconds")
        .groupBy(*cohort_keys)
        .agg(
            *(
                F.max(F.when(F.col("wait") == name, F.col("median"))).alias(name)
                for name in durations
            )
        )
    )
    counts = players.groupBy(*cohort_keys).agg(
        F.count("*").alias("registrations"),
        F.count("created_ts").alias("depositors"),
        F.count("placed_ts").alias("bettors"),
    )
    return counts.join(medians, cohort_keys, "left").withColumn(
        "reg_month", month_label("reg_month")
    )
