"""Point-in-time player features as of each month end, with next-month labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.functions.betting import is_completed_deposit
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import day_of, month_of
from wagerlake.sources.sportsbook import Sportsbook

# SQL expression for each feature, evaluated per player and month. ``days`` is a bitmask with bit d
# set if the player bet d days before the last day of the month.
FEATURES = {
    "idle_days": "bit_count((days & -days) - 1)",
    "log_idle_days": "log1p(bit_count((days & -days) - 1))",
    "log_active_days": "log1p(bit_count(days))",
    "log_active_days_last_week": "log1p(bit_count(days % 128))",
    "log_bets": "log1p(bets)",
    "log_stakes": "log1p(stakes)",
    "log_earlier_active_days": "log1p(earlier_days)",
    "log_earlier_stakes": "log1p(earlier_stakes)",
    "bet_earlier": "sign(earlier_days)",
    "log_deposits": "log1p(deposits)",
    "log_account_age": "log1p(greatest(datediff(last_day(month), registration_date), 0))",
}

# Lookback window for the "earlier" features, excluding the current month.
LOOKBACK_MONTHS = 2


def _monthly_activity(book: Sportsbook) -> DataFrame:
    placed_date = day_of("placed_ts")
    bets = book.bets.where("user_id IS NOT NULL").select(
        "user_id",
        month_of("placed_ts").alias("month"),
        F.datediff(F.last_day(placed_date), placed_date).alias("days_left"),
        to_cents("stake").alias("stake_cents"),
    )
    # Attribute each deposit to the month in which it was known to have completed.
    deposits = (
        book.wallet_transactions.where(
            is_completed_deposit() & F.isnotnull("completed_ts")
        )
        .withColumn("known_ts", F.greatest("created_ts", "completed_ts"))
        .select("user_id", month_of("known_ts").alias("month"))
    )
    return (
        union_all([bets, deposits])
        .groupBy("user_id", "month")
        .agg(
            F.count("days_left").alias("bets"),
            F.expr("bit_or(shiftleft(1L, days_left))").alias("days"),
            F.sum("stake_cents").alias("stake_cents"),
            F.count_if(F.isnull("days_left")).alias("deposits"),
        )
    )


def build_monthly_features(book: Sportsbook) -> DataFrame:
    """Build one feature row per player and month in which they bet, with that month's ``stakes``.

    ``FEATURES`` use only data available at month end. The labels, ``churned`` and
    ``next_stakes``, describe the following month.
    """
    player_window = Window.partitionBy("user_id").orderBy(
        F.expr("12 * year(month) + month(month)")
    )
    lookback_window = player_window.rangeBetween(-LOOKBACK_MONTHS, -1)
    next_month_window = player_window.rangeBetween(1, 1)

    def to_non_negative_amount(cents: Column) -> Column:
        return cents_to_decimal(F.greatest(cents, F.lit(0)))

    accounts = book.users.select(
        "user_id", day_of("registration_ts").alias("registration_date")
    )
    return (
        _monthly_activity(book)
        .withColumns(
            {
                "stakes": to_non_negative_amount(F.col("stake_cents")),
                "earlier_days": F.zeroifnull(
                    F.sum(F.bit_count("days")).over(lookback_window)
                ),
                "earlier_stakes": to_non_negative_amount(
                    F.sum("stake_cents").over(lookback_window)
                ),
                "churned": F.zeroifnull(F.sum("bets").over(next_month_window)) == 0,
                "next_stakes": to_non_negative_amount(
                    F.sum("stake_cents").over(next_month_window)
                ),
            }
        )
        .where("bets > 0")
        .join(accounts, "user_id", "left")
        .selectExpr(
            "user_id",
            "month",
            "stakes",
            "churned",
            "next_stakes",
            *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
        )
    )
