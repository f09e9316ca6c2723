"""Revenue metrics: gross gaming revenue (GGR), hold, and revenue per player.

GGR is stakes minus payouts of settled bets, and hold is GGR as a percentage of those stakes.
Rows in ``bets`` are not deduplicated. No currency conversion is applied, so results without a
currency column sum amounts across currencies.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.id_sets import semi_join_ids
from wagerlake.core.joins import join_dimension
from wagerlake.core.ranking import ntile_from_position, with_position
from wagerlake.functions.betting import is_settled, payout_cents
from wagerlake.functions.money import (
    MONEY_TOTAL_TYPE,
    cents_to_decimal,
    to_cents,
    money_sum,
)
from wagerlake.functions.periods import (
    ALL_TIME,
    Period,
    day_of,
    month_label,
    month_of,
    month_start,
)
from wagerlake.functions.rounding import rounded_percent, rounded_ratio
from wagerlake.operators.engagement import monthly_active_players
from wagerlake.sources.sportsbook import Sportsbook


def settled_bets(book: Sportsbook) -> DataFrame:
    """Build the revenue fact table: settled bets of known players, with their country and tier."""
    players = book.users.select("user_id", "country_code", "vip_tier")
    settled = book.bets.where(is_settled()).drop("potential_payout")
    payout = F.zeroifnull("actual_payout")
    return join_dimension(settled, players, "user_id", skew_of=book.bets).select(
        "bet_id",
        "user_id",
        "bet_type",
        "stake",
        "actual_payout",
        payout.alias("payout"),
        (F.col("stake") - payout).cast(MONEY_TOTAL_TYPE).alias("ggr_contribution"),
        "status",
        "placed_ts",
        "settled_ts",
        "currency",
        "country_code",
        "vip_tier",
    )


def settlements(bets: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the user, settlement date, amounts and ``extra_cols`` of settled ``bets``."""
    return bets.where(is_settled()).select(
        "user_id",
        day_of("settled_ts").alias("settlement_date"),
        to_cents("stake").alias("stake_cents"),
        (to_cents("stake") - payout_cents()).alias("ggr_cents"),
        *extra_cols,
    )


def filter_known_players(book: Sportsbook, df: DataFrame) -> DataFrame:
    """Filter rows derived from bets to those whose ``user_id`` exists in ``book.users``."""
    return semi_join_ids(df, book.users, "user_id")


def daily_totals(settled: DataFrame) -> DataFrame:
    """Aggregate ``settlements`` per day and currency."""
    return (
        settled.groupBy("settlement_date", "currency")
        .agg(
            F.count("*").alias("settled_bets"),
            money_sum("stake_cents").alias("total_stakes"),
            cents_to_decimal(F.sum("stake_cents") - F.sum("ggr_cents")).alias(
                "total_payouts"
            ),
            money_sum("ggr_cents").alias("ggr"),
        )
        .withColumn("hold_pct", rounded_percent("ggr", "total_stakes", 2))
    )


def daily_ggr(
    book: Sportsbook, period: Period = ALL_TIME, known_players_only: bool = True
) -> DataFrame:
    """Compute stakes, payouts, GGR and hold per settlement date and currency.

    With ``ALL_TIME``, settled bets without a settlement timestamp are grouped under a null date.
    """
    settled = settlements(book.settled_in(period), "currency")
    return daily_totals(
        filter_known_players(book, settled) if known_players_only else settled
    )


def monthly_arpu(
    book: Sportsbook, period: Period = ALL_TIME, known_players_only: bool = True
) -> DataFrame:
    """Compute average revenue per user: each month's settled GGR divided by its active players.

    ``known_players_only`` filters the revenue but not the player count. A month appears only if it
    has both settlements and placements.
    """
    settled = settlements(book.settled_in(period))
    monthly_revenue = (
        (filter_known_players(book, settled) if known_players_only else settled)
        .groupBy(month_of("settlement_date").alias("month"))
        .agg(money_sum("ggr_cents").alias("total_ggr"))
        .select(month_label("month").alias("yr_month"), "total_ggr")
    )
    player_counts = monthly_active_players(book, period).toDF(
        "yr_month", "active_players"
    )
    return player_counts.join(monthly_revenue, "yr_month").withColumn(
        "arpu", rounded_ratio("total_ggr", "active_players", 2)
    )


def _player_totals(settled: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    return settled.groupBy("user_id", *extra_group_cols).agg(
        F.count("*").alias("bets"),
        F.sum("stake_cents").alias("stake_cents"),
        F.sum("ggr_cents").alias("ggr_cents"),
    )


def player_ltv(book: Sportsbook, as_of: date) -> DataFrame:
    """Compute lifetime value per account: settled stakes, GGR, and GGR per day since registration.

    An account without settled bets has 0 bets and null amounts.
    """
    return (
        book.users.join(_player_totals(settlements(book.bets)), "user_id", "left")
        .select(
            "user_id",
            "username",
            "country_code",
            "vip_tier",
            "registration_ts",
            F.datediff(F.lit(as_of), day_of("registration_ts")).alias("days_active"),
            F.zeroifnull("bets").alias("total_bets"),
            cents_to_decimal("stake_cents").alias("total_staked"),
            cents_to_decimal("ggr_cents").alias("lifetime_ggr"),
        )
        .withColumn("daily_ggr_rate", rounded_ratio("lifetime_ggr", "days_active", 2))
    )


def ggr_cube(book: Sportsbook) -> DataFrame:
    """Build a cube of monthly revenue and distinct players by country, tier and bet type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4 = country, 2 = tier, 1 = bet type),
    which distinguishes subtotal rows from rows whose tier is null in the source.

    Each player has one country and one tier, so player counts are additive across both. Only bet
    type needs a player-level rollup, which expands the rows 2x instead of 8x.
    """
    settled = settlements(book.bets, "bet_type").where("settlement_date IS NOT NULL")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("bets", "stake_cents", "ggr_cents")
    ]
    player_totals = (
        _player_totals(settled, month_of("settlement_date").alias("month"), "bet_type")
        .join(book.users.select("user_id", "country_code", "vip_tier"), "user_id")
        .withColumn("any_type", F.explode(F.lit([0, 1])))
        .withColumn("bet_type", F.when(F.col("any_type") == 0, F.col("bet_type")))
    )
    base_cols = ["month", "any_type", "bet_type"]
    base_totals = player_totals.groupBy(*base_cols, "country_code", "vip_tier").agg(
        F.count_distinct("user_id").alias("players"), *sum_exprs
    )
    grouping_sets = (["country_code", "vip_tier"], ["country_code"], ["vip_tier"], [])
    grouping_id = (
        4 * F.grouping("country_code") + 2 * F.grouping("vip_tier") + F.col("any_type")
    )
    return (
        base_totals.groupingSets(
            [base_cols + cols for cols in grouping_sets],
            *base_cols,
            "country_code",
            "vip_tier",
        )
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("players").alias("players"),
            *sum_exprs,
        )
        .select(
            month_label("month").alias("yr_month"),
            "rolled_up",
            "country_code",
            "vip_tier",
            "bet_type",
            F.col("bets").alias("settled_bets"),
            "players",
            cents_to_decimal("stake_cents").alias("total_stakes"),
            cents_to_decimal("ggr_cents").alias("ggr"),
        )
    )


def cohort_ltv_curve(
    book: Sportsbook, first_month: date, last_month: date
) -> DataFrame:
    """Compute cumulative GGR per registered player by registration month and cohort age in months.

    Both dates are truncated to the month. Every cohort runs through ``last_month``, including
    months with no activity, and cohort size includes accounts that never bet.
    """
    first_month = month_start(first_month)
    last_month = month_start(last_month)
    cohort_users = book.users.select(
        "user_id", month_of("registration_ts").alias("cohort")
    ).where(F.col("cohort").between(first_month, last_month))

    def get_cohort_age(month: Column) -> Column:
        return F.months_between(month, "cohort").cast("int")

    settled = settlements(book.settled_in(Period.since(first_month)))
    cohort_revenue = (
        _player_totals(settled, month_of("settlement_date").alias("month"))
        .join(cohort_users, "user_id")
        .groupBy("cohort", get_cohort_age(F.col("month")).alias("age_months"))
        .agg(F.sum("ggr_cents").alias("ggr_cents"))
    )
    cohort_spine = (
        cohort_users.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "age_months",
            F.explode(F.sequence(F.lit(0), get_cohort_age(F.lit(last_month)))),
        )
    )
    ggr = F.zeroifnull("ggr_cents")
    cumulative_ggr = F.sum(ggr).over(Window.partitionBy("cohort").orderBy("age_months"))
    return cohort_spine.join(cohort_revenue, ["cohort", "age_months"], "left").select(
        month_label("cohort").alias("cohort_month"),
        "age_months",
        "cohort_size",
        cents_to_decimal(ggr).alias("ggr"),
        cents_to_decimal(cumulative_ggr).alias("cumulative_ggr"),
        (cumulative_ggr / (100 * F.col("cohort_size"))).alias("ltv"),
    )


def revenue_concentration(book: Sportsbook) -> DataFrame:
    """Compute lifetime GGR per percentile of known players, ranked by descending GGR.

    The cumulative share can exceed 100%, as the last percentiles are net winners with negative GGR.
    """
    player_ggr = (
        _player_totals(settlements(book.bets))
        .join(book.users, "user_id", "left_semi")
        .select("user_id", "ggr_cents")
    )
    percentiles = (
        with_position(player_ggr, [F.desc("ggr_cents"), "user_id"])
        .groupBy(ntile_from_position(100).alias("value_percentile"))
        .agg(
            F.count("*").alias("players"),
            money_sum("ggr_cents").alias("ggr"),
            cents_to_decimal(F.min("ggr_cents")).alias("lowest_player_ggr"),
        )
    )
    # Unpartitioned windows are safe here: there are at most 100 rows.
    cumulative_ggr = (
        F.sum("ggr").over(Window.orderBy("value_percentile")).cast("double")
    )
    total_ggr = F.sum("ggr").over(Window.partitionBy()).cast("double")
    return percentiles.withColumn(
        "cumulative_share_pct", F.try_divide(100 * cumulative_ggr, total_ggr)
    )
