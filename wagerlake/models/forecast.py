"""Forecasts of daily stakes per country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.core.scratch import materialise
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import Period, day_of
from wagerlake.sources.sportsbook import Sportsbook

HORIZON_DAYS = 14
BASELINE_DAYS = 28

# Half-life of the exponential weights used to estimate a country's weekly level.
HALF_LIFE_WEEKS = 3

# Cap daily stakes at this multiple of the country's 90th percentile to limit one-off outliers.
SPIKE_FACTOR = 2


def _daily_stakes(book: Sportsbook, end: date) -> DataFrame:
    bets = book.placed_in(Period.before(end)).select(
        "user_id",
        day_of("placed_ts").alias("day"),
        to_cents("stake").alias("stake_cents"),
    )
    return (
        join_dimension(bets, book.users.select("user_id", "country_code"), "user_id")
        .groupBy("country_code", "day")
        .agg(F.sum("stake_cents").alias("stake_cents"))
    )


def _with_despiked_stakes(history: DataFrame) -> DataFrame:
    """Add ``usual_cents``: daily stakes capped at the country's outlier threshold."""
    p90_cents = F.percentile("stake_cents", 0.9).over(
        Window.partitionBy("country_code")
    )
    return history.withColumn(
        "usual_cents", F.least("stake_cents", SPIKE_FACTOR * p90_cents)
    )


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Compute each weekday's share of stakes, pooling countries as all follow the same fixtures."""
    weekday_total = F.greatest(F.sum("usual_cents"), F.lit(0))
    weekdays = history.groupBy(F.weekday("day").alias("weekday")).agg(
        weekday_total.alias("staked")
    )
    # An unpartitioned window is safe here: there are at most seven rows.
    grand_total = F.sum("staked").over(Window.partitionBy())
    return weekdays.select(
        "weekday", F.try_divide("staked", grand_total).alias("share")
    )


def _country_levels(history: DataFrame, start: date) -> DataFrame:
    """Compute each country's baseline and exponentially weighted mean of weekly stakes.

    The weighted mean covers every week since the country's first bet.
    """
    days_ago = F.datediff(F.lit(start), "day")
    weeks_ago = F.floor((days_ago - 1) / 7)
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    stakes = F.col("usual_cents") / 100
    total_weight = (1 - decay ** (F.max(weeks_ago) + 1)) / (1 - decay)
    recent_cents = F.sum(
        F.when(days_ago <= BASELINE_DAYS, F.col("stake_cents")).otherwise(0)
    )
    return history.groupBy("country_code").agg(
        (F.sum(stakes * decay**weeks_ago) / total_weight).alias("weekly_level"),
        (recent_cents / (100 * BASELINE_DAYS)).alias("baseline_stakes"),
    )


def forecast_daily_stakes(
    book: Sportsbook, start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily stakes per country for ``days`` days from ``start``, using only earlier bets.

    The forecast is the country's recent weekly level multiplied by each weekday's share. The
    result also includes a flat 28-day mean as a baseline and the actual stakes recorded so far.
    """
    end = start + timedelta(days=days)
    daily_stakes = materialise(_daily_stakes(book, end))
    history = _with_despiked_stakes(daily_stakes.where(F.col("day") < start))
    forecast = F.greatest(F.expr("weekly_level * share"), F.lit(0.0))
    return (
        _country_levels(history, start)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1))))
        )
        .withColumn("weekday", F.weekday("day"))
        .join(_weekday_shares(history), "weekday", "left")
        .join(daily_stakes, ["country_code", "day"], "left")
        .select(
            "country_code",
            F.col("day").alias("forecast_date"),
            cents_to_decimal(F.zeroifnull("stake_cents")).alias("actual_stakes"),
            "baseline_stakes",
            F.round(forecast, 2).alias("forecast_stakes"),
        )
    )
