"""Fitted models and their predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wagerlake.functions.periods import month_start
from wagerlake.models import (
    clusters,
    forecast,
    next_month,
    pricing,
    projection,
    ratings,
    recommendations,
    uplift,
)
from wagerlake.queries.dates import H1_2024, ReportDates
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse


def churn_model(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Predict each prior-month player's probability of not betting in the run date's month."""
    book = Sportsbook.from_parquet(spark, data_dir)
    prior_month = month_start(dates.run_date, -1)
    return next_month.predict_churn(
        book, Warehouse.temporary(spark), prior_month
    ).players


def player_value_model(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Predict each prior-month player's stakes in the run date's month."""
    book = Sportsbook.from_parquet(spark, data_dir)
    prior_month = month_start(dates.run_date, -1)
    result = next_month.predict_stakes(book, Warehouse.temporary(spark), prior_month)
    prior_col, current_col = (
        f"{day:%B}_stakes".lower() for day in (prior_month, dates.run_date)
    )
    return result.players.withColumnsRenamed(
        {"stakes": prior_col, "next_stakes": current_col}
    )


def player_clusters(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return every player's cluster assignment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return clusters.cluster_players(
        book, Warehouse.temporary(spark), dates.exported_at.date()
    )


def competition_recommendations(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Recommend three new competitions per player, training on bets before the run date's month."""
    book = Sportsbook.from_parquet(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    cutoff = month_start(dates.run_date)
    return recommendations.recommend_competitions(book, warehouse, cutoff).picks


def daily_stakes_forecast(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Return forecast and actual stakes per country for the two weeks ending on the run date."""
    book = Sportsbook.from_parquet(spark, data_dir)
    start = dates.run_date - timedelta(days=forecast.HORIZON_DAYS - 1)
    return forecast.forecast_daily_stakes(book, start)


def player_state_projection(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Project player counts per activity level over a horizon of ``dates.whole_weeks`` weeks."""
    book = Sportsbook.from_parquet(spark, data_dir)
    weeks = dates.whole_weeks
    return projection.project_player_states(
        book, dates.first_day, weeks, weeks_ahead=weeks
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's strength rating, adjusted for opponent strength."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return ratings.team_strength_ratings(book)


def odds_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted win probabilities at short and long odds, per market type."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return pricing.odds_win_model(book)


def ab_uplift_model(
    spark: SparkSession, data_dir: str, dates: ReportDates = H1_2024
) -> DataFrame:
    """Predict treatment uplift per account for each completed experiment."""
    book = Sportsbook.from_parquet(spark, data_dir)
    return uplift.model_uplift(
        book, Warehouse.temporary(spark), dates.exported_at
    ).rollout
