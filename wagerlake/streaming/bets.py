"""Streaming jobs for revenue, bet state, betting volume and data quality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.core.scratch import cached
from wagerlake.functions.betting import is_settled
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import day_of, timestamp_literal
from wagerlake.functions.rounding import rounded_percent
from wagerlake.operators.legs import bet_sport_pairs
from wagerlake.operators.players import current_bets
from wagerlake.operators.revenue import settlements
from wagerlake.quality.gate import (
    accounts,
    user_violation_conditions,
    value_violation_conditions,
)
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.streaming.runner import LiveTable, Runner, deduplicate_stream
from wagerlake.streaming.totals import (
    upsert_totals,
    aggregate_measures,
    has_parent,
    track_joined_totals,
)
from wagerlake.streaming.touched import build_id_range_filter, cluster_by_id

# Maps each row-level quality gate check to its column in the quality monitor.
_CHECK_FAILURE_COLUMNS = {
    "no_null_user_ids": "null_users",
    "no_orphan_bets": "orphans",
    "no_negative_stakes": "bad_stakes",
    "no_future_settled_dates": "future_settlements",
    "stake_vs_payout_consistency": "bad_payouts",
}


def _cents_to_money(cents_col: str) -> Column:
    return cents_to_decimal(F.zeroifnull(cents_col))


def track_daily_ggr(runner: Runner, bets: DataFrame, book: Sportsbook) -> LiveTable:
    """Track GGR and hold of known players by settlement date and currency.

    Exact duplicates count once. An unknown player's bets are counted once the job is restarted
    with their account loaded.
    """
    revenue_rows = bets.where(is_settled() & F.isnotnull("settled_ts"))
    settled = settlements(deduplicate_stream(revenue_rows), "currency")
    key = ["settlement_date", "currency"]
    live_table = track_joined_totals(
        runner,
        "live_daily_ggr",
        settled.withColumn("settled_bets", F.lit(1)),
        parents=book.users.select("user_id"),
        on="user_id",
        key=key,
        measures=dict.fromkeys(["settled_bets", "stake_cents", "ggr_cents"], F.sum),
    )

    def read_daily_ggr() -> DataFrame:
        amounts = _cents_to_money("stake_cents").alias("total_stakes"), _cents_to_money(
            "ggr_cents"
        ).alias("ggr")
        totals = live_table.read().select(*key, "settled_bets", *amounts)
        return totals.withColumn("hold_pct", rounded_percent("ggr", "total_stakes", 2))

    return LiveTable(live_table.query, read_daily_ggr)


def track_bet_state(runner: Runner, bets: DataFrame) -> LiveTable:
    """Track the current state of each bet, handling duplicates, stale rows and corrections."""
    return runner.upsert("live_bet_state", current_bets(bets), key=["bet_id"])


def _explode_to_hourly_windows(buckets: DataFrame) -> DataFrame:
    """Explode each matched 15-minute bucket into the four sliding windows that contain it."""
    earliest_start = F.when(has_parent(), F.expr("window_start - INTERVAL 45 MINUTES"))
    step = F.expr("INTERVAL 15 MINUTES")
    window_starts = F.sequence(
        F.coalesce(earliest_start, "window_start"), "window_start", step
    )
    return buckets.withColumn("window_start", F.explode(window_starts))


def track_sport_volume(runner: Runner, bets: DataFrame, book: Sportsbook) -> LiveTable:
    """Track bets and stakes per sport in one-hour windows that slide every 15 minutes.

    A bet counts once for each sport among its legs. A bet with no matching sport is counted once
    the job is restarted with legs that map it to one.
    """
    placed_bets = bets.select(
        "bet_id",
        F.window("placed_ts", "15 minutes")["start"].alias("window_start"),
        F.lit(1).alias("bets"),
        to_cents("stake").alias("stake_cents"),
        F.col("stake").alias("max_stake"),
    )
    key = ["window_start", "sport"]
    measures = {"bets": F.sum, "stake_cents": F.sum, "max_stake": F.max}
    live_table = track_joined_totals(
        runner,
        "live_sport_volume",
        placed_bets,
        parents=cluster_by_id(bet_sport_pairs(book), "bet_id"),
        on="bet_id",
        key=key,
        measures=measures,
        after_join=lambda joined: _explode_to_hourly_windows(
            aggregate_measures(joined, measures)
        ),
        parents_are_distinct=True,
    )
    stakes = _cents_to_money("stake_cents").alias("total_stakes")
    return LiveTable(
        live_table.query,
        lambda: live_table.read().select(*key, "bets", stakes, "max_stake"),
    )


def _build_failure_columns(
    conditions: dict[str, Column], rows: Column | int = 1
) -> dict[str, Column]:
    """Build a monitor column per check that holds the count ``rows`` on failure, otherwise null."""
    return {
        _CHECK_FAILURE_COLUMNS[check]: F.when(failed, rows)
        for check, failed in conditions.items()
    }


def track_quality(
    runner: Runner, bets: DataFrame, book: Sportsbook, as_of: datetime | None = None
) -> LiveTable:
    """Track violations of the quality gate's bet checks by placement date.

    A settlement is future-dated if it is after ``as_of``, which defaults to the batch time in UTC.

    The duplicate count is a day's row count minus its distinct bet IDs. Streams do not support
    distinct counts, so the first occurrence of each ID is passed to the aggregate as an extra row.
    """
    now = (
        timestamp_literal(as_of)
        if as_of
        else F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    )
    failure_cols = _build_failure_columns(value_violation_conditions(now))
    dated_bets = bets.withColumn("bet_date", day_of("placed_ts"))
    checked = dated_bets.withColumns(failure_cols).select(
        "bet_date", "user_id", *failure_cols
    )
    distinct_ids = deduplicate_stream(dated_bets.select("bet_date", "bet_id"))
    counts = union_all(
        [
            checked.selectExpr("*", "1 AS total_rows", "1 AS duplicates"),
            distinct_ids.selectExpr("bet_date", "-1 AS duplicates"),
        ]
    )
    violations = [*_CHECK_FAILURE_COLUMNS.values(), "duplicates"]
    table = runner.warehouse.table("live_quality", key=["bet_date"])

    def process_batch(batch: DataFrame, tag: str) -> None:
        user_measures = dict.fromkeys(
            [*failure_cols, "total_rows", "duplicates"], F.sum
        )
        with cached(aggregate_measures(batch, user_measures)) as user_totals:
            known_accounts = accounts(book).transform(
                build_id_range_filter(user_totals, "user_id")
            )
            validated = user_totals.join(known_accounts, "user_id", "left").withColumns(
                _build_failure_columns(
                    user_violation_conditions(), rows=F.col("total_rows")
                )
            )
            measures = dict.fromkeys(["total_rows", *violations], F.sum)
            upsert_totals(
                table, validated.select("bet_date", *measures).fillna(0), measures, tag
            )

    query = runner.for_each_batch("live_quality", counts, process_batch)
    return LiveTable(
        query, lambda: table.read().withColumn("passed", F.greatest(*violations) == 0)
    )
