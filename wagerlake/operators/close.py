"""Month-end close: reconcile stakes taken, closed and open, and derive net revenue from GGR."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import union_all
from wagerlake.functions.betting import ggr_cents, payout_cents
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import month_label, month_of, month_start
from wagerlake.operators.players import current_bets
from wagerlake.sources.sportsbook import Sportsbook

CLOSING_STATUSES = ("won", "lost", "void", "cashed_out")


def _bet_totals(book: Sportsbook) -> DataFrame:
    """Aggregate current bet records by currency, ``placed`` month and ``closed`` month."""
    is_closed = F.col("status").isin(*CLOSING_STATUSES) & F.isnotnull("settled_ts")
    closed_month = F.when(
        is_closed, F.greatest(month_of("placed_ts"), month_of("settled_ts"))
    )
    cashout_margin = F.when(
        F.col("status") == "cashed_out", to_cents("stake") - payout_cents()
    )
    return (
        current_bets(book.bets, ["placed_ts", "currency"])
        .groupBy(
            "currency",
            month_of("placed_ts").alias("placed"),
            closed_month.alias("closed"),
        )
        .agg(
            F.sum(to_cents("stake")).alias("stakes"),
            F.sum(ggr_cents()).alias("ggr"),
            F.sum(cashout_margin).alias("cashout_margin"),
        )
    )


def _bonus_totals(book: Sportsbook) -> DataFrame:
    paid_bonuses = book.wallet_transactions.where(
        "type = 'bonus' AND status = 'completed'"
    )
    closed_month = F.coalesce(month_of("completed_ts"), month_of("created_ts")).alias(
        "closed"
    )
    deduped = paid_bonuses.select(
        "transaction_id", "currency", "amount", closed_month
    ).distinct()
    return deduped.groupBy("currency", "closed").agg(
        F.sum(to_cents("amount")).alias("bonuses")
    )


def monthly_close(book: Sportsbook, start_date: date, end_date: date) -> DataFrame:
    """Compute the close per currency for each month from ``start_date`` through ``end_date``.

    Each bet counts once, using its current record, and never closes before it was placed. The job
    fails unless the monthly change in open stakes equals stakes taken minus stakes closed.
    """

    def sum_where(amount_col: str, condition: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col(amount_col))))

    metrics = {
        "stakes_taken": sum_where("stakes", "placed = month"),
        "stakes_closed": sum_where("stakes", "closed = month"),
        "open_stakes": sum_where(
            "stakes", "placed <= month AND (closed IS NULL OR closed > month)"
        ),
        **{
            name: sum_where(name, "closed = month")
            for name in ("ggr", "cashout_margin", "bonuses")
        },
    }
    months = F.sequence(
        F.lit(month_start(start_date, -1)), F.lit(end_date), F.expr("INTERVAL 1 MONTH")
    )
    opening_balance = F.lag("open_stakes").over(
        Window.partitionBy("currency").orderBy("month")
    )
    is_reconciled = opening_balance == F.expr(
        "open_stakes - stakes_taken + stakes_closed"
    )
    error_msg = F.expr("'Open stakes do not reconcile: ' || currency || ' ' || month")
    label = F.when(F.col("reconciles"), month_label("month")).otherwise(
        F.raise_error(error_msg)
    )
    return (
        union_all([_bet_totals(book), _bonus_totals(book)])
        .withColumn("month", F.explode(months))
        .groupBy("month", "currency")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("reconciles", is_reconciled)
        .where(F.col("month") >= month_start(start_date))
        .select(
            label.alias("yr_month"),
            "currency",
            *(cents_to_decimal(name).alias(name) for name in metrics),
            cents_to_decimal(F.expr("ggr + cashout_margin - bonuses")).alias(
                "net_revenue"
            ),
        )
    )
