"""Reconciliation of recorded bet statuses against the results of their legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.operators.legs import colocate_by_bet, legs_by_bet
from wagerlake.sources.schema import SELECTIONS
from wagerlake.sources.sportsbook import Sportsbook


def settlement_audit(book: Sportsbook) -> DataFrame:
    """Return one row per bet and recorded status that is inconsistent with its leg results.

    The expected status is lost if any leg lost. Otherwise it is pending if any leg is undecided
    or unknown, void if all legs are void, and won in all other cases. System bets can win despite
    a losing leg and cashed-out bets settle early, so both are excluded.
    """
    decided_selections = book.selections.where(
        F.col("result").isin(*SELECTIONS.allowed["result"])
    )
    expected_statuses = (
        legs_by_bet(book, decided_selections.select("selection_id", "result"), "left")
        .distinct()
        .groupBy("bet_id")
        .agg(
            F.expr("""CASE WHEN count_if(result = 'lose') > 0 THEN 'lost'
                        WHEN count_if(result IS NULL) > 0 THEN 'pending'
                        WHEN count_if(result = 'win') = 0 THEN 'void'
                        ELSE 'won' END""").alias("expected_status"),
            F.count("*").alias("legs"),
            F.count_if(F.isnull("result")).alias("undecided_legs"),
        )
    )
    recorded_statuses = book.bets.where(
        F.col("bet_type").isin("single", "accumulator")
        & F.col("status").isin("pending", "won", "lost", "void")
    ).select("bet_id", "status")
    return (
        colocate_by_bet(book, recorded_statuses, skew_of=book.bets)
        .distinct()
        .join(expected_statuses, "bet_id")
        .where("status != expected_status")
    )
