"""Business definitions shared by all reports. String comparisons are always exact matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerlake.functions.money import to_cents

# Decimal odds outside this range are pricing errors.
MIN_ODDS = 1
MAX_ODDS = 1000

# Sort order for deduplicating on bet_id: keep the highest row, with nulls sorting lowest.
# A stale pending row has no settlement time, so it never takes precedence over a settled one.
BET_PRECEDENCE = ("settled_ts", "status", "actual_payout", "stake")


def is_settled() -> Column:
    """Check whether a bet is won or lost. Void, pending and cashed-out bets are not revenue."""
    return F.col("status").isin("won", "lost")


def payout_cents() -> Column:
    """Return a bet's payout in cents, treating null as 0."""
    return F.zeroifnull(to_cents("actual_payout"))


def ggr_cents() -> Column:
    """Return gross gaming revenue in cents: stake minus payout for a settled bet, otherwise 0."""
    return F.when(is_settled(), to_cents("stake") - payout_cents()).otherwise(0)


def is_accumulator() -> Column:
    """Check whether a bet is an accumulator."""
    return F.col("bet_type") == "accumulator"


def is_completed_deposit() -> Column:
    """Check whether a wallet transaction is a completed deposit."""
    return (F.col("type") == "deposit") & (F.col("status") == "completed")


def implied_probability(odds: str) -> Column:
    """Return the win probability implied by decimal odds, or null if the odds are 0."""
    return F.try_divide(F.lit(1.0), F.col(odds).cast("double"))
