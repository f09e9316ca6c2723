"""Per-player views that combine bets with payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import repartition_by_key, join_dimension
from wagerlake.functions.betting import BET_PRECEDENCE, ggr_cents, payout_cents
from wagerlake.functions.money import cents_to_decimal, to_cents
from wagerlake.functions.periods import day_of
from wagerlake.operators import legs
from wagerlake.sources.sportsbook import Sportsbook


def current_bets(bets: DataFrame, tiebreak_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate bets by ``bet_id``, recording each bet's input row count in ``deliveries``.

    Keeps the greatest row by ``BET_PRECEDENCE`` and then ``tiebreak_cols``, and drops all other
    non-key columns. ``bets`` may be a streaming DataFrame.
    """
    if not bets.isStreaming:
        bets = repartition_by_key(bets, "bet_id", skew_of=bets)
    return (
        bets.groupBy("bet_id")
        .agg(
            F.max(F.struct(*BET_PRECEDENCE, *tiebreak_cols)).alias("bet"),
            F.count("*").alias("deliveries"),
        )
        .select("bet_id", "bet.*", "deliveries")
    )


def completed_payments(book: Sportsbook) -> DataFrame:
    """Return deduplicated completed wallet transactions with their payment date."""
    payments = book.wallet_transactions.where("status = 'completed'").select(
        "transaction_id",
        "user_id",
        "type",
        "currency",
        to_cents("amount").alias("amount_cents"),
        F.coalesce("completed_ts", "created_ts").cast("date").alias("payment_date"),
    )
    return repartition_by_key(
        payments, "transaction_id", skew_of=book.wallet_transactions
    ).distinct()


def favourite_sports(book: Sportsbook) -> DataFrame:
    """Return each player's sport with the most distinct legs, breaking ties by ascending name."""
    bet_users = legs.colocate_by_bet(
        book, book.bets.select("bet_id", "user_id"), skew_of=book.bets
    ).distinct()
    selections = legs.selections_with_sport(book, "sport")
    leg_counts = legs.leg_counts(book, selections, distinct=True)
    return (
        join_dimension(bet_users, leg_counts, "bet_id", skew_of=book.bets)
        .groupBy("user_id", "sport")
        .agg(F.sum("legs").alias("legs"))
        .groupBy("user_id")
        .agg(
            F.min_by("sport", F.struct(-F.col("legs"), "sport")).alias(
                "favourite_sport"
            )
        )
    )


def player_profiles(book: Sportsbook) -> DataFrame:
    """Return one row per account with lifetime activity, revenue, payments and favourite sport."""
    activity = book.bets.groupBy("user_id").agg(
        F.count("*").alias("bets_placed"),
        F.count_distinct(day_of("placed_ts")).alias("active_days"),
        F.max("placed_ts").cast("date").alias("last_bet_date"),
        F.sum(ggr_cents()).alias("lifetime_ggr"),
    )
    payment_totals = (
        completed_payments(book)
        .groupBy("user_id")
        .agg(
            F.expr("sum(IF(type = 'deposit', amount_cents, 0))").alias("deposited"),
            F.expr("sum(IF(type = 'withdrawal', amount_cents, 0))").alias("withdrawn"),
        )
    )
    amount_cols = ["lifetime_ggr", "deposited", "withdrawn"]
    return (
        book.users.select("user_id")
        .join(activity, "user_id", "left")
        .join(payment_totals, "user_id", "left")
        .join(favourite_sports(book), "user_id", "left")
        .fillna(0, ["bets_placed", "active_days", *amount_cols])
        .withColumns({name: cents_to_decimal(name) for name in amount_cols})
    )


def _wallet_movements(book: Sportsbook) -> DataFrame:
    """Return signed wallet balance changes from payments, stakes, payouts and refunds."""

    def build_entry(timestamp_col: str, change: Column) -> Column:
        return F.struct(
            day_of(timestamp_col).alias("balance_date"), change.alias("change")
        )

    payment_movements = completed_payments(book).selectExpr(
        "user_id",
        "currency",
        "payment_date AS balance_date",
        "IF(type = 'withdrawal', -amount_cents, amount_cents) AS change",
    )
    credit_cents = F.when(F.col("status") == "void", to_cents("stake")).otherwise(
        payout_cents()
    )
    ledger_entries = F.array(
        build_entry("placed_ts", -to_cents("stake")),
        build_entry("settled_ts", credit_cents),
    )
    bet_movements = (
        current_bets(book.bets, ["placed_ts", "user_id", "currency"])
        .select("user_id", "currency", F.inline(ledger_entries))
        .where("user_id IS NOT NULL AND balance_date IS NOT NULL")
    )
    return payment_movements.unionByName(bet_movements)


def player_daily_balance(book: Sportsbook) -> DataFrame:
    """Compute each wallet's net change and closing balance for every day with activity.

    Balances start from 0. Movements are pre-aggregated by day, so the running total processes at
    most one row per wallet and day regardless of transaction volume.
    """
    wallet_window = Window.partitionBy("user_id", "currency").orderBy("balance_date")
    return (
        _wallet_movements(book)
        .groupBy("user_id", "currency", "balance_date")
        .agg(F.sum("change").alias("change"))
        .withColumn("net_change", cents_to_decimal("change"))
        .withColumn(
            "closing_balance", cents_to_decimal(F.sum("change").over(wallet_window))
        )
        .drop("change")
    )
