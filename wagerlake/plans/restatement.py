"""Restate daily revenue from new, settled and corrected bets, recording changes in a journal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension, union_all
from wagerlake.core.scratch import materialise
from wagerlake.functions.betting import BET_PRECEDENCE
from wagerlake.functions.money import cents_to_decimal
from wagerlake.functions.rounding import rounded_percent
from wagerlake.operators.players import current_bets
from wagerlake.operators.revenue import filter_known_players, settlements
from wagerlake.sources.bet_feed import accepted_bets, parse_feed
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

_TIE_BREAK_COLUMNS = ("user_id", "currency")
_BET_COLUMNS = (*BET_PRECEDENCE, *_TIE_BREAK_COLUMNS)
_DAILY_KEY = ["settlement_date", "currency"]
_MEASURE_COLUMNS = ("bets", "stake_cents", "ggr_cents")


class RestatedRevenue:
    """Maintains daily revenue for ``book``'s accounts, and the underlying bets, in a warehouse."""

    def __init__(self, book: Sportsbook, warehouse: Warehouse):
        self._book = book
        self._bets = warehouse.table("restated_bets", key=["bet_id"])
        self._days = warehouse.table("mart_daily_ggr_restated", key=_DAILY_KEY)
        self._journal = warehouse.table("ggr_journal", key=["landed_ts", *_DAILY_KEY])

    def seed(self) -> None:
        """Initialise from each bet's current row in the full export, unless already seeded."""
        if self._bets.exists():
            return
        null_landed_ts = F.lit(None).cast("timestamp_ntz").alias("landed_ts")
        bets = current_bets(self._book.bets, _TIE_BREAK_COLUMNS).select(
            "bet_id", *_BET_COLUMNS, null_landed_ts
        )
        self._days.replace(self._booked(bets.withColumn("sign", F.lit(1))))
        self._bets.replace(bets)

    def apply(self, lines: DataFrame) -> None:
        """Apply all deliveries in the feed's ``lines`` that landed after the last one applied.

        The number of passes is independent of the number of deliveries, and only changed bets and
        days are written. Both track their last delivery, so an interrupted run is safe to restart.
        """
        self.seed()
        versions = materialise(self._new_versions(lines))
        daily_totals = materialise(
            self._restated_days(self._booked(self._movements(versions)))
        )
        self._journal.upsert(
            daily_totals.where("bets_change != 0 OR ggr_cents_change != 0").select(
                *self._journal.key,
                F.col("bets").alias("settled_bets"),
                cents_to_decimal("ggr_cents").alias("ggr"),
                "bets_change",
                cents_to_decimal("ggr_cents_change").alias("ggr_change"),
            )
        )
        for table, df, columns in (
            (self._days, daily_totals, _MEASURE_COLUMNS),
            (self._bets, versions, _BET_COLUMNS),
        ):
            latest = F.max(F.struct("landed_ts", *columns)).alias("last")
            table.upsert(
                df.groupBy(*table.key).agg(latest).select(*table.key, "last.*")
            )

    def journal(self) -> DataFrame:
        """Return the new totals and deltas for each day and currency changed by each delivery."""
        return self._journal.read()

    def current_bets(self) -> DataFrame:
        """Return the current version of each bet, as used by the mart."""
        return self._bets.read()

    def mart(self) -> DataFrame:
        """Return the equivalent of ``revenue.daily_ggr`` for current bets with a settlement time."""
        daily_totals = self._days.read().where("bets > 0")
        return daily_totals.select(
            *_DAILY_KEY,
            F.col("bets").alias("settled_bets"),
            cents_to_decimal("stake_cents").alias("total_stakes"),
            cents_to_decimal(F.expr("stake_cents - ggr_cents")).alias("total_payouts"),
            cents_to_decimal("ggr_cents").alias("ggr"),
        ).withColumn("hold_pct", rounded_percent("ggr", "total_stakes", 2))

    def _new_versions(self, lines: DataFrame) -> DataFrame:
        """Return the last valid line for each bet in each new delivery."""
        high_watermark = self._bets.read().agg(F.max("landed_ts")).scalar()
        new_lines = lines.where(
            F.coalesce(F.col("landed_ts") > high_watermark, F.lit(True))
        )
        by_delivery = accepted_bets(parse_feed(new_lines)).groupBy(
            "bet_id", "landed_ts"
        )
        latest = by_delivery.agg(
            F.max_by(F.struct(*_BET_COLUMNS), "line_id").alias("bet")
        )
        return latest.select("bet_id", "landed_ts", "bet.*")

    def _movements(self, versions: DataFrame) -> DataFrame:
        """Emit each new version with ``sign`` 1 and retract the previous version with -1."""
        existing = join_dimension(
            self._bets.read(), versions.select("bet_id"), "bet_id", "left_semi"
        )
        history = union_all([existing, versions]).withColumn(
            "new", F.struct(*_BET_COLUMNS)
        )
        previous_version = F.lag("new").over(
            Window.partitionBy("bet_id").orderBy("landed_ts")
        )
        changes = history.withColumn("old", previous_version).where(
            "landed_ts IS NOT NULL"
        )
        signed_changes = changes.selectExpr(
            "landed_ts", "stack(2, 1, new, -1, old) AS (sign, bet)"
        )
        return signed_changes.select("landed_ts", "sign", "bet.*")

    def _booked(self, bets: DataFrame) -> DataFrame:
        dated_bets = settlements(
            bets.where("settled_ts IS NOT NULL"), "currency", "landed_ts", "sign"
        )
        known_player_bets = filter_known_players(self._book, dated_bets).withColumn(
            "bets", F.lit(1)
        )
        signed_sums = (
            F.expr(f"sum(sign * {name})").alias(name) for name in _MEASURE_COLUMNS
        )
        return known_player_bets.groupBy(*_DAILY_KEY, "landed_ts").agg(*signed_sums)

    def _restated_days(self, changes: DataFrame) -> DataFrame:
        """Return each day's running totals after every change not yet applied to the mart."""
        existing = self._days.read().select(
            *_DAILY_KEY, F.struct("landed_ts", *_MEASURE_COLUMNS).alias("was")
        )
        joined = changes.join(existing, _DAILY_KEY, "left")
        pending_changes = joined.where(
            "was.landed_ts IS NULL OR landed_ts > was.landed_ts"
        )
        running_window = Window.partitionBy(*_DAILY_KEY).orderBy("landed_ts")
        return pending_changes.select(
            *self._journal.key,
            *(F.col(name).alias(f"{name}_change") for name in _MEASURE_COLUMNS),
            *(
                (F.zeroifnull(f"was.{n}") + F.sum(n).over(running_window)).alias(n)
                for n in _MEASURE_COLUMNS
            ),
        )
