"""Launch a streaming job by name, using a landing directory and a warehouse's loaded tables."""

from pyspark.sql import DataFrame

from wagerlake.sources.schema import (
    BET_FEED,
    BETS,
    TABLES,
    WALLET_TRANSACTIONS,
    TableSpec,
)
from wagerlake.streaming import bets, deposits, experiments, feed, players
from wagerlake.streaming.runner import LiveTable, Runner, read_landing

STREAMS = (
    "feed",
    "daily-ggr",
    "bet-state",
    "quality",
    "sport-volume",
    "active-players",
    "sessions",
    "deposit-play",
    "experiments",
)


def start_stream(name: str, runner: Runner, landing_dir: str) -> LiveTable:
    """Start one of ``STREAMS`` on the Parquet files that land in ``<landing_dir>/<table>``."""
    book = runner.warehouse.sportsbook()

    def read_source(spec: TableSpec) -> DataFrame:
        return read_landing(book.spark, f"{landing_dir}/{spec.name}", spec)

    match name:
        case "feed":
            return feed.ingest_feed(runner, read_source(BET_FEED))
        case "daily-ggr":
            return bets.track_daily_ggr(runner, read_source(BETS), book)
        case "bet-state":
            return bets.track_bet_state(runner, read_source(BETS))
        case "quality":
            return bets.track_quality(runner, read_source(BETS), book)
        case "sport-volume":
            return bets.track_sport_volume(runner, read_source(BETS), book)
        case "active-players":
            return players.track_active_players(runner, read_source(BETS))
        case "sessions":
            return players.track_sessions(runner, read_source(BETS))
        case "deposit-play":
            payments = read_source(WALLET_TRANSACTIONS)
            return deposits.track_deposit_play(runner, payments, read_source(BETS))
        case "experiments":
            return experiments.track_experiment_metrics(runner, read_source(BETS), book)
    raise ValueError(f"Unknown stream {name!r}; choose from {', '.join(STREAMS)}")


def run_stream(
    name: str, runner: Runner, landing_dir: str, poll_seconds: int = 60
) -> LiveTable:
    """Run a job until it terminates, restarting it from its checkpoint after every new full load.

    A running query uses the accounts, legs and assignments from when it started. Restarting gives
    later batches the new snapshot and counts pending revenue and volume rows that now match.
    The quality monitor and the experiment metrics do not reprocess earlier rows.
    """

    def get_source_versions() -> list[int]:
        return [runner.warehouse.table(table).version() for table in TABLES]

    while True:
        start_versions = get_source_versions()
        live_table = start_stream(name, runner, landing_dir)
        while get_source_versions() == start_versions:
            if live_table.query.awaitTermination(poll_seconds):
                return live_table
        live_table.query.stop()
