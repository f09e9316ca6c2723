"""Sportsbook table schemas: columns, types and the constraints declared by the source.

Constraints describe the expected data. Exports do violate them, so they are audited (see
``wagerlake.quality.constraints``) and never enforced on read.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

ID = "bigint"
TEXT = "string"
MONEY = "decimal(12,2)"
PRICE = "decimal(8,3)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    """A table schema. The first column is the primary key; only ``optional`` columns are nullable.

    ``month_partitions`` maps a timestamp column to the partition column that holds the first day
    of its month in the stored table.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    month_partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


USERS = TableSpec(
    "users",
    {
        "user_id": ID,
        "username": TEXT,
        "email": TEXT,
        "country_code": TEXT,
        "currency": TEXT,
        "registration_ts": TIME,
        "first_deposit_ts": TIME,
        "last_login_ts": TIME,
        "status": TEXT,
        "vip_tier": TEXT,
    },
    optional=("first_deposit_ts", "last_login_ts", "vip_tier"),
    unique=(("username",), ("email",)),
    allowed={
        "status": ("active", "suspended", "closed"),
        "vip_tier": ("bronze", "silver", "gold", "platinum"),
    },
)

SPORTS = TableSpec(
    "sports",
    {"sport_id": ID, "name": TEXT, "slug": TEXT},
    unique=(("name",), ("slug",)),
)

COMPETITIONS = TableSpec(
    "competitions",
    {"competition_id": ID, "sport_id": ID, "name": TEXT, "country_code": TEXT},
    optional=("country_code",),
    references={"sport_id": "sports"},
)

SPORT_EVENTS = TableSpec(
    "sport_events",
    {
        "event_id": ID,
        "competition_id": ID,
        "home_team": TEXT,
        "away_team": TEXT,
        "scheduled_start": TIME,
        "actual_start": TIME,
        "status": TEXT,
        "result": TEXT,
    },
    optional=("actual_start", "result"),
    references={"competition_id": "competitions"},
    allowed={"status": ("prematch", "live", "suspended", "settled", "cancelled")},
)

MARKETS = TableSpec(
    "markets",
    {
        "market_id": ID,
        "event_id": ID,
        "market_type": TEXT,
        "status": TEXT,
        "result_key": TEXT,
    },
    optional=("result_key",),
    references={"event_id": "sport_events"},
    allowed={"status": ("open", "suspended", "settled", "cancelled")},
)

SELECTIONS = TableSpec(
    "selections",
    {"selection_id": ID, "market_id": ID, "name": TEXT, "odds": PRICE, "result": TEXT},
    optional=("result",),
    references={"market_id": "markets"},
    allowed={"result": ("win", "lose", "void")},
)

BETS = TableSpec(
    "bets",
    {
        "bet_id": ID,
        "user_id": ID,
        "bet_type": TEXT,
        "stake": MONEY,
        "potential_payout": MONEY,
        "actual_payout": MONEY,
        "status": TEXT,
        "placed_ts": TIME,
        "settled_ts": TIME,
        "currency": TEXT,
    },
    optional=("actual_payout", "settled_ts"),
    references={"user_id": "users"},
    allowed={
        "bet_type": ("single", "accumulator", "system"),
        "status": ("pending", "won", "lost", "void", "cashed_out"),
    },
    # Spark does not skip Parquet row groups on timestamp_ntz filters, so use partition pruning.
    month_partitions={"placed_ts": "placed_month", "settled_ts": "settled_month"},
)

BET_SELECTIONS = TableSpec(
    "bet_selections",
    {"id": ID, "bet_id": ID, "selection_id": ID, "odds_at_place": PRICE},
    unique=(("bet_id", "selection_id"),),
    references={"bet_id": "bets", "selection_id": "selections"},
)

WALLET_TRANSACTIONS = TableSpec(
    "wallet_transactions",
    {
        "transaction_id": ID,
        "user_id": ID,
        "type": TEXT,
        "amount": MONEY,
        "currency": TEXT,
        "status": TEXT,
        "created_ts": TIME,
        "completed_ts": TIME,
        "payment_method": TEXT,
        "reference": TEXT,
    },
    optional=("completed_ts", "payment_method", "reference"),
    references={"user_id": "users"},
    allowed={
        "type": ("deposit", "withdrawal", "bonus", "adjustment"),
        "status": ("pending", "completed", "failed", "reversed"),
    },
)

EXPERIMENTS = TableSpec(
    "experiments",
    {
        "experiment_id": ID,
        "name": TEXT,
        "description": TEXT,
        "hypothesis": TEXT,
        "metric": TEXT,
        "status": TEXT,
        "start_ts": TIME,
        "end_ts": TIME,
        "min_sample_size": "bigint",
        "created_ts": TIME,
    },
    optional=(
        "description",
        "hypothesis",
        "start_ts",
        "end_ts",
        "min_sample_size",
        "created_ts",
    ),
    unique=(("name",),),
    allowed={"status": ("draft", "running", "paused", "completed")},
)

EXPERIMENT_ASSIGNMENTS = TableSpec(
    "experiment_assignments",
    {
        "id": ID,
        "experiment_id": ID,
        "user_id": ID,
        "variant": TEXT,
        "assigned_ts": TIME,
    },
    unique=(("experiment_id", "user_id"),),
    references={"experiment_id": "experiments", "user_id": "users"},
    allowed={"variant": ("control", "treatment")},
)

TABLES = {
    spec.name: spec
    for spec in (
        USERS,
        SPORTS,
        COMPETITIONS,
        SPORT_EVENTS,
        MARKETS,
        SELECTIONS,
        BETS,
        BET_SELECTIONS,
        WALLET_TRANSACTIONS,
        EXPERIMENTS,
        EXPERIMENT_ASSIGNMENTS,
    )
}

# Raw lines of the incremental bet exports between full loads. Not a source database table.
BET_FEED = TableSpec(
    "bet_feed", {"line_id": ID, "file_name": TEXT, "landed_ts": TIME, "line": TEXT}
)
