"""A small synthetic sportsbook dataset with deliberate edge cases and data quality issues.

Values are drawn from short lists so that ties, zero totals and rounding midpoints are common.
Timestamps fall on or near report boundaries. Keys include skewed, duplicate, null and orphaned
values.
"""

import random
from datetime import datetime, timedelta

_BOUNDARY_DATES = (
    "2023-12-01 2023-12-31 2024-01-01 2024-01-02 2024-02-01 2024-02-02 2024-02-08 2024-03-02 "
    "2024-04-01 2024-04-04 2024-05-01 2024-05-31 2024-06-01 2024-06-03 2024-06-17 2024-06-23 "
    "2024-06-24 2024-06-30 2024-07-01 2024-07-03 2024-07-30 2024-10-15"
).split()
_OFFSET_SECONDS = (-1, 0, 0, 1, 59, 1800, 1800.000001, 3600, 43200)

EDGE_CASE_TEXTS = (
    "plain",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    "#hash",
    '"',
    "null",
    "Žluťoučký 🎲",
)

_FEED_FIELDS = (
    ("7", '"8"', "150", "151", "900", "901", "902", "007", "B-1"),
    ("1", "2", "3", "", '""'),
    ("single", "single", "system", '"a,""b"""', " single"),
    ("5", "5.5", "-5.25", '"10.00"', "9999999999.99", "1", "2", "1.234"),
    ("20.00",),
    ("", "0.00", "12.50"),
    ("won", "lost", "pending", "void", "lost ", 'w"on'),
    ("2024-07-03 10:00:00",) * 6 + ("2024-02-30 10:00:00", "2024-07-03 24:00:00"),
    ("", "2024-07-04 23:59:59", '"2024-02-29 00:00:00"'),
    ("EUR",) * 6 + ("EUR,", '"EUR'),
)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def one_of(*values):
        return rng.choice(values)

    def random_ts():
        day = datetime.fromisoformat(rng.choice(_BOUNDARY_DATES))
        return day + timedelta(seconds=rng.choice(_OFFSET_SECONDS))

    def skewed_key(max_id):
        """Return hot key 1 a third of the time, otherwise a random ID that may be orphaned."""
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id + 1)

    def make_rows(count, make_row):
        return [make_row(row_id) for row_id in range(1, count + 1)]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def make_user(user_id):
        return {
            "username": one_of(*EDGE_CASE_TEXTS, f"user {user_id}"),
            "country_code": one_of("IE", "IE", "PT", "pt", "IS"),
            "registration_ts": random_ts(),
            "vip_tier": one_of(None, "gold", "Gold", "bronze"),
        }

    def make_competition(_):
        name = one_of("Cup", "cup", "Liga", "Élite")
        return {
            "sport_id": skewed_key(3),
            "name": name,
            "country_code": one_of(None, "IE", "PT"),
        }

    def make_event(_):
        return {
            "competition_id": skewed_key(30),
            "home_team": one_of("A", "B", "C", "a"),
            "away_team": one_of("A", "B", "C", "D"),
            "scheduled_start": random_ts(),
            "actual_start": one_of(None, random_ts()),
            "status": one_of("settled", "settled", "settled", "live", "Live"),
            "result": one_of(
                None, "1-0", "0-0", "2-10", "01-1", "3:0", "1-0\n", "1000-0"
            ),
        }

    def make_selection(_):
        return {
            "market_id": skewed_key(50),
            "odds": one_of(0, 0.5, 1, 1.25, 1.6, 2, 2, 4, 8, 16, 1000, 1000.001),
            "result": one_of(None, None, "win", "win", "lose", "void", "WIN"),
        }

    def make_bet(row_id):
        return {
            "bet_id": one_of(row_id, row_id, row_id, row_id, skewed_key(400)),
            "user_id": one_of(None, *[skewed_key(40)] * 15),
            "bet_type": one_of(
                "single", "single", "single", "accumulator", "Accumulator"
            ),
            "stake": one_of(-5, 0, 0.01, 5, 5, 5, 5, 8, 200),
            "potential_payout": one_of(10, 10, 80),
            "actual_payout": one_of(None, 0, 0, -1, 7.99, 10),
            "status": one_of("won", "lost", "lost", "pending", "void", "WON", "lost "),
            "placed_ts": random_ts(),
            "settled_ts": one_of(None, random_ts(), random_ts(), random_ts()),
            "currency": one_of("EUR", "EUR", "eur", "PLN"),
        }

    def make_leg(leg_id):
        odds = one_of(0, 1, 1.499, 1.5, 2, 3, 4, 5, 10)
        return {
            "id": leg_id,
            "bet_id": skewed_key(400),
            "selection_id": skewed_key(120),
            "odds_at_place": odds,
        }

    def make_transaction(transaction_id):
        return {
            "transaction_id": transaction_id,
            "user_id": skewed_key(40),
            "type": one_of("deposit", "deposit", "deposit", "withdrawal", "adjustment"),
            "amount": one_of(-3, 0, 20, 55.55),
            "currency": one_of("EUR", "PLN"),
            "status": one_of(
                "completed", "completed", "completed", "COMPLETED", "failed"
            ),
            "created_ts": random_ts(),
            "completed_ts": one_of(None, random_ts()),
            "reference": one_of(None, *EDGE_CASE_TEXTS),
        }

    def make_experiment(experiment_id):
        metrics = (
            "ggr",
            "first_deposit_rate",
            "bet_count",
            "accumulator_bet_rate",
            "unheard_of",
        )
        return {
            "metric": metrics[experiment_id % len(metrics)],
            "status": one_of("running", "running", "running", "completed", "Running"),
            "end_ts": one_of(None, random_ts()),
            "min_sample_size": one_of(None, 2, 10),
        }

    def make_assignment(experiment_id, user_id):
        variant = one_of(*("control", "treatment") * 4, "Control")
        return {
            "experiment_id": experiment_id,
            "user_id": user_id,
            "variant": variant,
            "assigned_ts": random_ts(),
        }

    def make_feed_line(_):
        record = ",".join(rng.choice(values) for values in _FEED_FIELDS)
        line = one_of(
            "", "bet_id,user_id", "error " * 2000, '"' + '""' * 3000, *[record] * 20
        )
        return {
            "file_name": one_of("a.csv", "b.csv"),
            "landed_ts": random_ts(),
            "line": line,
        }

    return {
        "users": make_rows(40, make_user),
        "sports": [{"name": name} for name in ("Bandy", "Échecs", "Bandy")],
        "competitions": make_rows(30, make_competition),
        "sport_events": make_rows(60, make_event),
        "markets": make_rows(
            50, lambda _: {"event_id": skewed_key(60), "market_type": one_of(*"WWXYZw")}
        ),
        "selections": make_rows(120, make_selection),
        "bets": with_duplicates(make_rows(400, make_bet)),
        "bet_selections": with_duplicates(make_rows(900, make_leg)),
        "wallet_transactions": with_duplicates(make_rows(150, make_transaction)),
        "experiments": make_rows(11, make_experiment),
        "experiment_assignments": [
            make_assignment(experiment_id, user_id)
            for experiment_id, size in enumerate(
                (40, 30, 20, 12, 9, 0, 1, 2, 3, 5, 8, 6), start=1
            )
            for user_id in rng.sample(range(1, 44), size)
        ],
        "bet_feed": make_rows(200, make_feed_line),
    }
