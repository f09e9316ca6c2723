"""Assign active players to the arms of running experiments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.ranking import with_position
from wagerlake.experiments.metrics import ARMS
from wagerlake.functions.periods import timestamp_literal
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

_ASSIGNMENT_KEY = ["experiment_id", "user_id"]


def enrol_players(
    book: Sportsbook, warehouse: Warehouse, assigned_at: datetime
) -> DataFrame:
    """Append missing assignments to the ``enrolments`` table and return the full table.

    The table is seeded from the source assignments, deduplicated by experiment and user to keep
    the lowest id. Rows added here are flagged ``is_new``, and players are never reassigned. Arms
    are chosen by hashing experiment and user, so they are deterministic across runs and
    independent between experiments.
    """
    table = warehouse.table("enrolments")
    if not table.exists():
        first_assignment = F.min(F.struct("id", "variant", "assigned_ts")).alias(
            "first"
        )
        deduplicated = book.experiment_assignments.groupBy(*_ASSIGNMENT_KEY).agg(
            first_assignment
        )
        table.append(
            deduplicated.select(
                *_ASSIGNMENT_KEY, "first.*", F.lit(False).alias("is_new")
            )
        )

    existing = table.read()
    running_ids = book.experiments.where("status = 'running'").agg(
        F.collect_set("experiment_id")
    )
    active_users = book.users.where("status = 'active'").withColumn(
        "running", running_ids.scalar()
    )
    eligible = active_users.select(
        F.explode("running").alias("experiment_id"), "user_id"
    )
    missing = with_position(
        eligible.join(existing, _ASSIGNMENT_KEY, "left_anti"), _ASSIGNMENT_KEY
    )
    if not missing.isEmpty():
        next_id = existing.agg(F.zeroifnull(F.max("id")) + 1).scalar()
        arm = F.lit(list(ARMS))[
            F.pmod(F.xxhash64(*_ASSIGNMENT_KEY), F.lit(len(ARMS))).cast("int")
        ]
        table.append(
            missing.select(
                *_ASSIGNMENT_KEY,
                (next_id + F.col("position")).alias("id"),
                arm.alias("variant"),
                timestamp_literal(assigned_at).alias("assigned_ts"),
                F.lit(True).alias("is_new"),
            )
        )
    return table.read()
