"""Streaming metrics that feed the statistical tests of running experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerlake.core.joins import join_dimension
from wagerlake.experiments.metrics import arm_exposures
from wagerlake.functions.betting import ggr_cents, is_accumulator
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.streaming.runner import LiveTable, Runner
from wagerlake.streaming.totals import upsert_totals
from wagerlake.streaming.touched import build_id_range_filter, cluster_by_id


def track_experiment_metrics(
    runner: Runner, bets: DataFrame, book: Sportsbook
) -> LiveTable:
    """Track each assignee's bets and GGR since assignment.

    The result is aggregated per arm, counting assignees with no bets as 0.
    """
    assignees = arm_exposures(book).where("experiment_status = 'running'")
    facts = bets.select(
        "user_id",
        "placed_ts",
        F.lit(1).cast("bigint").alias("bets"),
        is_accumulator().alias("has_accumulator"),
        ggr_cents().alias("ggr_cents"),
    )
    measures = {"bets": F.sum, "has_accumulator": F.bool_or, "ggr_cents": F.sum}
    assignments = cluster_by_id(
        assignees.select("id", "user_id", "assigned_ts"), "user_id"
    )
    table = runner.warehouse.table(
        "live_assignee_metrics", key=["id"], order=["user_id"]
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        user_filter = build_id_range_filter(batch, "user_id")
        exposed = join_dimension(batch, user_filter(assignments), "user_id").where(
            "placed_ts >= assigned_ts"
        )
        upsert_totals(
            table,
            exposed.select("id", "user_id", *measures),
            measures,
            tag,
            user_filter,
        )

    def read_arm_metrics() -> DataFrame:
        ggr = F.zeroifnull("ggr_cents") / 100
        return (
            assignees.join(table.read(), "id", "left")
            .groupBy("experiment_id", "variant")
            .agg(
                F.count("*").alias("n"),
                F.zeroifnull(F.sum("bets")).alias("bets"),
                F.count_if("has_accumulator").alias("accumulator_users"),
                F.avg(ggr).alias("mean_ggr"),
                F.var_samp(ggr).alias("variance_ggr"),
            )
        )

    return LiveTable(
        runner.for_each_batch("live_assignee_metrics", facts, process_batch),
        read_arm_metrics,
    )
