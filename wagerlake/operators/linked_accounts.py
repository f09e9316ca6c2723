"""Detect groups of accounts that repeatedly place identical bets at the same time.

A slip is a (selection, stake, clock minute) key. Two users match on a selection if both placed a
single with the same slip on it, and are linked if they match on at least three selections.

A self-join on slip would be quadratic for hot keys, such as a cup favourite or bot traffic. This
algorithm finds exactly the same links without that join:

1. Rank slips by descending bet count. In that order, a linked pair reaches its third shared
   selection at exactly one slip, its *threshold slip*.
2. Whether a slip is a pair's threshold slip depends only on their slips up to that rank. Users of
   a slip with identical earlier slips therefore form an *equivalence class*, represented by one
   *proxy* user. More frequent slips have fewer predecessors, and so fewer possible classes.
3. Compare only classes that already span three selections.
4. For slips that still have many classes, attach each class's slip history and partition the
   comparisons into *tiles* of bounded size. A tile returns one row per class, so its pairs are
   neither shuffled nor stored.
5. Use joins for the classes of other slips, and for classes whose history is too long to attach.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.components import find_component_roots
from wagerlake.core.joins import join_dimension, shuffle_partitions
from wagerlake.core.ranking import with_position, with_weight_below
from wagerlake.core.scratch import materialise
from wagerlake.functions.money import to_cents
from wagerlake.functions.periods import time_bucket
from wagerlake.operators.legs import has_duplicate_bet_skew
from wagerlake.operators.slip_tiles import tile_links
from wagerlake.sources.sportsbook import Sportsbook

MIN_SHARED_SELECTIONS = 3

# Performance tuning only: these control how class pairs are compared and do not affect results.
MAX_JOINED_CLASSES = 16
MAX_CARRIED_SLIPS = 512
BLOCK_CLASSES = 1024


def _shared_slips(book: Sportsbook) -> DataFrame:
    """Return one row per user and ranked ``slip``, for slips shared by multiple users."""
    singles = book.bets.where("bet_type = 'single' AND user_id IS NOT NULL").select(
        "bet_id",
        "user_id",
        to_cents("stake").alias("stake"),
        time_bucket("placed_ts", 1).alias("minute"),
    )
    legs = book.bet_selections.select("bet_id", "selection_id")
    if has_duplicate_bet_skew(book):
        singles = singles.distinct()
        legs = legs.distinct()
    user_slips = materialise(
        join_dimension(singles, legs, "bet_id", skew_of=book.bets).selectExpr(
            "user_id",
            "selection_id",
            "selection_id || '/' || stake || '/' || minute AS terms",
        )
    )
    shared_slips = (
        user_slips.groupBy("terms")
        .agg(
            F.count("*").alias("crowd"),
            F.expr("min(user_id) < max(user_id)").alias("is_shared"),
        )
        .where("is_shared")
    )
    ranked_slips = with_position(shared_slips, [F.desc("crowd"), "terms"])
    slip_ids = ranked_slips.selectExpr("terms", "position AS slip")
    return join_dimension(user_slips, slip_ids, "terms").drop("terms").distinct()


def _with_equivalence_class(slips: DataFrame) -> DataFrame:
    """Add a ``class`` key built from the slip and a 64-bit digest of the user's earlier slips."""
    hashed_slips = slips.withColumn("hash", F.xxhash64("slip").cast("decimal(20,0)"))
    return with_weight_below(hashed_slips, ["user_id"], "slip", "hash").selectExpr(
        *slips.columns, "slip || '/' || weight_below AS class"
    )


def _find_threshold_slips(
    slips: DataFrame, by: Sequence[str], selections: int
) -> DataFrame:
    """Return the ``slip`` at which each user or pair reaches ``selections`` distinct selections."""
    return (
        slips.groupBy(*by, "selection_id")
        .agg(F.min("slip").alias("slip"))
        .withColumn(
            "reached", F.row_number().over(Window.partitionBy(*by).orderBy("slip"))
        )
        .where(F.col("reached") == selections)
        .select(*by, "slip")
    )


def _class_members(slips: DataFrame, selections: int) -> DataFrame:
    """Return the members of all classes that meet the ``selections`` threshold.

    ``is_clique`` flags the class at a user's threshold slip, which links every pair of its members.
    """
    user_thresholds = (
        _find_threshold_slips(slips, ["user_id"], selections)
        .withColumnRenamed("slip", "enough_from")
        .join(slips.groupBy("user_id").agg(F.count("*").alias("slips")), "user_id")
    )
    return (
        join_dimension(slips, user_thresholds, "user_id")
        .where("slip >= enough_from")
        .selectExpr(
            "class", "slip", "user_id", "slips", "slip = enough_from AS is_clique"
        )
    )


def _tiled_classes(classes: DataFrame, slips: DataFrame) -> DataFrame:
    """Return the classes to tile, with their proxy's earlier slips and their slip's block count."""
    hot_slips = (
        classes.groupBy("slip").count().where(F.col("count") > MAX_JOINED_CLASSES)
    )
    candidates = join_dimension(
        classes.withColumnRenamed("proxy", "user_id"), hot_slips, "slip"
    )
    proxies = candidates.select("user_id").distinct()
    slip_histories = (
        join_dimension(
            slips.drop("class"), proxies, "user_id", "left_semi", skew_of=slips
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("user_id").orderBy("slip"))
        )
        .where(F.col("place") <= MAX_CARRIED_SLIPS)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("slip", "selection_id"))).alias(
                "history"
            )
        )
    )
    return (
        join_dimension(
            candidates, materialise(slip_histories), "user_id", skew_of=slips
        )
        .withColumn("place", F.expr("int(array_position(history.slip, slip))"))
        .where("place > 0")
        .selectExpr(
            "class",
            "slip",
            "user_id",
            "size",
            "history[place - 1].selection_id AS selection_id",
            "slice(history.slip, 1, place - 1) AS earlier_slips",
            "slice(history.selection_id, 1, place - 1) AS earlier_selections",
            f"ceil(count / {BLOCK_CLASSES}) AS blocks",
        )
    )


def _tiled_links(tiled_classes: DataFrame, selections: int) -> DataFrame:
    """Compute ``_joined_links`` output for tiled classes, with one tile per slip and block pair."""
    return (
        tiled_classes.withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
        .withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .repartition(
            shuffle_partitions(tiled_classes.sparkSession), "slip", "low", "high"
        )
        .groupBy("slip", "low", "high")
        .applyInPandas(
            lambda tile_pdf: tile_links(tile_pdf, selections),
            "class string, partners bigint, partner bigint",
        )
    )


def _joined_links(
    classes: DataFrame, tiled_classes: DataFrame, slips: DataFrame, selections: int
) -> DataFrame:
    """Return each class's links as a linked-user count (``partners``) and one such ``partner``.

    Links between two ``tiled_classes`` are excluded. Each proxy pair is joined from the side with
    fewer slips, so a high-volume shop account's slips are not replicated for every candidate pair.
    """
    left = classes.join(
        tiled_classes.selectExpr("class", "true AS is_tiled"), "class", "left"
    ).selectExpr(
        "slip",
        "class",
        "proxy AS user_id",
        "slips",
        "size",
        "is_tiled IS NOT NULL AS is_tiled",
    )
    right = left.toDF(
        "slip", "other_class", "other", "other_slips", "other_size", "other_is_tiled"
    )
    pair_keys = ["user_id", "other"]
    candidate_pairs = (
        join_dimension(left, right.where("NOT other_is_tiled"), "slip", skew_of=classes)
        .withColumn("leads", F.expr("(slips, user_id) < (other_slips, other)"))
        .where("leads OR is_tiled")
        .selectExpr(
            "IF(leads, user_id, other) AS user_id", "IF(leads, other, user_id) AS other"
        )
        .distinct()
    )
    matched_slips = join_dimension(
        slips.drop("class"), candidate_pairs, "user_id", skew_of=slips
    ).join(slips.selectExpr("user_id AS other", "slip"), ["other", "slip"], "left_semi")
    inter_class_links = (
        _find_threshold_slips(matched_slips, pair_keys, selections)
        .join(left, ["user_id", "slip"])
        .join(right, ["other", "slip"])
        .where("NOT (is_tiled AND other_is_tiled)")
        .selectExpr("stack(2, class, other_size, other, other_class, size, user_id)")
    )
    clique_links = classes.where("is_clique AND size > 1").selectExpr(
        "class", "size - 1", "proxy"
    )
    return clique_links.union(inter_class_links).toDF("class", "partners", "partner")


def linked_account_groups(
    book: Sportsbook, selections: int = MIN_SHARED_SELECTIONS
) -> DataFrame:
    """Return each linked user with their group and number of direct ``links``.

    A group is a connected component of the link graph, identified by its lowest user id.
    """
    slips = materialise(_with_equivalence_class(_shared_slips(book)))
    members = materialise(_class_members(slips, selections))
    classes = members.groupBy("class", "slip", "is_clique").agg(
        F.min("user_id").alias("proxy"),
        F.min_by("slips", "user_id").alias("slips"),
        F.count("*").alias("size"),
    )
    classes = materialise(classes)
    tiled_classes = materialise(_tiled_classes(classes, slips))
    joined_links = _joined_links(classes, tiled_classes, slips, selections)
    links = materialise(joined_links.union(_tiled_links(tiled_classes, selections)))

    # A class and its partners are in the same component, so edges to one hub preserve connectivity.
    hubs = links.groupBy("class").agg(
        F.sum("partners").alias("links"), F.min("partner").alias("hub")
    )
    member_hubs = join_dimension(members, hubs, "class")
    partner_hubs = join_dimension(links, hubs, "class")
    edges = member_hubs.select("user_id", "hub").union(
        partner_hubs.select("partner", "hub")
    )
    linked_users = materialise(
        member_hubs.groupBy("user_id")
        .agg(F.sum("links").alias("links"))
        .join(
            find_component_roots(materialise(edges)).toDF("user_id", "root"),
            "user_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("root", "user_id"))
    )
    group_sizes = linked_users.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_dimension(linked_users, group_sizes, "group_id").select(
        "user_id", "group_id", "group_size", "links"
    )
