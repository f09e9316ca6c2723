"""Exact Jaccard similarity join on word shingles, using grouped prefixes (Bouros et al., 2012).

1. Deduplicate identical texts and order each text's shingles by ascending frequency.
2. Group texts with the same size and prefix, so each filter runs once per group.
3. Pack groups that are likely to match into tiles of bounded size, and join on prefix shingles
   to find candidate tile pairs.
4. For each batch of tiles, filter the group pairs, expand the remaining ones to their members and
   verify those. This returns counts and a spanning forest, so document pairs are never shuffled.

Shingles are compared by 64-bit hash. The cost grows with the number of links between distinct
texts, but no task holds more than a few tiles, however large a near-duplicate cluster is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerlake.core.components import find_component_roots
from wagerlake.core.joins import join_dimension
from wagerlake.core.scratch import materialise
from wagerlake.llm.batches import flatten_list_array, ragged_indices
from wagerlake.llm.columns import content_hash, pack_rows, text_or_empty, unpack_rows
from wagerlake.llm.shingle_sets import (
    BLOCK_BYTES,
    SimilarityConfig,
    build_ordered_shingle_sets,
)

# A text's weight is its shingle count plus a fixed overhead, bounding bytes and texts per tile.
TILE_WEIGHT = 1 << 18
_TEXT_WEIGHT = 512
_BITSET_WORDS_PER_BATCH = 1 << 18


def _assign_tiles(shingle_sets: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each candidate text to a ``tile`` by family, hash-partitioning oversized families."""
    members = shingle_sets.where("size(prefix) > 0 AND doc_id IS NOT NULL")
    members = members.withColumn("weight", F.col("size") + _TEXT_WEIGHT)
    tile_counts = members.groupBy("family").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    members = join_dimension(
        members, materialise(tile_counts.where("parts > 1")), "family", "left"
    )
    salt = F.pmod(F.xxhash64("address"), F.coalesce("parts", F.lit(1)))
    return members.withColumn("tile", F.xxhash64("family", salt))


def _candidate_tile_pairs(members: DataFrame) -> DataFrame:
    """Pair each tile that indexes a shingle (``small``) with each that probes for it (``large``)."""
    tile_window = Window.partitionBy("tile")
    groups = (
        members.repartition("tile")
        .groupBy("tile", "size", "prefix", "indexed")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("texts"))
        .withColumns(
            {name: F.sum(name).over(tile_window) for name in ("weight", "texts")}
        )
    )
    postings = materialise(
        groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        .groupBy("shingle", "weight", "tile", "texts")
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.expr("bool_or(place < indexed)").alias("is_indexed"),
        )
    )
    tile_stats = F.struct("weight", "tile", "texts", "smallest", "largest")
    index = postings.where("is_indexed").select("shingle", tile_stats.alias("small"))
    probes = postings.select("shingle", tile_stats.alias("large"))
    return join_dimension(probes, index, "shingle")


def _assign_comparison_groups(
    members: DataFrame, similarity: SimilarityConfig, tile_weight: int
) -> DataFrame:
    """Assign tiles to comparison groups, keyed by ``host`` tile and batch number (``meeting``).

    In each size-compatible pair, the higher-weight tile is the ``host`` and the other the
    ``guest``. Guest tiles are batched to about ``tile_weight``, so a large tile is not replicated
    for each of many small ones.
    """
    pairs = (
        _candidate_tile_pairs(members)
        .where(
            "small.smallest <= large.largest AND (small.tile != large.tile OR small.texts > 1)"
        )
        .where(
            100 * F.col("small.largest") >= similarity.percent * F.col("large.smallest")
        )
        .selectExpr(
            "greatest(small, large).tile AS host",
            "least(small, large).tile AS guest",
            "least(small, large).weight AS weight",
        )
        .distinct()
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("host").orderBy("guest")
    ) - F.col("weight")
    assignments = pairs.withColumn("meeting", F.floor(preceding_weight / tile_weight))
    assignments = assignments.withColumn("tile", F.explode(F.array("host", "guest")))
    is_guest = F.expr("bool_or(tile = guest)").alias("is_guest")
    return assignments.groupBy("host", "meeting", "tile").agg(is_guest)


def _intersection_sizes(
    rows: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Count the values shared by each pair of rows, given the row index of every value."""
    distinct, columns = np.unique(values, return_inverse=True)
    bitsets = np.zeros((rows[-1] + 1, len(distinct) // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (rows, columns >> 6), np.uint64(1) << (columns & 63).astype(np.uint64)
    )
    overlaps = np.zeros(len(left), np.int64)
    batch_size = max(1, _BITSET_WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps


def _min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, given (left, right) edges."""
    labels = np.arange(len(ids))
    while (is_unmerged := labels[left] != labels[right]).any():
        endpoints = labels[left[is_unmerged]], labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(*endpoints), np.minimum(*endpoints))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]


def _meet(texts: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find similar texts between a ``host`` tile and its ``guest`` tiles, which may include itself."""
    texts = texts.sort_by("group")
    size, copies, ids, prefix_lengths, is_host, is_guest = (
        texts[name].to_numpy()
        for name in ("size", "copies", "doc_id", "probed", "is_host", "is_guest")
    )
    shingles, n_shared = flatten_list_array(texts["shingles"])
    row_idx, position = ragged_indices(n_shared)
    _, group_starts, counts = np.unique(
        texts["group"].to_numpy(), return_index=True, return_counts=True
    )
    group_sizes = np.repeat(counts, counts)

    # Use each group's first member as its representative in the size, position and prefix filters.
    host_rows = group_starts[is_host[group_starts], None]
    guest_rows = group_starts[is_guest[group_starts]]
    min_overlap = similarity.needed_overlap(size[host_rows], size[guest_rows])
    is_candidate = np.minimum(n_shared[host_rows], n_shared[guest_rows]) >= min_overlap
    host_idx, guest_idx = np.nonzero(
        is_candidate & (~is_host[guest_rows] | (host_rows <= guest_rows))
    )
    left = host_rows[host_idx, 0]
    right = guest_rows[guest_idx]
    in_prefix = position < prefix_lengths[row_idx]
    prefixes_overlap = (
        _intersection_sizes(row_idx[in_prefix], shingles[in_prefix], left, right) > 0
    )
    left = left[prefixes_overlap]
    right = right[prefixes_overlap]

    pair_idx, offset = ragged_indices(group_sizes[left] * group_sizes[right])
    left_offset, right_offset = np.divmod(offset, group_sizes[right][pair_idx])
    is_unique = (left != right)[pair_idx] | (left_offset < right_offset)
    left = (left[pair_idx] + left_offset)[is_unique]
    right = (right[pair_idx] + right_offset)[is_unique]
    min_overlap = similarity.needed_overlap(size[left], size[right])
    is_similar = _intersection_sizes(row_idx, shingles, left, right) >= min_overlap
    left, right = left[is_similar], right[is_similar]

    link_counts = np.zeros(len(texts), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    columns = {
        "doc_id": ids,
        "root": _min_component_ids(ids, left, right),
        "links": link_counts,
    }
    return pa.table({"address": texts["address"], **columns}).filter(link_counts > 0)


def _find_matches(
    shingle_sets: DataFrame, similarity: SimilarityConfig, tile_weight: int
) -> DataFrame:
    """Return the link count and minimum connected id for each text in each comparison group."""
    members = _assign_tiles(shingle_sets, tile_weight)
    assigned = members.join(
        _assign_comparison_groups(members, similarity, tile_weight), "tile"
    ).selectExpr(
        *("host", "meeting", "is_guest", "address", "doc_id", "copies", "size"),
        "tile = host AS is_host",
        "xxhash64(tile, size, prefix) AS group",
        "size(prefix) AS probed",
        "concat(prefix, rest) AS shingles",
    )
    return assigned.groupBy("host", "meeting").applyInArrow(
        lambda texts: _meet(texts, similarity),
        "address string, doc_id bigint, root bigint, links bigint",
    )


def link_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of ``docs`` (doc_id, text).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    is one shingle; a null or blank text has no shingles or links. ``n_links`` counts the other
    similar rows, including identical texts and duplicate rows, and ``component_id`` is the minimum
    id in the connected component. A row with a null id has no links or component. Each text is
    identified by the minimum id of its rows, so two texts sharing that id are in one component.

    ``block_bytes`` and ``tile_weight`` control task size and never affect the result.
    """
    hashed = docs.select(
        "doc_id", content_hash().alias("address"), text_or_empty().alias("text")
    )
    doc_hashes = materialise(
        hashed.selectExpr("doc_id", "address", "octet_length(text) AS bytes")
    )
    texts = doc_hashes.groupBy("address", "bytes").agg(
        F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("copies")
    )
    shingle_sets = materialise(
        build_ordered_shingle_sets(hashed, texts, similarity, block_bytes)
    )
    matches = materialise(_find_matches(shingle_sets, similarity, tile_weight))
    per_text = (
        shingle_sets.select("address", "size", "copies", F.col("doc_id").alias("node"))
        .join(find_component_roots(matches.select("doc_id", "root")), "node", "left")
        .join(
            matches.groupBy("address").agg(F.sum("links").alias("links")),
            "address",
            "left",
        )
    )
    is_unlinkable = "size = 0 OR doc_id IS NULL"
    return join_dimension(doc_hashes, per_text, "address").selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"IF({is_unlinkable}, doc_id, coalesce(root, node)) AS component_id",
        f"IF({is_unlinkable}, 0, copies - 1 + coalesce(links, 0)) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, deduplicating its rows.

    All unlinked rows are kept, including those with a null id or no text.
    """
    linked = link_similar_documents(docs, similarity).where("n_links > 0")
    per_id = linked.groupBy("doc_id").agg(
        F.expr("bool_or(component_id = doc_id)").alias("is_first"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialise(per_id.where("NOT is_first OR rows > 1").drop("rows"))
    packed = pack_rows(docs, doc_id=F.col("doc_id"))
    deduped = join_dimension(
        packed, duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_roots = duplicate_ids.where("is_first").select("doc_id")
    if not duplicate_roots.isEmpty():
        root_groups = join_dimension(
            packed, duplicate_roots, "doc_id", "left_semi"
        ).groupBy("doc_id", "row.text")
        deduped = deduped.unionByName(
            root_groups.agg(F.first("row").alias("row")).drop("text")
        )
    return unpack_rows(deduped)
