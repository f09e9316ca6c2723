"""Pairwise comparison of user classes in one tile of a high-volume slip, for ``linked_accounts``."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _threshold_pair_mask(tile: pd.DataFrame, min_selections: int) -> np.ndarray:
    """Return a mask of class pairs that first reach ``min_selections`` shared selections here.

    These pairs are one short on earlier slips and do not yet share this slip's selection.
    """
    class_indices = np.repeat(np.arange(len(tile)), tile["earlier_slips"].map(len))
    columns = ["earlier_selections", "earlier_slips"]
    history = pd.DataFrame(
        {name: np.concatenate(tile[name].to_numpy()) for name in columns}
    )
    current_selection = tile["selection_id"].iloc[0]
    shared_counts = np.zeros((len(tile), len(tile)), np.int32)
    last_counted = np.full_like(shared_counts, -1)
    codes = {
        selection: n
        for n, selection in enumerate(history["earlier_selections"].unique())
    }
    for (selection, _), row_indices in sorted(history.groupby(columns).indices.items()):
        if len(row_indices) > 1:
            pairs = np.ix_(class_indices[row_indices], class_indices[row_indices])
            increment = min_selections if selection == current_selection else 1
            shared_counts[pairs] += np.int32(increment) * (
                last_counted[pairs] != codes[selection]
            )
            last_counted[pairs] = codes[selection]
    return shared_counts == min_selections - 1


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def tile_links(tile: pd.DataFrame, min_selections: int) -> pd.DataFrame:
    """Return each linked ``class`` with its ``partners`` count in this tile and a connected user.

    A tile holds either one block of classes, compared pairwise, or two, compared across blocks.
    Classes in the same connected component map to the same user, preserving transitive links.
    """
    is_single_block = tile["low"].iloc[0] == tile["high"].iloc[0]
    side = np.arange(len(tile)) if is_single_block else tile["block"].to_numpy()
    adjacency = _threshold_pair_mask(tile, min_selections) & (side[:, None] != side)
    links = tile[["class"]].assign(
        partners=adjacency @ tile["size"].to_numpy(),
        partner=tile["user_id"].to_numpy()[_find_component_roots(adjacency)],
    )
    return links[links["partners"] > 0]
