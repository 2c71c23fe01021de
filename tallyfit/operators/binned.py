"""Compact integer encoding of training rows, and per-task aggregations over the encoded data.

A categorical column's code is the 1-based index of its active one-hot slot, or 0 if none is set. A
numeric value's code is the number of bin edges below it. A block's codes have shape
``(n_columns, n_rows)``.

A tree is a pair of its splits and its margin contributions, both indexed by node ID. Each split is
``(column, low, high)``: node ``k`` routes codes in that range to ``2k + 1`` and others to ``2k``.
"""

import sys
from collections.abc import Sequence
from functools import reduce
from math import prod

import numpy as np
from pyspark import cloudpickle

# Columns share a joint histogram as long as it fits in the CPU cache and has enough rows per cell
# to justify the cost of marginalizing it afterwards.
MAX_JOINT_CELLS = 20_000
ROWS_PER_CELL = 3

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode(
    codes: np.ndarray, numerics: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Bin the numeric columns and append their codes to the categorical codes."""
    bins = np.empty(
        numerics.shape, np.min_scalar_type(max(map(len, bin_edges), default=0))
    )
    for col_codes, values, edges in zip(bins, numerics, bin_edges):
        col_codes[:] = edges.searchsorted(values)
    return np.vstack([codes, bins])


def compute_linear_margins(
    codes: np.ndarray,
    cardinalities: Sequence[int],
    numerics: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute log-odds from an intercept and one weight per feature slot.

    Identical rows produce exactly equal margins.
    """
    margins = np.full(codes.shape[1], weights[0])
    offset = 1
    for col_codes, cardinality in zip(codes, cardinalities):
        margins += np.append(0, weights[offset : offset + cardinality - 1]).take(
            col_codes
        )
        offset += cardinality - 1
    for values, weight in zip(np.asarray(numerics, float), weights[offset:]):
        margins += weight * values
    return margins


def compute_weighted_feature_sums(
    codes: np.ndarray,
    cardinalities: Sequence[int],
    numerics: np.ndarray,
    row_weights: np.ndarray,
) -> np.ndarray:
    """Sum each feature slot over all rows, weighted by ``row_weights``."""
    category_sums = [
        np.bincount(col_codes, row_weights, n)[1:]
        for col_codes, n in zip(codes, cardinalities)
    ]
    return np.concatenate([*category_sums, np.einsum("ij,j->i", numerics, row_weights)])


def assign_leaf_nodes(
    codes: np.ndarray, splits: dict[int, tuple[int, int, int]]
) -> np.ndarray:
    """Return the leaf node ID for each row."""
    return _bitsets_to_indices(_build_leaf_bitsets(codes, splits), codes.shape[1])


def _build_leaf_bitsets(
    codes: np.ndarray, splits: dict[int, tuple[int, int, int]]
) -> dict[int, np.ndarray]:
    """Return a bitset of the rows in each leaf. One bit per row keeps the data in the CPU cache."""
    node_bitsets = {1: np.packbits(np.ones(codes.shape[1], bool))}
    split_bitsets = {}
    for column, low, high in set(splits.values()):
        right_mask = codes[column] == low if low == high else codes[column] >= low
        split_bitsets[column, low, high] = np.packbits(right_mask)
    for node in sorted(splits):
        parent_mask = node_bitsets.pop(node)
        right_mask = parent_mask & split_bitsets[splits[node]]
        node_bitsets[2 * node], node_bitsets[2 * node + 1] = (
            parent_mask ^ right_mask,
            right_mask,
        )
    return node_bitsets


def _bitsets_to_indices(bitsets: dict[int, np.ndarray], n_rows: int) -> np.ndarray:
    """Return the key of the bitset containing each row (0 if none), built one bit at a time."""
    indices = np.zeros(n_rows, np.min_scalar_type(max(bitsets)))
    for bit in reversed(range(max(bitsets).bit_length())):
        indices += indices
        if matching := [
            bitset for index, bitset in bitsets.items() if index >> bit & 1
        ]:
            indices += np.unpackbits(reduce(np.bitwise_or, matching), count=n_rows)
    return indices


def update_margins(
    codes: np.ndarray, margins: np.ndarray, trees: Sequence[tuple]
) -> np.ndarray:
    """Return the margins after adding the outputs of ``trees``."""
    for splits, outputs in trees:
        margins = margins + outputs.take(assign_leaf_nodes(codes, splits))
    return margins


def update_odds(
    codes: np.ndarray, odds: np.ndarray, trees: Sequence[tuple]
) -> np.ndarray:
    """Return the odds of label 1 after applying ``trees``, avoiding a per-row exponential."""
    for splits, outputs in trees:
        factors = np.exp(2 * outputs).take(assign_leaf_nodes(codes, splits))
        odds = np.multiply(odds, factors, out=factors)
    return odds


def compute_node_histograms(
    block: tuple[np.ndarray, np.ndarray, np.ndarray],
    cardinalities: Sequence[int],
    quantization_step: float,
    pending_trees: Sequence[tuple] | None,
    levels: Sequence[tuple[dict, Sequence[int]]],
) -> np.ndarray:
    """Compute the row count and target sum per column and code for each requested node.

    Each level holds the splits so far and the requested nodes below them. The target is the
    negative gradient of the logistic loss after applying ``pending_trees`` to the odds. For the
    first tree, ``pending_trees`` is None and the target is the label as -1 or +1. Targets are
    quantized to integers, so their sums do not depend on summation order. Every root has the same
    rows, so root counts are computed only for the first tree and are zero for later ones.
    """
    codes, labels, odds = block

    def compute_targets(
        codes: np.ndarray, labels: np.ndarray, odds: np.ndarray
    ) -> np.ndarray:
        if pending_trees is None:
            return (2 * labels - 1) * round(1 / quantization_step)
        targets = 1 + update_odds(codes, odds, pending_trees)
        np.divide(1, targets, out=targets)
        targets -= (~labels).view(np.uint8)
        targets *= 4 / quantization_step
        return np.rint(targets, out=targets).astype(np.int64)

    histograms, all_targets = [], None
    for splits, requested_nodes in levels:
        if not splits:
            all_targets = compute_targets(*block)
            node_indices = np.zeros(len(labels), np.uint8)
            histograms.append(
                _build_histograms(
                    codes,
                    cardinalities,
                    all_targets,
                    node_indices,
                    1,
                    count=pending_trees is None,
                )
            )
            continue
        leaves = _build_leaf_bitsets(codes, splits)
        node_indices = _bitsets_to_indices(
            {i: leaves[node] for i, node in enumerate(requested_nodes, 1)}, len(labels)
        )
        rows = np.flatnonzero(node_indices > 0)
        selected_codes = codes.take(rows, axis=1)
        if all_targets is None:
            targets = compute_targets(
                selected_codes, labels.take(rows), odds.take(rows)
            )
        else:
            targets = all_targets.take(rows)
        histograms.append(
            _build_histograms(
                selected_codes,
                cardinalities,
                targets,
                node_indices.take(rows) - 1,
                len(requested_nodes),
            )
        )
    return np.concatenate(histograms)


def _build_histograms(
    codes: np.ndarray,
    cardinalities: Sequence[int],
    targets: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    count: bool = True,
) -> np.ndarray:
    offsets = np.cumsum([0, *cardinalities])
    histograms = np.zeros((2, n_nodes, offsets[-1]), np.int64)
    for columns in _bin_pack_columns(
        cardinalities, min(MAX_JOINT_CELLS, len(targets) // ROWS_PER_CELL) // n_nodes
    ):
        n_cells = n_nodes * prod(cardinalities[column] for column in columns)
        cells = node_indices.astype(
            np.promote_types(codes.dtype, np.min_scalar_type(n_cells))
        )
        for column in columns:
            cells *= cardinalities[column]
            cells += codes[column]
        cells = cells.astype(np.intp)
        joint_hist = np.zeros((1 + count, n_cells), np.int64)
        if count:
            joint_hist[0] = np.bincount(cells, minlength=n_cells)
        np.add.at(joint_hist[-1], cells, targets)
        for column in columns:
            joint_hist = joint_hist.reshape(
                len(joint_hist), n_nodes, cardinalities[column], -1
            )
            col_slice = slice(offsets[column], offsets[column + 1])
            histograms[-len(joint_hist) :, :, col_slice] = np.einsum(
                "spcr->spc", joint_hist
            )
            joint_hist = np.einsum("spcr->spr", joint_hist)
    return histograms.swapaxes(0, 1)


def _bin_pack_columns(cardinalities: Sequence[int], max_codes: int) -> list[list[int]]:
    """Group columns using first-fit decreasing bin packing on their joint cardinality."""
    groups = []
    for column in sorted(
        range(len(cardinalities)), key=cardinalities.__getitem__, reverse=True
    ):
        for group in groups:
            if prod(cardinalities[member] for member in (*group, column)) <= max_codes:
                group.append(column)
                break
        else:
            groups.append([column])
    return groups
