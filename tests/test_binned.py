import numpy as np
import pytest

from tallyfit.operators import binned

BIN_COUNTS = [10, 300, 2, 34, 1, 32, 14]


def random_codes(n_rows):
    rng = np.random.default_rng(1)
    return np.array(
        [rng.integers(0, n_bins, n_rows) for n_bins in BIN_COUNTS], np.uint16
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_assign_leaf_nodes_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    codes = random_codes(1003)
    splits = {}
    for node in range(1, 2**depth):
        if node == 1 or (node // 2 in splits and node % 7):
            column = int(rng.integers(len(BIN_COUNTS)))
            low = int(rng.integers(BIN_COUNTS[column]))
            splits[node] = column, low, (BIN_COUNTS[column] - 1 if node % 2 else low)

    def find_leaf(row, node=1):
        while node in splits:
            column, low, high = splits[node]
            node = 2 * node + (low <= row[column] <= high)
        return node

    assert binned.assign_leaf_nodes(codes, splits).tolist() == [
        find_leaf(row) for row in codes.T.tolist()
    ]


@pytest.mark.parametrize("n_rows", [1, 70_001])
def test_node_histograms_match_per_column_bincount(n_rows):
    codes = random_codes(n_rows)
    labels = np.arange(n_rows) % 3 == 0
    level = {1: (2, 1, 1)}, [2, 3]
    histograms = binned.compute_node_histograms(
        (codes, labels, np.ones(n_rows)), BIN_COUNTS, 1.0, None, [level]
    )
    for child_index, (counts, sums) in enumerate(histograms):
        node_mask = codes[2] == child_index
        for actual, weights in (
            (counts, node_mask),
            (sums, node_mask * (2 * labels - 1)),
        ):
            by_column = [
                np.bincount(col_codes, weights, n_bins)
                for col_codes, n_bins in zip(codes, BIN_COUNTS)
            ]
            assert actual.tolist() == np.concatenate(by_column).tolist()


def test_root_counts_are_computed_only_for_first_tree():
    block = random_codes(100), np.ones(100, bool), np.ones(100)
    [first_hist], [later_hist] = (
        binned.compute_node_histograms(block, BIN_COUNTS, 1.0, updates, [({}, [1])])
        for updates in (None, [])
    )
    assert first_hist[0].sum() == 100 * len(BIN_COUNTS)
    assert not later_hist[0].any()
    assert later_hist[1].tolist() == (2 * first_hist[0]).tolist()
