"""Histogram-based gradient-boosted trees, using one aggregation per tree level over row blocks.

``GBTClassifier`` stores an integer per row and feature and scans them all at every level, although
a categorical column sets at most one of its one-hot features. Here each row stores one bin index
per column. Tasks aggregate row counts and target sums by node and bin, and only these histograms
are collected; their size is independent of the row count. Launching a pass is expensive, so
multiple fits share each pass, even when they use different training sets.

Split thresholds, targets and gains match ``GBTClassifier``, and the result is its model class. Ties
between splits go to the lowest feature index. Node impurities are not recorded.
"""

import json
import math
from collections.abc import Callable, Generator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators import binned, blocks
from tallyfit.operators.blocks import initialise_worker
from tallyfit.operators.descent import run_batched_searches
from tallyfit.operators.examples import SplitSize, TrainingSet
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.workspace import temporary_work_folder

SETTINGS = ("maxIter", "maxDepth", "stepSize", "minInfoGain", "maxBins", "seed")
# Tree outputs are stored in an array indexed by node ID, which doubles in size with each level.
MAX_DEPTH = 10
BLOCK_ROWS = 200_000
MIN_TASK_ROWS = 200_000
CUT_SAMPLE_ROWS = 10_000
# Approximate sample size for predicting root splits. A misprediction only costs an extra pass.
GUESS_ROWS = 100_000
# Each pass applies pending trees on top of the cached odds, until they total this many levels.
MAX_PENDING_LEVELS = 15
# After this many updates, recompute the odds from the persisted blocks to truncate their lineage.
MAX_UPDATES = 10


class Node(NamedTuple):
    """A node's row count and target sum, plus its feature index, threshold and gain if split."""

    n_rows: int
    total: float
    slot: int = -1
    cut: float | None = None
    gain: float = -1.0


# Each tree's weight and nodes.
Trees = list[tuple[float, dict[int, Node]]]
FitSpec = tuple[GBTClassifier, TrainingSet]


class BinnedColumns(NamedTuple):
    """Each column's feature offset and bin count, and the trailing numeric columns' thresholds."""

    starts: np.ndarray
    widths: list[int]
    cuts: list[np.ndarray]

    def left_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Return left-child sums per split bin: all other categories, or numeric bins up to it."""
        by_column = np.split(histograms, np.cumsum(self.widths)[:-1], axis=-1)
        n_categorical = len(by_column) - len(self.cuts)
        categorical_sums = [
            h.sum(axis=-1, keepdims=True) - h for h in by_column[:n_categorical]
        ]
        for sums in categorical_sums:
            sums[..., 0] = 0
        return np.concatenate(
            [
                *categorical_sums,
                *(h.cumsum(axis=-1) for h in by_column[n_categorical:]),
            ],
            axis=-1,
        )

    def split_at(self, position: int) -> tuple[tuple[int, int, int], int, float]:
        """Return the binned split, feature index and threshold for a position in ``left_sums``."""
        column = int(np.cumsum(self.widths).searchsorted(position, "right"))
        code = position - sum(self.widths[:column])
        start = int(self.starts[column])
        numeric_idx = column - len(self.widths) + len(self.cuts)
        if numeric_idx < 0:
            return (column, code, code), start + code - 1, 0.5
        return (
            (column, code + 1, self.widths[column] - 1),
            start,
            float(self.cuts[numeric_idx][code]),
        )


def supports(estimator: GBTClassifier) -> bool:
    """Return whether ``fit_each`` supports every param explicitly set on the estimator."""
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    in_range = estimator.getMaxIter() > 0 and estimator.getMaxDepth() <= MAX_DEPTH
    return explicit_params <= set(SETTINGS) and in_range


def fit_each(
    estimators: Sequence[GBTClassifier], training: TrainingSet
) -> list[GBTClassificationModel]:
    """Fit each estimator, reusing trees in ``training.grown``. Needs at least one row and feature."""
    # Copying transfers the params to Spark ML, which rejects out-of-range values.
    estimators = [estimator.copy() for estimator in estimators]
    spark, training = training.plain.sparkSession, replace(
        training, grown=dict(training.grown)
    )
    train_in_shared_passes([(estimator, training) for estimator in estimators])

    def build_model(estimator: GBTClassifier) -> GBTClassificationModel:
        trees = _get_cached_trees(estimator, training)
        return _to_spark_model(spark, estimator, trees, len(training.encoding.slots))

    return run_concurrently(
        spark, [partial(build_model, estimator) for estimator in estimators]
    )


def train_in_shared_passes(fits: Sequence[FitSpec]) -> None:
    """Train all fits in shared passes and cache the trees in each training set's ``grown``."""
    fits = [
        (gbt.copy(), dataset)
        for gbt, dataset in fits
        if len(_get_cached_trees(gbt, dataset)) < gbt.getMaxIter()
    ]
    if not fits:
        return
    # Fits with the same training set and split thresholds share their blocks.
    binning_keys = [
        (id(dataset), gbt.getMaxBins(), gbt.getSeed()) for gbt, dataset in fits
    ]
    sources = dict(zip(binning_keys, fits))
    training = fits[0][1]
    spark = training.plain.sparkSession
    datasets = [dataset for _, dataset in sources.values()]
    columns = run_concurrently(
        spark, [partial(_columns, dataset, gbt) for gbt, dataset in sources.values()]
    )
    strides = [math.ceil(dataset.size.n / GUESS_ROWS) for dataset in datasets]

    def sample_block(keyed_block: tuple[int, blocks.Block]) -> tuple[int, blocks.Block]:
        source, block = keyed_block
        return source, tuple(array[..., :: strides[source]].copy() for array in block)

    with training.turns:
        binned_rdd = _build_binned_blocks(datasets, columns).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            samples = binned_rdd.map(sample_block).collect()
            boosters = []
            for (estimator, dataset), source in zip(
                fits, map(list(sources).index, binning_keys)
            ):
                [sample] = blocks.coalesce_batches(
                    (block for i, block in samples if i == source), dataset.size.n
                )
                boosters.append(
                    _Booster(estimator, source, columns[source], sample, dataset.size.n)
                )
            ensembles = _run_boosters(boosters, binned_rdd)
        finally:
            binned_rdd.unpersist()
    for (estimator, dataset), trees in sorted(
        zip(fits, ensembles), key=lambda pair: len(pair[1])
    ):
        dataset.grown[_get_tree_params(estimator)] = trees


def _get_tree_params(estimator: GBTClassifier) -> tuple:
    """Return the param values that affect individual trees, which excludes ``maxIter``."""
    return tuple(estimator.getOrDefault(name) for name in SETTINGS if name != "maxIter")


def _get_cached_trees(estimator: GBTClassifier, training: TrainingSet) -> Trees:
    return training.grown.get(_get_tree_params(estimator), [])[: estimator.getMaxIter()]


def _build_binned_blocks(
    datasets: Sequence[TrainingSet], columns: Sequence[BinnedColumns]
) -> RDD:
    """Build an RDD of blocks of bin indices and labels, keyed by training set index."""
    thresholds = [binning.cuts for binning in columns]
    n_rows = sum(dataset.size.n for dataset in datasets)

    def bin_block(
        source: int, codes: np.ndarray, numbers: np.ndarray, labels: np.ndarray
    ) -> tuple:
        return binned.encode(codes, numbers, thresholds[source]), labels

    # Task launch overhead is a large part of each pass, so scale task count and size together.
    rows_per_task = max(MIN_TASK_ROWS, math.isqrt(n_rows * MIN_TASK_ROWS // 2))
    n_partitions = replace(datasets[0], size=SplitSize(n_rows, 0), sharers=1).tasks(
        rows_per_task
    )
    return blocks.distribute_table_blocks(
        [dataset.pieces() for dataset in datasets], bin_block, n_partitions, BLOCK_ROWS
    )


class _Booster:
    """Training state for one fit on the blocks of ``source``, including its ``trees`` so far."""

    def __init__(
        self,
        estimator: GBTClassifier,
        source: int,
        columns: BinnedColumns,
        sample: tuple,
        n_rows: int,
    ):
        self.source = source
        self.depth = estimator.getMaxDepth()
        self.trees = []
        self._estimator = estimator
        self._columns = columns
        # Sums are fixed-point multiples of this unit, so they don't depend on summation order.
        self._unit = 2.0 ** (n_rows.bit_length() - 60)
        self._lookahead = _Lookahead(sample, columns, self._unit, n_rows)

    def grow(self) -> Generator[list[tuple], np.ndarray, Trees]:
        """Grow all trees, yielding the levels to aggregate and receiving their histograms."""
        min_gain = self._estimator.getMinInfoGain()
        ensemble = []
        for _ in range(self._estimator.getMaxIter()):
            request_histograms = self._lookahead.level_sums(
                self.trees[-1:] if self.depth > 1 else []
            )
            root = yield from request_histograms({}, [1])
            search = _grow_tree(
                root[0],
                request_histograms,
                self._columns,
                self._unit,
                self.depth,
                min_gain,
            )
            splits, nodes = yield from search
            weight = self._estimator.getStepSize() if self.trees else 1.0
            outputs = np.zeros(max(nodes) + 1)
            outputs[list(nodes)] = [n.total / n.n_rows * weight for n in nodes.values()]
            self.trees.append((splits, outputs))
            ensemble.append((weight, nodes))
        return ensemble

    def order(self, n_applied: int, levels: list[tuple]) -> tuple:
        """Build ``binned.compute_node_histograms`` arguments for odds with ``n_applied`` trees."""
        pending_trees = self.trees[n_applied:] if self.trees else None
        return self._columns.widths, self._unit, pending_trees, levels


def _run_boosters(boosters: Sequence[_Booster], binned_rdd: RDD) -> list[Trees]:
    """Train the boosters and return their trees. All active boosters share each pass."""
    sources, n_applied = [booster.source for booster in boosters], [0] * len(boosters)
    cached = stale = _with_odds(
        binned_rdd, sources, {i: [] for i in range(len(boosters))}
    )
    n_updates = 0

    def compute_histograms(requests: dict[int, list[tuple]]) -> dict[int, np.ndarray]:
        nonlocal cached, stale, n_applied, n_updates
        n_trees = [len(booster.trees) for booster in boosters]
        if any(
            (n_trees[i] - n_applied[i]) * boosters[i].depth >= MAX_PENDING_LEVELS
            for i in requests
        ):
            stale, n_updates = cached, (n_updates + 1) % MAX_UPDATES
            pending_trees = {
                i: boosters[i].trees[n_applied[i] if n_updates else 0 :]
                for i in requests
            }
            cached, n_applied = (
                _with_odds(cached if n_updates else binned_rdd, sources, pending_trees),
                n_trees,
            )
        histograms = _tally(
            cached,
            sources,
            {i: boosters[i].order(n_applied[i], requests[i]) for i in requests},
        )
        if stale is not cached and stale.is_cached:
            stale.unpersist()
        return histograms

    try:
        return run_batched_searches(
            [booster.grow() for booster in boosters], compute_histograms
        )
    finally:
        stale.unpersist()
        cached.unpersist()


class _Lookahead:
    """Saves a tree's second pass by prefetching a child histogram for the predicted root split.

    The prediction adjusts the previous root's exact histogram by the last tree's effect on a
    sample. The actual split is always chosen from the exact histogram over all rows.
    """

    def __init__(
        self, sample: blocks.Block, columns: BinnedColumns, unit: float, n_rows: int
    ):
        self._sample = sample
        self._columns = columns
        self._unit = unit
        self._odds = np.ones(len(sample[1]))
        self._scale = n_rows / len(sample[1])
        self._root, self._seen = None, self._sample_totals(None)

    def level_sums(self, last_tree: list) -> Callable[[dict, list], Generator]:
        """Return a generator function that requests the next tree's histograms level by level.

        Nothing is prefetched if ``last_tree`` is empty.
        """
        predicted, prefetched = self._guess(last_tree) if last_tree else [], None

        def request_histograms(
            splits: dict, node_ids: list
        ) -> Generator[list[tuple], np.ndarray, np.ndarray]:
            nonlocal prefetched
            if splits:
                return (
                    prefetched
                    if (splits, node_ids) in predicted
                    else (yield [(splits, node_ids)])
                )
            root, prefetched = np.split((yield [({}, [1]), *predicted]), [1])
            if self._root is not None:
                root[0, 0] = self._root[0, 0]
            self._root = root
            return root

        return request_histograms

    def _guess(self, last_tree: list) -> list[tuple[dict, list]]:
        self._odds = binned.update_odds(self._sample[0], self._odds, last_tree)
        previous_totals, self._seen = self._seen, self._sample_totals([])
        estimated_root = self._root.copy()
        estimated_root[0, 1] += ((self._seen - previous_totals) * self._scale).astype(
            np.int64
        )
        # A depth-1 tree only needs the root histogram.
        stump = _grow_tree(estimated_root[0], None, self._columns, self._unit, 1, 0.0)
        [(splits, nodes)] = run_batched_searches([stump], dict)
        return [(splits, [2 + (nodes[3].n_rows < nodes[2].n_rows)])] if splits else []

    def _sample_totals(self, pending_trees: list | None) -> np.ndarray:
        block = (*self._sample, self._odds)
        return binned.compute_node_histograms(
            block, self._columns.widths, self._unit, pending_trees, [({}, [1])]
        )[0, 1]


def _columns(training: TrainingSet, estimator: GBTClassifier) -> BinnedColumns:
    n_rows = training.size.n
    sizes = [
        cardinality - 1 for cardinality in blocks.get_cardinalities(training.encoding)
    ]
    n_bins, thresholds = min(estimator.getMaxBins(), n_rows), []
    sample_size = min(max(n_bins**2, CUT_SAMPLE_ROWS), n_rows)
    if training.encoding.features.numeric:
        rows = training.numbers_in_fixed_order()
        if sample_size < n_rows:
            rows = _sample_for_split_thresholds(
                rows, sample_size / n_rows, estimator.getSeed()
            )
        sample = [values.to_numpy() for values in rows.toArrow().columns]
        thresholds = [
            _cuts(values[values != 0], sample_size, n_bins) for values in sample
        ]
    starts = np.cumsum([0, *sizes, *[1] * len(thresholds)])[:-1]
    return BinnedColumns(
        starts, [size + 1 for size in (*sizes, *map(len, thresholds))], thresholds
    )


def _sample_for_split_thresholds(
    rows: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Sample the rows ``GBTClassifier`` uses for thresholds; PySpark's samplers pick other rows."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
    )


def _cuts(nonzero: np.ndarray, n_rows: int, n_bins: int) -> np.ndarray:
    """Return midpoints giving roughly equal-frequency bins, after zero-padding to ``n_rows``."""
    zeros = np.zeros(max(n_rows - len(nonzero), 0))
    values, counts = np.unique(np.append(nonzero, zeros), return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= n_bins:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(thresholds) + 1) * n_rows / n_bins
        if abs(count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return np.array(thresholds)


def _with_odds(
    blocks_rdd: RDD, sources: list[int], trees: dict[int, list[tuple]]
) -> RDD:
    """Apply ``trees`` to each fit's odds and persist the result. Blocks without odds start at 1."""

    def update_block(keyed_block: tuple) -> tuple:
        initialise_worker()
        source, (codes, labels), *previous_odds = keyed_block
        odds = {
            i: binned.update_odds(
                codes,
                previous_odds[0][i] if previous_odds else np.ones(len(labels)),
                new_trees,
            )
            for i, new_trees in trees.items()
            if sources[i] == source
        }
        return source, (codes, labels), odds

    return blocks_rdd.map(update_block).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _tally(
    cached: RDD, sources: list[int], orders: dict[int, tuple]
) -> dict[int, np.ndarray]:
    """Aggregate row counts and fixed-point target sums by fit, requested node, column and bin."""
    shapes = {
        i: (sum(len(node_ids) for _, node_ids in levels), 2, sum(bin_counts))
        for i, (bin_counts, *_, levels) in orders.items()
    }
    *offsets, n_sums = np.cumsum(
        [math.prod(shape) for shape in shapes.values()]
    ).tolist()

    def aggregate_block(keyed_block: tuple) -> np.ndarray:
        (source, block, odds), sums = keyed_block, np.zeros(n_sums, np.int64)
        for (i, args), fit_sums in zip(orders.items(), np.split(sums, offsets)):
            if sources[i] == source:
                fit_sums[:] = binned.compute_node_histograms(
                    (*block, odds[i]), *args
                ).ravel()
        return sums

    totals = np.split(
        blocks.sum_over_blocks(cached, aggregate_block, n_sums // len(orders)), offsets
    )
    return {i: fit_sums.reshape(shapes[i]) for i, fit_sums in zip(orders, totals)}


def _grow_tree(
    root: np.ndarray,
    request_histograms: Callable[[dict, list], Generator] | None,
    columns: BinnedColumns,
    unit: float,
    max_depth: int,
    min_gain: float,
) -> Generator[list[tuple], np.ndarray, tuple[dict, dict[int, Node]]]:
    """Grow one tree, yielding histogram requests, and return its splits and nodes.

    Only the smaller child is aggregated; its sibling is derived by histogram subtraction.
    """
    splits, level = {}, {1: root}
    n_rows, total = level[1][:, : columns.widths[0]].sum(axis=1).tolist()
    nodes = {1: Node(n_rows, total * unit)}
    for remaining_levels in reversed(range(max_depth)):
        smaller_children = []
        for node_id, left in zip(
            level, columns.left_sums(np.array(list(level.values())))
        ):
            right = (
                level[node_id][:, : columns.widths[0]].sum(axis=1, keepdims=True) - left
            )
            means = [side[1] * unit / np.maximum(side[0], 1) for side in (left, right)]
            n_rows = nodes[node_id].n_rows
            gains = (
                (left[0] / n_rows) * (right[0] / n_rows) * (means[0] - means[1]) ** 2
            )
            best = int(np.argmax(gains >= gains.max() * (1 - 1e-10)))
            if gains[best] <= 0 or gains[best] < min_gain:
                continue
            splits[node_id], feature_idx, threshold = columns.split_at(best)
            nodes[node_id] = nodes[node_id]._replace(
                slot=feature_idx, cut=threshold, gain=float(gains[best])
            )
            for child, side in enumerate((left, right), 2 * node_id):
                nodes[child] = Node(int(side[0, best]), int(side[1, best]) * unit)
            smaller_children.append(2 * node_id + int(right[0, best] < left[0, best]))
        if not (smaller_children and remaining_levels):
            break
        histograms = dict(
            zip(
                smaller_children,
                (yield from request_histograms(splits, smaller_children)),
            )
        )
        level = histograms | {
            child ^ 1: level[child // 2] - h for child, h in histograms.items()
        }
    return splits, nodes


def _to_spark_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: list[tuple[float, dict[int, Node]]],
    n_slots: int,
) -> GBTClassificationModel:
    """Save the trees in Spark ML's format and load them, as PySpark can't construct tree models."""
    settings = {name: estimator.getOrDefault(name) for name in SETTINGS} | {
        "impurity": "variance"
    }

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {"timestamp": 0, "sparkVersion": spark.version, "uid": estimator.uid}
        values = {"paramMap": params, "defaultParamMap": {}, **sizes}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}", **header, **values}
        )

    rows = []
    for tree_id, (_, nodes) in enumerate(trees):
        # Saved nodes are numbered in pre-order, which matches sorting node IDs as binary strings.
        ids = {node_id: i for i, node_id in enumerate(sorted(nodes, key=bin))}
        for k, node in nodes.items():
            rows.append(
                (tree_id, ids[k], ids.get(2 * k, -1), ids.get(2 * k + 1, -1), *node)
            )
    nodes_df = create_local_df(
        spark,
        rows,
        "treeID int, id int, leftChild int, rightChild int, rawCount bigint, total double, "
        "featureIndex int, cut double, gain double",
    ).selectExpr(
        "treeID",
        "struct(id, total / rawCount AS prediction, double('NaN') AS impurity, "
        "array(rawCount, total, double('NaN')) AS impurityStats, rawCount, gain, leftChild, "
        "rightChild, struct(featureIndex, array_compact(array(cut)) AS leftCategoriesOrThreshold, "
        "-1 AS numCategories) AS split) AS nodeData",
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, (weight, _) in enumerate(trees)
    ]
    trees_df = create_local_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        settings,
        numFeatures=n_slots,
        numTrees=len(trees),
    )
    with temporary_work_folder(spark, "boosted") as folder:
        create_local_df(spark, [(model_metadata,)], "value string").write.text(
            f"{folder}/metadata"
        )
        trees_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        nodes_df.coalesce(1).write.parquet(f"{folder}/data")
        return GBTClassificationModel.load(folder)
