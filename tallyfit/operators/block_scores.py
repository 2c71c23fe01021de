"""Score and evaluate multiple models on row blocks without exploding rows per model or tree."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators import binned, blocks
from tallyfit.operators.blocks import (
    from_arrow,
    coalesce_batches,
    take_rows,
    initialise_worker,
)
from tallyfit.operators.explain import get_tree_nodes
from tallyfit.operators.margins import linear_weights
from tallyfit.operators.training import Classifier
from tallyfit.session import run_concurrently

BLOCK_ROWS = 200_000
SLICE_ROWS = 500_000
ROWS_PER_CUT = 200
RUNS_SCHEMA = "candidate long, slice long, label boolean, scores binary, counts binary"
SLICE_TOTALS_SCHEMA = (
    "candidate long, slice long, pos long, neg long, wins decimal(38, 0)"
)


def compute_roc_auc_per_model(
    classifiers: Sequence[Classifier], df: DataFrame, n_rows: int
) -> list[float | None]:
    """Compute the exact ROC AUC of logistic or boosted classifiers that share an encoding."""
    packed_df = blocks.pieces(df, classifiers[0].encoding, F.lit(0)).persist()
    try:
        return compute_roc_auc_from_batches(classifiers, packed_df, n_rows)
    finally:
        packed_df.unpersist()


def compute_roc_auc_from_batches(
    classifiers: Sequence[Classifier], packed_df: DataFrame, n_rows: int
) -> list[float | None]:
    """Like ``compute_roc_auc_per_model``, but for rows already packed by ``blocks.pieces``.

    Tasks sort each model's margins and range-partition them into slices, which are shuffled as
    arrays of distinct scores and their counts. Positive-negative pairs are counted within each
    slice, and cross-slice pairs are derived from the slice totals. ``n_rows`` only affects how
    the scores are sliced.
    """
    spark = packed_df.sparkSession
    block_rows = BLOCK_ROWS
    scorers = run_concurrently(
        spark, [lambda clf=clf: _build_scorer(spark, clf) for clf in classifiers]
    )
    n_slices = math.ceil(max(n_rows, 1) / SLICE_ROWS)
    sample_fraction = ROWS_PER_CUT * n_slices * blocks.ROWS_PER_SAMPLE / max(n_rows, 1)

    def sample_partition(
        partition_id: int, partition: Iterator[blocks.Block]
    ) -> Iterator[blocks.Block]:
        rng = np.random.default_rng(partition_id)
        sampled = (
            take_rows(b, np.flatnonzero(rng.random(len(b[-1])) < sample_fraction))
            for b in partition
        )
        return coalesce_batches(sampled, block_rows)

    holdout_rdd = blocks.read(packed_df)
    sample_rdd = blocks.read(packed_df.selectExpr("sample AS piece"))
    sample = sample_rdd.mapPartitionsWithIndex(sample_partition).collect()
    sorted_scores = [
        np.sort(np.hstack([[], *(scorer(*block[:2]) for block in sample)]))
        for scorer in scorers
    ]
    boundaries = [
        np.unique(scores[:: max(1, len(scores) // n_slices)][1:])
        for scores in sorted_scores
    ]

    def build_sorted_runs(partition: Iterator[blocks.Block]) -> Iterator[tuple]:
        for codes, numerics, labels in coalesce_batches(partition, block_rows):
            indices_by_label = {
                label: np.flatnonzero(labels == label) for label in (False, True)
            }
            for candidate, scorer in enumerate(scorers):
                margins = scorer(codes, numerics)
                for label, indices in indices_by_label.items():
                    scores, counts = np.unique(
                        margins.take(indices), return_counts=True
                    )
                    offsets = scores.searchsorted(boundaries[candidate])
                    runs = zip(
                        np.split(scores, offsets),
                        np.split(counts.astype(np.int32), offsets),
                    )
                    for i, (run_scores, run_counts) in enumerate(runs):
                        if len(run_scores):
                            yield candidate, i, label, run_scores.tobytes(), run_counts.tobytes()

    def count_pairs(runs: pa.Table) -> pa.Table:
        def merge_runs(label: bool) -> tuple[np.ndarray, np.ndarray]:
            label_runs = runs.filter(np.asarray(runs["label"]) == label)
            scores = np.frombuffer(b"".join(label_runs["scores"].to_pylist()), float)
            counts = np.frombuffer(b"".join(label_runs["counts"].to_pylist()), np.int32)
            order = scores.argsort(kind="stable")
            return scores[order], counts[order].astype(np.int64)

        (neg_scores, neg_counts), (pos_scores, pos_counts) = merge_runs(
            False
        ), merge_runs(True)
        neg_cumsum = np.append(0, neg_counts.cumsum())
        # Double the wins so that ties, worth half a win, stay integers.
        wins_per_pos = (
            neg_cumsum[neg_scores.searchsorted(pos_scores, "left")]
            + neg_cumsum[neg_scores.searchsorted(pos_scores, "right")]
        )
        n_pos = int(pos_counts.sum())
        n_neg = int(neg_cumsum[-1])
        wins = int(
            pos_counts
            @ (wins_per_pos if n_pos * n_neg < 2**62 else wins_per_pos.astype(object))
        )
        keys = {name: runs[name][:1] for name in ("candidate", "slice")}
        decimal_wins = pa.array([Decimal(wins)], pa.decimal128(38, 0))
        return pa.table({**keys, "pos": [n_pos], "neg": [n_neg], "wins": decimal_wins})

    runs_df = spark.createDataFrame(
        holdout_rdd.mapPartitions(build_sorted_runs), RUNS_SCHEMA, verifySchema=False
    )
    slice_totals_df = runs_df.groupBy("candidate", "slice").applyInArrow(
        count_pairs, SLICE_TOTALS_SCHEMA
    )
    wins, positives, negatives = ([0] * len(scorers) for _ in range(3))
    for candidate, _, pos, neg, slice_wins in sorted(slice_totals_df.collect()):
        wins[candidate] += int(slice_wins) + 2 * pos * negatives[candidate]
        positives[candidate] += pos
        negatives[candidate] += neg
    return [
        w / (2 * p * n) if p and n else None
        for w, p, n in zip(wins, positives, negatives)
    ]


def compute_staged_log_loss(
    classifier: Classifier, df: DataFrame
) -> list[float | None]:
    """Compute the mean log loss after each boosting iteration in one pass over the raw columns."""
    (bin_edges, trees), block_rows = _bin_trees(df.sparkSession, classifier), BLOCK_ROWS

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initialise_worker()
        for codes, numerics, labels in coalesce_batches(
            map(from_arrow, batches), block_rows
        ):
            codes = binned.encode(codes, numerics, bin_edges)
            label_factors = 2.0 - 4 * labels
            margins, losses = np.zeros(len(labels)), []
            for tree in trees:
                margins = binned.update_margins(codes, margins, [tree])
                error_logits = label_factors * margins
                losses.append(
                    (
                        np.log1p(np.exp(-np.abs(error_logits)))
                        + np.maximum(error_logits, 0)
                    ).sum()
                )
            row_counts = [len(labels)] * len(trees)
            yield pa.record_batch(
                {"tree": np.arange(len(trees)), "n": row_counts, "loss": losses}
            )

    partial_sums_df = blocks.encode_rows(df, classifier.encoding).mapInArrow(
        sum_losses, "tree long, n long, loss double"
    )
    mean_losses = dict(
        partial_sums_df.groupBy("tree").agg(F.expr("sum(loss) / sum(n)")).collect()
    )
    return [mean_losses.get(tree) for tree in range(len(trees))]


def _build_scorer(
    spark: SparkSession, classifier: Classifier
) -> Callable[..., np.ndarray]:
    """Build a function that maps a block's codes and numeric values to the classifier's margins."""
    if classifier.kind == "logistic":
        cardinalities = blocks.get_cardinalities(classifier.encoding)
        weights = np.array(linear_weights(classifier.model))
        return lambda codes, numerics: binned.compute_linear_margins(
            codes, cardinalities, numerics, weights
        )
    bin_edges, trees = _bin_trees(spark, classifier)

    def score(codes: np.ndarray, numerics: np.ndarray) -> np.ndarray:
        codes = binned.encode(codes, numerics, bin_edges)
        return binned.update_margins(codes, np.zeros(codes.shape[1]), trees)

    return score


def _bin_trees(
    spark: SparkSession, classifier: Classifier
) -> tuple[list[np.ndarray], list[tuple]]:
    """Return each numeric column's split thresholds as bin edges, and the trees in binned form."""
    nodes = get_tree_nodes(spark, classifier).collect()
    cardinalities = blocks.get_cardinalities(classifier.encoding)
    category_splits = [
        (column, code, code)
        for column, n in enumerate(cardinalities)
        for code in range(1, n)
    ]
    thresholds = defaultdict(set)
    nodes_by_tree = defaultdict(list)
    for node in nodes:
        thresholds[node.idx].add(node.cut)
        nodes_by_tree[node.tree_no].append(node)
    bin_edges = [
        sorted(thresholds[idx])
        for idx in range(len(category_splits), len(classifier.encoding.slots))
    ]
    trees = []
    for _, tree_nodes in sorted(nodes_by_tree.items()):
        splits = {}
        outputs = np.zeros(max(node.node_no for node in tree_nodes) + 1)
        for node in tree_nodes:
            outputs[node.node_no] = node.node_value * node.tree_weight
            if node.idx is None:
                continue
            if (numeric_idx := node.idx - len(category_splits)) < 0:
                splits[node.node_no] = category_splits[node.idx]
            else:
                low = bin_edges[numeric_idx].index(node.cut) + 1
                splits[node.node_no] = (
                    len(cardinalities) + numeric_idx,
                    low,
                    len(bin_edges[numeric_idx]),
                )
        trees.append((splits, outputs))
    return [np.array(edges) for edges in bin_edges], trees
