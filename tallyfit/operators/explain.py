"""Export coefficients, feature importances and tree nodes as DataFrames; empty if no model was fitted."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators.margins import linear_weights
from tallyfit.operators.training import Classifier
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.workspace import temporary_work_folder

INTERCEPT = "(intercept)"
NODE_SCHEMA = (
    "tree_no int, node_no int, idx int, feature string, category string, cut double, "
    "gain double, n_rows bigint, node_value double, tree_weight double"
)


def get_coefficients(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return ``idx``, ``feature`` and ``coef`` for every slot, by descending signed coefficient.

    The coefficients apply to unscaled features. The intercept has ``idx`` -1.
    """
    names = [INTERCEPT, *(slot.name for slot in classifier.encoding.slots)]
    weights = [] if classifier.model is None else linear_weights(classifier.model)
    rows = zip(range(-1, len(names)), names, weights)
    return create_local_df(
        spark, _sort_by_value_desc(rows), "idx int, feature string, coef double"
    )


def importances(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return each slot's importance (normalised, row-weighted impurity decrease), highest first."""
    scores = (
        []
        if classifier.model is None
        else classifier.model.featureImportances.toArray()
    )
    rows = (
        (i, classifier.encoding.slots[i].name, score) for i, score in enumerate(scores)
    )
    schema = "idx int, feature_name string, feature_importance double"
    return create_local_df(spark, _sort_by_value_desc(rows), schema)


def compute_stored_importances(nodes_df: DataFrame) -> DataFrame:
    """Compute ``n_splits`` and ``importance`` for each term in a model store's trees, highest first.

    Each split's gain is weighted by its row count. A term's importance is its fraction of a tree's
    total weighted gain, averaged over the model's trees with at least one split, so a model's
    importances sum to 1.
    """
    tree_keys = ["model_id", "tree_no"]
    splits_df = nodes_df.filter(
        "feature IS NOT NULL AND cut IS NOT NULL AND gain > 0 AND n_rows > 0"
    )
    tree_gains_df = splits_df.groupBy(*tree_keys).agg(
        F.expr("sum(gain * n_rows) AS tree_worth")
    )
    tree_counts_df = tree_gains_df.groupBy("model_id").agg(
        F.expr("count(*) AS n_trees")
    )
    return (
        splits_df.join(tree_gains_df.join(tree_counts_df, "model_id"), tree_keys)
        .groupBy("model_id", "feature", "category")
        .agg(
            F.expr("count(*) AS n_splits"),
            F.expr("sum(gain * n_rows / tree_worth) / max(n_trees) AS importance"),
        )
        .orderBy("model_id", F.desc("importance"), "feature", "category")
    )


def get_tree_nodes(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return one row per node of a gradient-boosted or random forest model.

    The root is node 1. Node ``k`` routes rows whose slot ``idx`` is at most ``cut`` to ``2k`` and
    the rest to ``2k + 1``; both columns are null for a leaf. ``node_value`` is the node's
    prediction, which in a random forest is the fraction of its samples with label 1.

    PySpark does not expose tree nodes, so they are read from the saved model. The number of nodes
    collected is bounded by the tree count and depth, not by the data size.
    """
    if classifier.model is None:
        return create_local_df(spark, [], NODE_SCHEMA)
    with temporary_work_folder(spark, "trees") as folder:
        classifier.model.save(folder)
        saved_rows = spark.read.parquet(f"{folder}/data").collect()
    nodes_by_id = {(row.treeID, row.nodeData.id): row.nodeData for row in saved_rows}

    def traverse(
        tree_no: int, weight: float, node_id: int, node_no: int
    ) -> Iterator[tuple]:
        node = nodes_by_id[tree_no, node_id]
        stats = (*_size_and_value(node, classifier.kind), weight)
        if node.leftChild < 0:
            yield tree_no, node_no, None, None, None, None, None, *stats
            return
        idx, [threshold] = node.split.featureIndex, node.split.leftCategoriesOrThreshold
        left, right = node.leftChild, node.rightChild
        if node.split.numCategories > 0:
            # A split on a binary slot stores the value routed left; convert it to a threshold.
            left, right, threshold = (
                (right, left, 0.5) if threshold else (left, right, 0.5)
            )
        yield tree_no, node_no, idx, *classifier.encoding.slots[
            idx
        ], threshold, node.gain, *stats
        yield from traverse(tree_no, weight, left, 2 * node_no)
        yield from traverse(tree_no, weight, right, 2 * node_no + 1)

    tree_weights = enumerate(classifier.model.treeWeights)
    rows = [
        row
        for tree_no, weight in tree_weights
        for row in traverse(tree_no, weight, 0, 1)
    ]
    return create_local_df(spark, sorted(rows, key=lambda row: row[:2]), NODE_SCHEMA)


def _size_and_value(node: Row, model_type: str) -> tuple[int, float]:
    """Return a node's row count and prediction. Random forest counts include bootstrap duplicates."""
    if model_type == "boosted":
        return node.rawCount, node.prediction
    n_samples = sum(node.impurityStats)
    return round(n_samples), node.impurityStats[1] / n_samples if n_samples else 0.0


def _sort_by_value_desc(rows: Iterator[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (-row[2], row[0]))
