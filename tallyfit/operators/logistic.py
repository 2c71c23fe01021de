"""Fit short logistic regression runs for many regularisation settings, sharing passes over the data.

Each ``LogisticRegression.fit`` call summarises, scales and caches the data again, which costs far
more than a few iterations. This module does that once, then aggregates the loss and gradient of all
active fits in each pass. Fits that differ only in ``maxIter`` share an optimisation path.

The objective and optimiser steps match ``LogisticRegression``, and each result is a
``LogisticRegressionModel``.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from tallyfit.operators import binned, blocks, descent
from tallyfit.operators.examples import TrainingSet

SETTINGS = ("maxIter", "regParam", "elasticNetParam", "family")
BLOCK_ROWS = 50_000
MIN_TASK_ROWS = 100_000


def supports(estimator: LogisticRegression) -> bool:
    """Whether ``fit_each`` supports every param set on the estimator."""
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    within_iter_limit = 0 < estimator.getMaxIter() <= descent.MAX_ITERATIONS
    return (
        explicit_params <= set(SETTINGS)
        and within_iter_limit
        and estimator.getFamily() == "binomial"
    )


def fit_each(
    estimators: Sequence[LogisticRegression], training_set: TrainingSet
) -> list[LogisticRegressionModel]:
    """Fit one model per estimator. The training set must contain both classes."""
    # Copying transfers the params to Spark ML, which rejects out-of-range values.
    estimators = [estimator.copy() for estimator in estimators]
    penalties = [(est.getRegParam(), est.getElasticNetParam()) for est in estimators]
    max_iters = dict(sorted(zip(penalties, (est.getMaxIter() for est in estimators))))
    widths, (n_rows, n_positives) = (
        blocks.get_cardinalities(training_set.encoding),
        training_set.size,
    )
    batches_df = training_set.pieces()
    n_tasks = training_set.tasks(MIN_TASK_ROWS)
    with training_set.turns:
        cached = blocks.distribute_blocks(
            batches_df, lambda *block: block, n_tasks, BLOCK_ROWS
        )
        cached.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            scaling = _means_and_scales(cached, widths, n_rows)
            evaluate = partial(
                _compute_losses_and_gradients, cached, widths, n_rows, *scaling
            )
            start = np.append(
                math.log(n_positives / (n_rows - n_positives)),
                np.zeros_like(scaling[0]),
            )
            paths = _compute_optimisation_paths(start, max_iters, evaluate)
        finally:
            cached.unpersist()
    solutions = [
        paths[penalty][: est.getMaxIter() + 1][-1]
        for penalty, est in zip(penalties, estimators)
    ]
    weights = [_unstandardise_weights(x, *scaling) for x in solutions]
    return [
        _to_spark_model(batches_df.sparkSession, *pair)
        for pair in zip(estimators, weights)
    ]


def _compute_optimisation_paths(
    start: np.ndarray, max_iters: dict[tuple, int], evaluate: partial
) -> dict[tuple, list]:
    """Return the standardised weights at every iteration for each (regParam, elasticNetParam) pair."""
    is_penalised = np.arange(len(start)) > 0
    l2 = [
        reg_param * (1 - l1_ratio) * is_penalised for reg_param, l1_ratio in max_iters
    ]

    def evaluate_with_l2(candidates: dict[int, np.ndarray]) -> dict[int, tuple]:
        evaluations = zip(candidates.items(), evaluate(list(candidates.values())))
        return {
            i: (loss + l2[i] @ x**2 / 2, gradient + l2[i] * x)
            for (i, x), (loss, gradient) in evaluations
        }

    initial_point = descent.Point(start, *evaluate([start])[0])
    searches = [
        descent.minimise_lbfgs(
            initial_point, reg_param * l1_ratio * is_penalised, max_iter
        )
        for (reg_param, l1_ratio), max_iter in max_iters.items()
    ]
    return dict(
        zip(max_iters, descent.run_batched_searches(searches, evaluate_with_l2))
    )


def _means_and_scales(
    cached: RDD, widths: list[int], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each slot's mean and inverse standard deviation (0 for a constant slot)."""
    # Shift by the values of one row so that a constant column becomes exactly zero.
    shift = cached.map(lambda block: block[1][:, :1].astype(float)).reduce(
        lambda first, _: first
    )
    n_binary = sum(widths) - len(widths)

    def sum_features(block: blocks.Block) -> np.ndarray:
        codes, numeric, labels = block
        return binned.compute_weighted_feature_sums(
            codes, widths, numeric - shift, np.ones(len(labels))
        )

    means = blocks.sum_over_blocks(cached, sum_features, n_binary) / n_rows
    means[n_binary:] += shift[:, 0]
    binary_means = means[:n_binary]
    numeric_means = means[n_binary:, None]
    sum_squares = blocks.sum_over_blocks(
        cached, lambda b: ((b[1] - numeric_means) ** 2).sum(axis=1), len(numeric_means)
    )
    stds = np.sqrt(
        np.append(n_rows * binary_means * (1 - binary_means), sum_squares)
        / (n_rows - 1)
    )
    return means, np.divide(1, stds, out=np.zeros_like(stds), where=stds > 0)


def _unstandardise_weights(
    x: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Convert the intercept and coefficients from the standardised to the original feature scale."""
    coefficients = x[1:] * scales + 0.0
    return np.append(x[0] - coefficients @ means, coefficients)


def _compute_losses_and_gradients(
    cached: RDD,
    widths: list[int],
    n_rows: int,
    means: np.ndarray,
    scales: np.ndarray,
    xs: list,
) -> list[tuple[float, np.ndarray]]:
    """Compute the mean log loss and gradient for each standardised weight vector in one pass."""
    weight_vectors = [_unstandardise_weights(x, means, scales) for x in xs]

    def aggregate_block(block: blocks.Block) -> np.ndarray:
        codes, numeric, labels = block
        codes = codes.astype(np.intp)
        numeric = np.asarray(numeric, float)
        signs, results = 1.0 - 2 * labels, []
        for weights in weight_vectors:
            neg_margins = signs * binned.compute_linear_margins(
                codes, widths, numeric, weights
            )
            odds = np.exp(-np.abs(neg_margins))
            loss = np.log1p(odds).sum() + np.maximum(neg_margins, 0).sum()
            errors = signs * np.maximum(odds, neg_margins > 0) / (1 + odds)
            coef_gradient = binned.compute_weighted_feature_sums(
                codes, widths, numeric, errors
            )
            results.append(np.append([loss, errors.sum()], coef_gradient))
        return np.array(results)

    averages = (
        blocks.sum_over_blocks(cached, aggregate_block, len(xs) * len(means)) / n_rows
    )
    return [
        (avg[0], np.append(avg[1], (avg[2:] - avg[1] * means) * scales))
        for avg in averages
    ]


def _to_spark_model(
    spark: SparkSession, estimator: LogisticRegression, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build the Spark ML model through the JVM, since its constructor has no Python wrapper."""
    coefficients = _py2java(spark.sparkContext, Vectors.dense(weights[1:]))
    java_class = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    model = LogisticRegressionModel(
        java_class(estimator.uid, coefficients, float(weights[0]))
    )
    return model.copy(
        {model.getParam(name): estimator.getOrDefault(name) for name in SETTINGS}
    )
