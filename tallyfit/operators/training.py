"""A common training and scoring interface for logistic regression, GBTs and random forests.

All models are Spark ML models and are fitted by Spark ML, except on large tables, where
``boosting`` trains the boosted trees and ``logistic`` handles logistic fits with few iterations.
Settings use Spark ML's parameter names.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import inf, nextafter
from typing import Any, Literal

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.operators import boosting, logistic
from tallyfit.operators.encoding import Encoding, WideEncoding
from tallyfit.operators.examples import MIN_PLAIN_ROWS, TrainingSet
from tallyfit.operators.labels import LabelMapping
from tallyfit.operators.metrics import CONFUSION_CONDITIONS, performance_report
from tallyfit.operators.thresholds import best_f1_threshold
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.workspace import checkpoint_df

log = logging.getLogger(__name__)

ModelKind = Literal["logistic", "boosted", "forest"]
Threshold = float | Literal["base_rate", "best_f1"]
OUTPUTS = ("margin", "probability", "threshold", "prediction")


@dataclass(frozen=True)
class LearnerConfig:
    """The estimator, default hyperparameters and default threshold for a model kind."""

    estimator: type[Estimator]
    settings: Mapping[str, Any]
    threshold: Threshold = 0.5


# Gradients cost far less per row than split statistics, so tasks need more rows to offset overhead.
MIN_GRADIENT_ROWS = 100_000
# Below this row count, per-pass Python task overhead outweighs the savings from compact blocks.
MIN_BINNED_ROWS = MIN_PLAIN_ROWS
BLOCK_LEARNERS = {"boosted": boosting, "logistic": logistic}
LEARNERS = {
    "logistic": LearnerConfig(
        LogisticRegression, {"maxIter": 10, "family": "binomial"}, "base_rate"
    ),
    # minInfoGain prevents rounding error from splitting a node whose targets are all equal.
    "boosted": LearnerConfig(
        GBTClassifier,
        {
            "maxIter": 10,
            "maxDepth": 5,
            "stepSize": 0.1,
            "minInfoGain": 1e-12,
            "seed": 42,
        },
    ),
    "forest": LearnerConfig(
        RandomForestClassifier, {"numTrees": 100, "maxDepth": 2, "seed": 42}
    ),
}


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML model with its feature encoding, label mapping and decision threshold.

    If the training set was empty, the model and threshold are ``None`` and every score is null.
    """

    kind: ModelKind
    model: ProbabilisticClassificationModel | None
    encoding: Encoding | WideEncoding
    classes: LabelMapping
    threshold: float | None = None

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` (of label 1), ``threshold`` and ``prediction``.

        The margin is the log-odds of a logistic model and the weighted sum of the trees' outputs
        otherwise. The prediction is 1 where the probability exceeds the threshold.
        """
        if self.model is None:
            return encoded_df.withColumns(
                dict.fromkeys(OUTPUTS, F.lit(None).cast("double"))
            )
        probability = vector_to_array("probability")[1]
        outputs = {
            "margin": vector_to_array("rawPrediction")[1],
            "probability": probability,
            "threshold": F.lit(self.threshold).cast("double"),
            "prediction": (probability > self.threshold).cast("double"),
        }
        return (
            self.model.transform(encoded_df).withColumns(outputs).drop("rawPrediction")
        )

    def labelled_scores(self, encoded_df: DataFrame, *keep: str) -> DataFrame:
        """Return ``label`` and ``score`` (the probability), checkpointed for computing curves."""
        return checkpoint_df(
            self.score(encoded_df).select(
                *keep, "label", F.col("probability").alias("score")
            )
        )


def fit_model(
    training: TrainingSet, kind: ModelKind, **settings: Any
) -> ProbabilisticClassificationModel:
    """Fit a Spark ML model on a non-empty training set. ``settings`` override the defaults."""
    if should_fit_from_blocks(training, kind, [settings]):
        return fit_from_blocks(training, kind, [settings])[0]
    estimator = _estimator(kind, settings)
    if training.size.n >= MIN_PLAIN_ROWS:
        if isinstance(training.encoding, Encoding):
            # The feature vectors depend on pieces(), which a concurrent fit may still be computing.
            training.pieces()
        # Materialise the cached vectors so their partitioning is known, avoiding another shuffle.
        training.rows.count()
    if kind == "logistic":
        train_df = training.in_few_tasks(MIN_GRADIENT_ROWS)
    else:
        train_df = training.in_fixed_order()
    if kind == "forest":
        # This saves a pass to count the classes, and keeps both even if only one occurs.
        train_df = train_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
    with training.turns:
        return estimator.fit(train_df)


def should_fit_from_blocks(
    training: TrainingSet, kind: ModelKind, settings: Sequence[Mapping[str, Any]]
) -> bool:
    """Return whether ``fit_from_blocks`` supports all these fits and has enough rows to benefit."""
    if kind not in BLOCK_LEARNERS or training.size.n < MIN_BINNED_ROWS:
        return False
    if not training.encoding.slots or (
        kind == "logistic" and not training.size.has_both_classes
    ):
        return False
    return all(
        BLOCK_LEARNERS[kind].supports(_estimator(kind, params)) for params in settings
    )


def fit_from_blocks(
    training: TrainingSet, kind: ModelKind, settings: Sequence[Mapping[str, Any]]
) -> list[ProbabilisticClassificationModel]:
    """Fit one Spark ML model per entry in ``settings``, sharing one compact copy of the rows."""
    return BLOCK_LEARNERS[kind].fit_each(
        [_estimator(kind, params) for params in settings], training
    )


def prefit_boosted_models(
    fit_specs: Sequence[tuple[TrainingSet, Mapping[str, Any]]],
) -> None:
    """Train boosted models in shared passes so that ``fit_from_blocks`` can reuse the results."""
    boosting.train_in_shared_passes(
        [
            (_estimator("boosted", settings), training)
            for training, settings in fit_specs
        ]
    )


def _estimator(kind: ModelKind, settings: Mapping[str, Any]) -> Estimator:
    learner = LEARNERS[kind]
    return learner.estimator(**{**learner.settings, **settings})


def train(
    training: TrainingSet,
    kind: ModelKind,
    threshold: Threshold | None = None,
    **settings: Any,
) -> Classifier:
    """Fit a classifier and choose its threshold.

    ``threshold`` is a number, ``"base_rate"`` for the mean training label, or ``"best_f1"`` for
    the threshold with the highest training F1. It defaults to the base rate for logistic
    regression and 0.5 for tree models.
    """
    if kind not in LEARNERS:
        raise ValueError(f"kind must be one of {list(LEARNERS)}, not {kind!r}")
    classifier = Classifier(kind, None, training.encoding, training.classes)
    if not training.size.n:
        log.warning("There are no training rows, so no %s model is fitted", kind)
        return classifier
    classifier = replace(classifier, model=fit_model(training, kind, **settings))
    if threshold is None:
        threshold = LEARNERS[kind].threshold
    if threshold not in ("base_rate", "best_f1"):
        return replace(classifier, threshold=float(threshold))
    if threshold == "base_rate":
        return replace(classifier, threshold=training.size.positive_rate)
    # The best-F1 threshold is inclusive but Classifier uses a strict >, so use the next lower float.
    best = best_f1_threshold(classifier.labelled_scores(training.rows)).first()
    return replace(classifier, threshold=nextafter(best.threshold, -inf))


def score_with_classifiers(
    classifiers: Mapping[str, Classifier], encoded_df: DataFrame
) -> DataFrame:
    """Score the rows with every classifier in one scan. ``model`` holds the classifier's name."""
    result_cols = [f"_result_{i}" for i in range(len(classifiers))]
    for result_col, (name, classifier) in zip(result_cols, classifiers.items()):
        result_struct = F.struct(F.lit(name).alias("model"), *OUTPUTS)
        encoded_df = (
            classifier.score(encoded_df)
            .withColumn(result_col, result_struct)
            .drop(*OUTPUTS)
        )
    return encoded_df.select("*", F.inline(F.array(*result_cols))).drop(*result_cols)


def evaluate(classifiers: Mapping[str, Classifier], test: DataFrame) -> DataFrame:
    """Return one row per classifier with ``model``, ``threshold`` and its test set metrics."""
    predictions_df = score_with_classifiers(classifiers, test)
    scored_df = checkpoint_df(
        predictions_df.selectExpr(
            "model", "label", "probability AS score", "prediction"
        )
    )
    thresholds = [
        (name, classifier.threshold) for name, classifier in classifiers.items()
    ]
    models_df = create_local_df(
        test.sparkSession, thresholds, "model string, threshold double"
    )
    report_df = performance_report(scored_df.filter("score IS NOT NULL"), ["model"])
    return models_df.join(report_df, "model", "left").fillna(
        0, ["n", *CONFUSION_CONDITIONS]
    )
