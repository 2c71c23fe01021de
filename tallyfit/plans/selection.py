"""Tune income classifiers with two-fold cross-validation and explain the best models.

Logistic regression has 18 candidates and gradient-boosted trees (GBT) have four
(``tuning.DEFAULT_GRIDS``). The candidate with the highest mean ROC AUC is refitted on the full
training set. The test set is not used for model selection.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators import explain
from tallyfit.operators.examples import PreparedDataset
from tallyfit.operators.training import ModelKind, score_with_classifiers
from tallyfit.operators.tuning import (
    Candidate,
    Tuned,
    best_candidate,
    cross_validate,
    tune,
)
from tallyfit.plans import census
from tallyfit.plans.modelling import held_out_report
from tallyfit.session import run_concurrently
from tallyfit.sources.tables import create_local_df

TUNED_KINDS = {"lr_tuned": "logistic", "gbt_tuned": "boosted"}
# Output column name and type for each tuned hyperparameter.
SETTING_COLUMNS = {
    "regParam": ("reg_param", "double"),
    "elasticNetParam": ("elastic_net", "double"),
    "maxDepth": ("max_depth", "int"),
    "maxIter": ("max_iter", "int"),
}


def lr_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for all logistic candidates, flagging the best one."""
    return _cross_validate_grid(spark, data_dir, "logistic")


def gbt_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for all GBT candidates, flagging the best one."""
    return _cross_validate_grid(spark, data_dir, "boosted")


def lr_tune_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logistic model's hyperparameters and all test set metrics."""
    return _best_model_report(*_tune(spark, data_dir, "logistic"))


def gbt_tune_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best GBT model's hyperparameters and all test set metrics."""
    return _best_model_report(*_tune(spark, data_dir, "boosted"))


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned logistic model's intercept and signed coefficients by name, highest first."""
    _, tuned = _tune(spark, data_dir, "logistic")
    return explain.get_coefficients(spark, tuned.classifier)


def gbt_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned GBT model's feature importances, highest first."""
    _, tuned = _tune(spark, data_dir, "boosted")
    return explain.importances(spark, tuned.classifier)


def tuned_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and prediction from both tuned models for each test row."""
    dataset = census.load_income_examples(spark, data_dir)
    with dataset.training() as training:
        grid_searches = [partial(tune, training, kind) for kind in TUNED_KINDS.values()]
        best_classifiers = [
            tuned.classifier for tuned in run_concurrently(spark, grid_searches)
        ]
    scored_df = score_with_classifiers(
        dict(zip(TUNED_KINDS, best_classifiers)), dataset.test()
    )
    return scored_df.select(
        "model", "row_id", "label", "probability", "threshold", "prediction"
    )


def build_candidate_table(
    spark: SparkSession, candidates: list[Candidate]
) -> DataFrame:
    """Build one row per candidate: hyperparameters, per-fold AUC, ``mean_auc`` and ``is_best``."""
    best = best_candidate(candidates)
    schema_fields = [
        *(" ".join(SETTING_COLUMNS[name]) for name in best.settings),
        *(f"auc_fold_{fold + 1} double" for fold in range(len(best.areas))),
        "mean_auc double",
        "is_best boolean",
    ]
    rows = [
        (*c.settings.values(), *c.areas, c.mean_area, c is best) for c in candidates
    ]
    return create_local_df(spark, rows, ", ".join(schema_fields))


def _cross_validate_grid(
    spark: SparkSession, data_dir: str, kind: ModelKind
) -> DataFrame:
    with census.load_income_examples(spark, data_dir).training() as training:
        return build_candidate_table(spark, cross_validate(training, kind))


def _tune(
    spark: SparkSession, data_dir: str, kind: ModelKind
) -> tuple[PreparedDataset, Tuned]:
    dataset = census.load_income_examples(spark, data_dir)
    with dataset.training() as training:
        return dataset, tune(training, kind)


def _best_model_report(dataset: PreparedDataset, tuned: Tuned) -> DataFrame:
    param_cols = [
        F.lit(v).alias(SETTING_COLUMNS[name][0]) for name, v in tuned.settings.items()
    ]
    return held_out_report(dataset, tuned.classifier).select(*param_cols, "*")
