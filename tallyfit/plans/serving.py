"""Batch inference jobs that score newly arrived records with saved classifiers.

Duplicate records are scored once. Records with a missing numeric feature are excluded, and
``scoring.set_aside_count`` reads the excluded count from the result.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators.examples import prepare_dataset
from tallyfit.operators.explain import compute_stored_importances
from tallyfit.operators.export import to_store
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.metrics import performance_report, filter_valid_predictions
from tallyfit.operators.scoring import (
    StoredScorer,
    count_unscorable,
    with_set_aside_count,
)
from tallyfit.operators.training import LEARNERS, ModelKind, train
from tallyfit.plans import census
from tallyfit.session import run_concurrently
from tallyfit.sources.model_store import ModelStore
from tallyfit.sources.workspace import new_scratch_folder, checkpoint_df


def score_saved_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and predicted class per new record and saved logistic model."""
    return _score_with_saved_models(spark, data_dir, "logistic")


def score_saved_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and predicted class per new record and saved boosted-tree model."""
    return _score_with_saved_models(spark, data_dir, "boosted")


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and predicted class per new record and saved random forest."""
    return _score_with_saved_models(spark, data_dir, "forest")


def saved_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the saved tree models from their stored splits."""
    return compute_stored_importances(ModelStore.read(spark, data_dir).nodes)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the new records that have a known income label.

    Label 1 is the positive class saved with the model, defaulting to high income.
    """
    store = ModelStore.read(spark, data_dir)
    labelled_df = census.read_arrivals(spark, data_dir).filter(
        census.INCOME_TARGET.is_known()
    )
    # Include income in the key struct to avoid joining the scores back to the records.
    records = labelled_df.withColumn("answer", F.struct("record_id", "income"))
    positive_classes = store.models.select("model_id", "positive_class")
    scored_df = join_lookup(
        _score_with_all_models(records, store, "answer"), positive_classes, ["model_id"]
    )
    positive_class = F.coalesce("positive_class", F.lit(census.HIGH_INCOME))
    label = (F.col("answer.income") == positive_class).cast("double").alias("label")
    # Different leaves can sum to the same score. Round so floating-point error cannot break ties.
    score = F.round("probability", 12).alias("score")
    predictions = checkpoint_df(
        scored_df.select("model_id", "kind", label, score, "prediction")
    )
    report = performance_report(
        filter_valid_predictions(predictions), ["model_id", "kind"]
    )
    return _with_excluded_count(report, "model_id", labelled_df)


def train_save_score_new(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a logistic model, save it to ``folder``, then reload it and score the new records.

    Training and scoring share only the directory, so they can run days apart.
    """
    folder = folder or new_scratch_folder(spark, "model")
    store = train_and_save(census.records(spark, data_dir), ["logistic"], folder)
    return score_arrivals(
        census.read_arrivals(spark, data_dir), store, "logistic"
    ).drop("model_id")


def retrain_saved_models(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train all three model kinds, save them to ``folder``, and score the new records with each."""
    folder = folder or new_scratch_folder(spark, "models")
    store = train_and_save(census.records(spark, data_dir), list(LEARNERS), folder)
    arrivals = census.read_arrivals(spark, data_dir)
    return _with_excluded_count(
        _score_with_all_models(arrivals, store, "record_id"), "record_id", arrivals
    )


def train_and_save(
    records: DataFrame, kinds: Sequence[ModelKind], folder: str
) -> ModelStore:
    """Fit and save income classifiers, with model IDs starting at 1, and return the reloaded store.

    If there are no training rows, save nothing and return an empty store. If ``folder`` already
    contains models in that case, raise ``ValueError`` so they are not mistaken for new ones.
    """
    spark = records.sparkSession
    with prepare_dataset(
        records, census.INCOME_PROBLEM, fit_on="train"
    ).training() as training:
        classifiers = run_concurrently(
            spark, [partial(train, training, kind) for kind in kinds]
        )
    store = to_store(spark, dict(enumerate(classifiers, start=1)))
    if training.size.n:
        store.save(folder)
        return ModelStore.load(spark, folder)
    if ModelStore.exists(spark, folder):
        raise ValueError(
            f"There are no training rows, so the models in {folder} stay in place"
        )
    return store


def score_arrivals(
    arrivals: DataFrame, store: ModelStore, kind: ModelKind
) -> DataFrame:
    """Score census records keyed by ``record_id`` with the stored models of the given kind."""
    scored_df = StoredScorer(store, kind, census.FEATURES).score(arrivals, "record_id")
    return _with_excluded_count(scored_df, "record_id", arrivals)


def _with_excluded_count(
    result_df: DataFrame, column: str, arrivals: DataFrame
) -> DataFrame:
    excluded_count = count_unscorable(arrivals, "record_id", census.FEATURES)
    return with_set_aside_count(result_df, column, excluded_count)


def _score_with_saved_models(
    spark: SparkSession, data_dir: str, kind: ModelKind
) -> DataFrame:
    store = ModelStore.read(spark, data_dir)
    return score_arrivals(census.read_arrivals(spark, data_dir), store, kind).drop(
        "threshold"
    )


def _score_with_all_models(
    records: DataFrame, store: ModelStore, key: str
) -> DataFrame:
    scorers = [StoredScorer(store, kind, census.FEATURES) for kind in LEARNERS]
    scored_dfs = [
        s.score(records, key).withColumn("kind", F.lit(s.kind)) for s in scorers
    ]
    return reduce(DataFrame.unionByName, scored_dfs)
