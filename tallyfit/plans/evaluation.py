"""Jobs that evaluate classifiers from their logged predictions.

A row of ``prediction_log`` is *valid* if its score is finite and its label and prediction are each
0 or 1. Rows are not deduplicated, and model names are matched exactly.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.dates import utc_week_start
from tallyfit.operators import areas, curves, metrics, thresholds
from tallyfit.plans import census

PER_MODEL = ["model_name"]


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion counts, exact ROC and PR AUC, and rates."""
    return metrics.performance_report(_valid(spark, data_dir), PER_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's rows by actual and predicted class."""
    return metrics.build_confusion_matrix(_valid(spark, data_dir), PER_MODEL)


def class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's precision, recall, F1 and false positive rate for both classes."""
    return metrics.rates_by_class(_valid(spark, data_dir), PER_MODEL)


def binned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's ROC and PR AUC, for logs that are too large to rank cheaply."""
    return areas.approximate_auc(_valid(spark, data_dir), PER_MODEL)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each classifier's exact ROC and precision-recall curves."""
    return curves.roc_pr_points(_valid(spark, data_dir), PER_MODEL)


def f_measure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's F1 using every distinct score as a threshold."""
    return curves.f1_curve(_valid(spark, data_dir), PER_MODEL)


def binned_f_measure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each F1 curve to at most 1,500 points, preserving its maximum to within 0.004."""
    return curves.downsampled_f1_curve(_valid(spark, data_dir), PER_MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest F1 for each classifier."""
    return thresholds.best_f1_threshold(_valid(spark, data_dir), PER_MODEL)


def compare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's metrics at the 0.5, base-rate and best-F1 thresholds."""
    return thresholds.compare_threshold_policies(_valid(spark, data_dir), PER_MODEL)


def base_rate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify every row with a finite score, using its classifier's base rate as the threshold."""
    predictions_df = census.table(spark, data_dir, "prediction_log")
    reclassified_df = thresholds.reclassify_at_base_rate(predictions_df, PER_MODEL)
    return reclassified_df.select(
        "record_id", "model_name", "score", "threshold", "new_prediction"
    )


def metrics_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's rates, accuracy and ROC AUC per occupation, for error analysis.

    Predictions with no matching record are grouped under a null occupation.
    """
    occupations_df = (
        census.read_arrivals(spark, data_dir)
        .select("record_id", "occupation")
        .distinct()
    )
    return metrics.segment_report(
        _valid(spark, data_dir), occupations_df, "record_id", PER_MODEL
    )


def weekly_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifiers by ROC AUC for each UTC week in which they have predictions."""
    scored_df = _valid(spark, data_dir).withColumn(
        "week_start", utc_week_start("scored_at")
    )
    return metrics.rank_models(scored_df, "model_name", within=["week_start"])


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_predictions(
        census.table(spark, data_dir, "prediction_log")
    )
