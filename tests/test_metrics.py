from math import nan

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tallyfit.operators import curves, metrics, thresholds
from tallyfit.operators.areas import approximate_auc
from tallyfit.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    reference_pr_curve,
    reference_pr_auc,
    reference_roc_auc,
)

SCHEMA = "score double, label double, prediction double"


def make_scored_df(spark, scores, labels):
    rows = [
        (score, float(label), float(score > 0.5))
        for score, label in zip(scores, labels)
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def hard_cases() -> pd.DataFrame:
    """Return labeled score distributions that equal-width binning handles poorly."""
    rng = np.random.default_rng(11)
    n = 30_000
    rank = np.arange(n)
    noisy_labels = (rng.random(n) < rank / n).astype(float)
    tied_scores = np.where(rng.random(n) < 0.6, 0.777, rank / n)
    cases = {
        "crowded": (0.5 + rank * 1e-14, noisy_labels),
        "rare positives": (rank / n, np.isin(rank, [5, n - 2, n - 3, n - 9, n - 14])),
        "heavy tie": (tied_scores, (tied_scores == 0.777) & (noisy_labels == 1)),
        "long tails": (np.sinh((rank - n / 2) / 100), noisy_labels),
        "just too many": (rank % 1001, noisy_labels),
        "few enough": (rank % 1000, noisy_labels),
    }
    frames = [
        pd.DataFrame({"model": name, "score": 1.0 * score, "label": 1.0 * label})
        for name, (score, label) in cases.items()
    ]
    return pd.concat(frames, ignore_index=True)


def test_metrics_match_hand_computed_values(spark):
    scores = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.2, 0.1]
    scored_df = make_scored_df(spark, scores, [1, 1, 0, 1, 0, 0, 1, 0, 0, 0])
    expected_aucs = 0.8125, 0.792262, 0.708333, 0.575
    assert tuple(metrics.performance_report(scored_df).first()) == pytest.approx(
        (10, 4, 2, 1, 3, *expected_aucs, 0.7, 0.7, 0.7, 0.7, 0.25, 0.75), abs=1e-6
    )
    assert_same_rows(
        metrics.rates_by_class(scored_df).collect(),
        [(0.0, 6, 0.8, 2 / 3, 8 / 11, 0.25), (1.0, 4, 0.6, 0.75, 2 / 3, 1 / 3)],
    )
    assert_same_rows(
        thresholds.compare_threshold_policies(scored_df).collect(),
        [
            ("half", 0.5, 4, 2, 1, 3, 2 / 3),
            ("base_rate", 0.4, 4, 2, 1, 3, 2 / 3),
            ("best_f1", 0.3, 3, 3, 0, 4, 8 / 11),
        ],
    )


def test_auc_matches_spark_ml(spark):
    rng = np.random.default_rng(2)
    scores = rng.random(800).round(2)
    scored_df = make_scored_df(spark, scores, rng.random(800) < scores)
    report = metrics.performance_report(scored_df).first()
    for prefix, score_col in {"": "score", "hard_": "prediction"}.items():
        for name, metric in {
            "auc_roc": "areaUnderROC",
            "auc_pr": "areaUnderPR",
        }.items():
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=score_col, metricName=metric, numBins=0
            )
            assert report[prefix + name] == pytest.approx(
                evaluator.evaluate(scored_df), abs=1e-12
            )


def test_filter_valid_predictions_accepts_custom_column_names(spark):
    rows = [
        (1, 0.5, 0),
        (-1, 0.5, 0),
        (None, 0.5, 0),
        (1, nan, 0),
        (1, None, 0),
        (0, 0.5, 2),
    ]
    df = create_local_df(spark, rows, "truth int, p double, guess int")
    valid_df = metrics.filter_valid_predictions(
        df, label="truth", score="p", prediction="guess"
    )
    assert_same_rows(
        valid_df.select("label", "score", "prediction").collect(), rows[:1]
    )


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    scored_df = make_scored_df(spark, [0.9, 0.7, 0.5, 0.3], [1, 0, 0, 1])
    assert tuple(thresholds.best_f1_threshold(scored_df).first()) == (0.9, 2 / 3)


def test_report_has_zero_counts_for_empty_input(spark):
    report = metrics.performance_report(make_scored_df(spark, [], [])).first()
    assert tuple(report) == (0, 0, 0, 0, 0, *[None] * 10)


def test_approximate_auc_is_within_tolerance_on_edge_cases(spark, hard_cases):
    scored_df = spark.createDataFrame(pa.table(hard_cases))
    actual = {row.model: row for row in approximate_auc(scored_df, ["model"]).collect()}
    for model, rows in hard_cases.groupby("model"):
        assert (actual[model].n, actual[model].positives) == (
            len(rows),
            rows.label.sum(),
        )
        assert actual[model].auc_roc == pytest.approx(
            reference_roc_auc(rows.label, rows.score), abs=0.001
        )
        assert actual[model].auc_pr == pytest.approx(
            reference_pr_auc(rows.label, rows.score), abs=0.007
        )


def test_downsampled_f1_curve_bounds_size_and_gaps_and_preserves_peak(
    spark, hard_cases
):
    scored_df = spark.createDataFrame(pa.table(hard_cases))
    downsampled_pdf = curves.downsampled_f1_curve(scored_df, ["model"]).toPandas()
    for model, rows in hard_cases.groupby("model"):
        full_curve = reference_pr_curve(rows.label, rows.score)
        actual = downsampled_pdf[downsampled_pdf.model == model].sort_values(
            "threshold", ascending=False
        )
        expected = full_curve[full_curve.threshold.isin(actual.threshold)]
        np.testing.assert_allclose(actual.f_measure, expected.f1)
        assert (
            len(expected) == len(full_curve)
            if len(full_curve) <= 1000
            else 500 <= len(expected) <= 1500
        )
        assert np.diff([0, *expected.index, len(full_curve)]).max() <= np.ceil(
            len(full_curve) / 1000
        )
        assert actual.f_measure.max() >= full_curve.f1.max() - 0.004
