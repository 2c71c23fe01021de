import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tallyfit.operators import logistic, training
from tallyfit.operators.encoding import FeatureColumns
from tallyfit.operators.examples import ProblemSpec, prepare_dataset
from tests.test_boosting import PROBLEM, make_records


@pytest.fixture(scope="module")
def rows(spark):
    with prepare_dataset(make_records(spark, 6_000), PROBLEM).training() as train_data:
        yield train_data


def force_block_training(monkeypatch):
    monkeypatch.setattr(training, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(logistic, "MIN_TASK_ROWS", 2_000)
    monkeypatch.setattr(logistic, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(LogisticRegression, "fit", None)


@pytest.mark.parametrize(
    "features", [FeatureColumns(("side",)), FeatureColumns(numeric=("x", "flat"))]
)
def test_block_training_supports_categorical_only_or_numeric_only_features(
    spark, features, monkeypatch
):
    with prepare_dataset(
        make_records(spark, 500), ProblemSpec("id", features, PROBLEM.target)
    ).training() as train_data:
        expected = training.train(train_data, "logistic", maxIter=2)
        force_block_training(monkeypatch)
        actual = training.train(train_data, "logistic", maxIter=2)
        scores = [
            clf.score(train_data.rows).select("probability").toPandas()
            for clf in (actual, expected)
        ]
    np.testing.assert_allclose(*scores, rtol=0, atol=1e-10)
