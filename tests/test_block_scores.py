import pytest
from pyspark.sql import functions as F

from tallyfit.operators import block_scores, blocks, training
from tallyfit.operators.examples import prepare_dataset
from tests.test_boosting import PROBLEM, make_records

GRIDS = {
    "boosted": {"maxDepth": (1, 2), "maxIter": (1, 3)},
    "logistic": {"regParam": (0.01, 2.0), "elasticNetParam": (0.5,), "maxIter": (2,)},
}


@pytest.fixture(scope="module")
def rows(spark):
    with prepare_dataset(make_records(spark, 6_000), PROBLEM).training() as train_data:
        yield train_data


@pytest.fixture(scope="module")
def trees(rows):
    return training.train(rows, "boosted", maxIter=3, maxDepth=4)


@pytest.mark.parametrize("kept", ["label = 1", "false"])
def test_roc_auc_is_none_when_a_class_is_missing(rows, trees, kept):
    assert block_scores.compute_roc_auc_per_model(
        [trees], rows.plain.filter(kept), 0
    ) == [None]


@pytest.mark.parametrize("number", [3.0, 0.1, 2.0**24 + 1, 1e300, 1e-300])
def test_chunk_round_trip_preserves_numeric_precision(rows, number):
    df = rows.plain.limit(3).withColumn("x", F.lit(number))
    [(_, numeric_values, _)] = blocks.read(
        blocks.pieces(df, rows.encoding, F.lit(0))
    ).collect()
    assert numeric_values[0].tolist() == [number] * 3


def assert_same_trees(model, expected):
    assert model.getMaxIter() == expected.getMaxIter()
    assert (
        model.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
