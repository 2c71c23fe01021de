from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyfit.operators import examples, training
from tallyfit.operators.encoding import FeatureColumns
from tallyfit.operators.examples import prepare_dataset
from tests.test_boosting import PROBLEM, make_records


def force_large_table_path(monkeypatch):
    monkeypatch.setattr(examples, "MIN_PLAIN_ROWS", 0)
    monkeypatch.setattr(training, "MIN_PLAIN_ROWS", 0)
    monkeypatch.setattr(training, "MIN_BINNED_ROWS", 0)


@pytest.mark.parametrize(
    "features",
    [PROBLEM.features, FeatureColumns(("side",)), FeatureColumns(numeric=("few",))],
)
def test_large_table_path_produces_same_vectors_and_forest(
    spark, features, monkeypatch
):
    monkeypatch.setattr(examples, "_partitions", lambda rows: 3)
    dataset = prepare_dataset(
        make_records(spark, 900), replace(PROBLEM, features=features), fit_on="all"
    )

    def fit_and_snapshot():
        with dataset.training() as train_data:
            forest = training.fit_model(train_data, "forest", numTrees=5)
            partitioned_rows = train_data.rows.select(
                "*", F.spark_partition_id()
            ).collect()
            return (
                [
                    (key, label, vector.toArray().tolist(), partition_id)
                    for key, label, vector, partition_id in partitioned_rows
                ],
                train_data.rows.schema["features"].metadata,
                forest.toDebugString.splitlines()[1:],
                forest.featureImportances,
            )

    expected = fit_and_snapshot()
    force_large_table_path(monkeypatch)
    assert fit_and_snapshot() == expected


def test_all_learners_share_one_scan_of_a_large_table(spark, monkeypatch):
    force_large_table_path(monkeypatch)
    df = make_records(spark, 200)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    dataset = replace(
        prepare_dataset(df, PROBLEM), source=df.mapInArrow(count_rows, df.schema)
    )
    with dataset.training() as train_data:
        training.fit_model(train_data, "forest", numTrees=2)
        for model_type in ("logistic", "boosted"):
            training.fit_model(train_data, model_type, maxIter=1)
    assert rows_read.value == 200
