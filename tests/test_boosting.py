from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tallyfit.operators import boosting, examples, explain, training
from tallyfit.operators.encoding import FeatureColumns
from tallyfit.operators.examples import ProblemSpec, prepare_dataset
from tallyfit.operators.labels import Target

PROBLEM = ProblemSpec(
    "id",
    FeatureColumns(("code", "side"), ("x", "few", "flat")),
    Target("y", positive="true"),
    100,
)


def make_records(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id",
        "string(pmod(hash(id), 300)) AS code",
        "string(id % 3) AS side",
        "hash(id, 1) / 1e9 AS x",
        "double(id % 5) AS few",
        "7D AS flat",
        "string(x * (few - 1) + id % 3 + IF(code = '7', 9, 0) > hash(id, 2) / 3e8) AS y",
    )


@pytest.fixture(scope="module")
def rows(spark):
    with prepare_dataset(make_records(spark, 45_000), PROBLEM).training() as train_data:
        yield train_data


def force_block_training(monkeypatch):
    monkeypatch.setattr(training, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 10_000)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 8_000)
    monkeypatch.setattr(boosting, "MAX_PENDING_LEVELS", 8)
    monkeypatch.setattr(boosting, "MAX_UPDATES", 2)
    monkeypatch.setattr(GBTClassifier, "fit", None)


def test_block_training_matches_spark_ml(spark, rows, monkeypatch):
    expected = training.train(rows, "boosted", maxIter=6, maxDepth=4)
    force_block_training(monkeypatch)
    actual = training.train(rows, "boosted", maxIter=6, maxDepth=4)
    nodes = [explain.get_tree_nodes(spark, clf).collect() for clf in (actual, expected)]
    for actual_node, expected_node in zip(*nodes, strict=True):
        assert tuple(actual_node) == pytest.approx(tuple(expected_node), abs=1e-10)
    importances = [clf.model.featureImportances.toArray() for clf in (actual, expected)]
    np.testing.assert_allclose(*importances, atol=1e-10)
    scores = [
        clf.score(rows.rows).select("probability").toPandas()
        for clf in (actual, expected)
    ]
    np.testing.assert_allclose(*scores, atol=1e-10)


def test_block_training_is_independent_of_parallelism(spark, rows, monkeypatch):
    force_block_training(monkeypatch)
    tree_dumps = []
    for cores in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = training.fit_model(rows, "boosted", maxIter=2, maxDepth=2)
        tree_dumps.append(model.toDebugString.splitlines()[1:])
    assert tree_dumps[0] == tree_dumps[1]


def test_single_class_data_produces_root_only_trees(spark, monkeypatch):
    force_block_training(monkeypatch)
    with prepare_dataset(
        make_records(spark, 50).where("y = 'true'"), PROBLEM
    ).training() as train_data:
        assert training.fit_model(train_data, "boosted", maxIter=2).totalNumNodes == 2


def test_unsupported_params_fall_back_to_spark_ml():
    assert boosting.supports(GBTClassifier(**training.LEARNERS["boosted"].settings))
    assert not boosting.supports(GBTClassifier(subsamplingRate=0.9))


def track_calls(calls, function):
    return lambda *args: calls.append(1) or function(*args)


def test_speculative_root_split_saves_a_pass_without_changing_trees(rows, monkeypatch):
    force_block_training(monkeypatch)
    passes, tree_dumps = [], []
    monkeypatch.setattr(boosting, "_tally", track_calls(passes, boosting._tally))
    for sample_size in (1, rows.size.n):
        passes.clear()
        monkeypatch.setattr(boosting, "GUESS_ROWS", sample_size)
        model = training.fit_model(rows, "boosted", maxIter=4, maxDepth=2)
        tree_dumps.append(model.toDebugString.splitlines()[1:])
    assert tree_dumps[0] == tree_dumps[1]
    assert len(passes) == 5


def test_large_table_boosting_skips_vector_assembly(spark, monkeypatch):
    force_block_training(monkeypatch)
    monkeypatch.setattr(examples, "MIN_PLAIN_ROWS", 0)
    with prepare_dataset(make_records(spark, 200), PROBLEM).training() as train_data:
        assert train_data.plain.storageLevel.useMemory
        without_vectors = replace(train_data, rows=train_data.rows.drop("features"))
        assert (
            training.fit_model(without_vectors, "boosted", maxIter=1).totalNumNodes > 1
        )
    assert not train_data.plain.storageLevel.useMemory


@pytest.mark.parametrize("key", ["id", "'person ' || id"])
def test_split_thresholds_are_computed_from_chunks_only(spark, key, monkeypatch):
    df = make_records(spark, 12_000).withColumn("id", F.expr(key))
    with prepare_dataset(df, PROBLEM).training() as train_data:
        expected = training.train(train_data, "boosted", maxIter=1, maxDepth=2)
        force_block_training(monkeypatch)
        id_only_data = replace(train_data, plain=train_data.plain.select("id"))
        actual = training.train(id_only_data, "boosted", maxIter=1, maxDepth=2)
    splits = [
        explain.get_tree_nodes(spark, clf).select("idx", "cut")
        for clf in (actual, expected)
    ]
    assert splits[0].collect() == splits[1].collect()
