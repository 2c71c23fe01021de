"""Assertion helpers and simple, unoptimized reference implementations."""

from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, including row order if ``ordered``."""
    table = actual.toArrow()
    assert [(f.name, _normalize_type(f.type)) for f in table.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(table), _to_tuples(expected), ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, within a floating-point tolerance for doubles."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))


@cache
def result_of(spark: SparkSession, data_dir: str, job) -> pd.DataFrame:
    """Return a job's output, sorted by ``row_id`` if present. Cached per job and data directory."""
    result_pdf = job(spark, data_dir).toPandas()
    return result_pdf.sort_values("row_id") if "row_id" in result_pdf else result_pdf


def column(df: DataFrame) -> list:
    """Collect the first column as a list."""
    return [row[0] for row in df.collect()]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def max_task_row_fraction(df: DataFrame) -> float:
    """Measure skew as the fraction of rows produced by the largest task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def reference_roc_auc(labels, scores) -> float:
    """Compute ROC AUC from the rank sum of the positives, using average ranks for ties."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def reference_pr_curve(labels, scores) -> pd.DataFrame:
    """Compute recall, precision and F1 of "score >= threshold" per distinct score, descending."""
    by_score = pd.Series(np.asarray(labels)).groupby(np.asarray(scores))
    cumulative = by_score.agg(["sum", "size"]).iloc[::-1].cumsum()
    tp = cumulative["sum"]
    predicted = cumulative["size"]
    positives = np.sum(labels)
    f1 = 2 * tp / (predicted + positives)
    curve = pd.DataFrame(
        {"recall": tp / positives, "precision": tp / predicted, "f1": f1}
    )
    return curve.reset_index(names="threshold")


def reference_pr_auc(labels, scores) -> float:
    curve = reference_pr_curve(labels, scores)
    return np.trapezoid([curve.precision[0], *curve.precision], [0, *curve.recall])


def reference_metrics(scored_pdf: pd.DataFrame) -> dict[str, float]:
    """Compute classification metrics from the label, probability and prediction columns."""
    label = scored_pdf.label
    score = scored_pdf.probability
    prediction = scored_pdf.prediction
    confusion_counts = np.bincount((2 * label + prediction).astype(int), minlength=4)
    return dict(zip(["tn", "fp", "fn", "tp"], confusion_counts)) | {
        "auc_roc": reference_roc_auc(label, score),
        "auc_pr": reference_pr_auc(label, score),
        "hard_auc_roc": reference_roc_auc(label, prediction),
        "hard_auc_pr": reference_pr_auc(label, prediction),
        "accuracy": (label == prediction).mean(),
    }


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def log_loss(labels, margins) -> float:
    return float(np.mean(np.logaddexp(0, np.where(labels == 1, -margins, margins))))


def _normalize_type(data_type: pa.DataType):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _with_tolerance(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-10, abs=1e-12, nan_ok=True)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error rarely affects row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.12e}" for value in row if isinstance(value, float)
    ]
