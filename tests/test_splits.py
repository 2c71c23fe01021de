from hashlib import md5

import pytest

from tallyfit.operators.splits import (
    assign_fold,
    is_training_row,
    with_keyed_split,
    with_row_key,
)
from tallyfit.plans import features
from tallyfit.sources.tables import create_local_df
from tests.support import assert_same_rows, column


def test_keyed_split_depends_only_on_key(spark):
    keys = [-(2**63), -1, 0, 1, 2**63 - 1, *range(50, 90)]
    buckets = [int(md5(f"9:{key}".encode()).hexdigest()[:8], 16) % 100 for key in keys]
    expected = [(k, b, "train" if b < 40 else "test") for k, b in zip(keys, buckets)]
    df = create_local_df(spark, zip(keys), "id bigint").repartition(5)
    assert_same_rows(
        with_keyed_split(df, "id", train_percent=40, seed=9).collect(), expected
    )


def test_row_keys_are_unique_for_duplicates_and_independent_of_order_and_partitioning(
    spark,
):
    rows = [("copy", 1.0)] * 50 + [
        (None, None),
        *((str(i), float(i % 3)) for i in range(50)),
    ]
    dfs = [
        create_local_df(spark, rows[::step], "a string, b double") for step in (1, -1)
    ]
    first, second = (
        with_row_key(df.repartition(n)).collect() for df, n in zip(dfs, (1, 5))
    )
    assert sorted(row.row_id for row in first) == list(range(len(rows)))
    assert_same_rows(first, second)


def test_folds_divide_the_training_rows_evenly(spark):
    train_df = spark.range(30_000).filter(is_training_row("id"))
    fold_sizes = column(train_df.groupBy(assign_fold("id", 3)).count().select("count"))
    assert fold_sizes == pytest.approx([7_000] * 3, rel=0.05)
