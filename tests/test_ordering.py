import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tallyfit.operators.ordering import (
    estimate_slice_boundaries,
    with_row_number,
    with_running_totals,
)
from tallyfit.sources.tables import create_local_df
from tests.support import assert_same_rows, max_task_row_fraction, session_settings

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cuts", [[], [-100.0], [-2.0, 0.0, 0.5, 3.0, 99.0]])
def test_running_totals_are_independent_of_slice_boundaries(spark, cuts, descending):
    rng = random.Random(3)
    rows, expected = [], []
    for group in ["a", "", None]:
        values = sorted(map(float, rng.sample(range(-5, 9), 9)), reverse=descending)
        counts = [rng.randrange(4) for _ in values]
        group_rows = [(group, value, count) for value, count in zip(values, counts)]
        rows += group_rows
        expected += [
            (*row, total, sum(counts))
            for row, total in zip(group_rows, accumulate(counts))
        ]
    df = create_local_df(spark, rows, "g string, v double, c bigint").repartition(3)
    assert_same_rows(
        with_running_totals(df, ["g"], "v", ["c"], cuts, descending).collect(), expected
    )


@pytest.mark.parametrize(
    ("group", "value"),
    [("'hot'", "0.5 + id * 1e-15"), ("id", "0.5D")],
    ids=["one group of crowded values", "many groups with one value"],
)
def test_running_totals_avoid_partition_skew(spark, group, value):
    df = spark.range(40_000).selectExpr(f"{group} AS g", f"{value} AS v", "1L AS c")
    with session_settings(spark, NO_COALESCING_CONF):
        totals_df = with_running_totals(
            df, ["g"], "v", ["c"], estimate_slice_boundaries(df, "v")
        )
        assert max_task_row_fraction(totals_df) < 0.3


def test_boundaries_are_balanced_for_many_slices_and_skewed_partitions(spark):
    df = spark.range(10_000, numPartitions=7).union(
        spark.range(10_000, 10**6, numPartitions=50)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        boundaries = estimate_slice_boundaries(df, "id")
    max_width = max(b - a for a, b in pairwise([0, *boundaries, 10**6]))
    assert len(boundaries) == 499 and max_width < 2 * 10**6 / 500


@pytest.mark.parametrize("by", [[], ["g"]])
def test_rows_are_numbered_across_partitions(spark, by):
    rows = [(["hot", "hot", "b", None][i % 4], i % 7, str(i)) for i in range(400)]
    expected, group_counts = [], {}
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group = row[0] if by else "all"
        group_counts[group] = group_counts.get(group, 0) + 1
        expected.append((*row, group_counts[group]))
    df = create_local_df(spark, rows, "g string, n int, text string")
    with session_settings(spark, NO_COALESCING_CONF):
        numbered_df = with_row_number(df, by, [F.desc("n"), "text"], "place", start=1)
        assert_same_rows(numbered_df.collect(), expected)


def test_global_row_number_uses_broadcast_join_to_avoid_reshuffle(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = with_row_number(spark.range(500), [], ["id"], "place")
        plan = numbered_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(numbered_df.collect()) == [(i, i) for i in range(500)]
    assert "BroadcastHashJoin" in plan
