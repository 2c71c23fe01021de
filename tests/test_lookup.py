import pytest

from tallyfit.operators.lookup import join_lookup
from tallyfit.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    max_task_row_fraction,
    session_settings,
)

ROWS = [
    (i, ["hot", "hot", "hot", "a", None, "missing"][i % 6], i % 2) for i in range(120)
]
LOOKUP_ROWS = [
    ("hot", 0, 1),
    ("hot", 1, 2),
    ("hot", 1, 3),
    ("a", 1, 4),
    (None, 0, 5),
    ("unused", 0, 6),
]
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(("limit", "shuffled"), [(10**6, False), (10, True)])
def test_broadcast_and_shuffle_joins_return_same_rows(spark, how, limit, shuffled):
    unmatched = [None] if how == "left" else []
    expected = [
        (*row, value)
        for row in ROWS
        for value in [entry[2] for entry in LOOKUP_ROWS if entry[:2] == row[1:]]
        or unmatched
    ]
    df = create_local_df(spark, ROWS, "id int, k string, j int")
    lookup_df = create_local_df(spark, LOOKUP_ROWS, "k string, j int, value int")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_lookup(
            df, lookup_df, ["k", "j"], how, max_broadcast_bytes=limit
        )
        assert_same_rows(joined_df.collect(), expected)
        assert ("hashpartitioning" in get_executed_plan(joined_df)) == shuffled


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
def test_duplicate_hot_key_rows_do_not_cause_partition_skew(spark, hot_key):
    df = spark.range(0, 40_000, 1, 32).selectExpr(f"IF(id % 2 = 0, {hot_key}, id) AS k")
    lookup_df = spark.range(40_000).selectExpr("id AS k", "-id AS value")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert (
            max_task_row_fraction(
                join_lookup(df, lookup_df, ["k"], max_broadcast_bytes=10)
            )
            < 0.3
        )
