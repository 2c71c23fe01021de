"""Test that streaming results match batch results regardless of input batching or interruptions."""

import os
from pathlib import Path

import pytest

from tallyfit.operators.rates import group_counts
from tallyfit.sources.file_system import FileSystem
from tallyfit.streaming.runner import finish
from tallyfit.streaming.running_counts import RunningCounts
from tests.support import assert_same_rows, column


def test_merge_rejects_out_of_sequence_batch_ids(spark, tmp_path):
    counts = RunningCounts(
        spark, str(tmp_path), ["id"], lambda df: group_counts(df, ["id"], {})
    )
    counts.start_from(spark.range(1))
    for batch_id in (0, 1, 1):
        counts.merge(spark.range(2), batch_id)
    assert_same_rows(counts.current().collect(), [(0, 3), (1, 2)])
    for batch_id in (0, 3):
        with pytest.raises(RuntimeError, match="out of step"):
            counts.merge(spark.range(2), batch_id)
