"""A persisted table of counts, updated incrementally from a stream."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfit.sources.versions import VersionedFolder
from tallyfit.streaming import runner

# Retain recently superseded versions so that in-flight reads can finish.
RETAINED_VERSIONS = 20


class RunningCounts:
    """Per-group counts, updated incrementally by each micro-batch.

    ``count`` aggregates its input to one row per ``keys`` group; all non-key columns must be
    additive. ``derived`` columns, such as rates, are stored alongside them for readers. Only counts
    are merged, so earlier rows are never reprocessed and late rows always update their group.

    Version 0 is the initial table and batch ``b`` publishes version ``b + 1``. Writes are
    idempotent: a committed batch replayed after a restart changes nothing. Each version is a full
    snapshot, so a batch processes one row per group in addition to its own input.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        count: Callable[[DataFrame], DataFrame],
        derived: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.count = count
        self.derived = dict(derived or {})
        self._table = VersionedFolder(spark, f"{folder}/table")

    def start_from(self, initial_df: DataFrame) -> None:
        """Initialize the table from existing rows, unless a version is already published."""
        if not self._table.versions():
            self._publish(self.count(initial_df), 0)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's counts, incrementing existing groups and inserting new ones."""
        if runner.skip_if_committed(batch_df, batch_id, self._table):
            return
        batch_counts = self.count(batch_df)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_counts.columns
            if name not in self.keys
        ]
        previous_counts = self._table.read("figures", batch_id).select(
            batch_counts.columns
        )
        self._publish(
            batch_counts.union(previous_counts).groupBy(*self.keys).agg(*sum_exprs),
            batch_id + 1,
        )
        self._table.drop_superseded(RETAINED_VERSIONS)

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start merging the stream's micro-batches, creating an empty table if none exists."""
        self.start_from(runner.empty_batch(stream_df))
        writer = stream_df.writeStream.foreachBatch(self.merge)
        return runner.start(self.spark, writer, self.folder, interval)

    def current(self) -> DataFrame:
        """Return the latest snapshot. Any process can safely read it while the stream runs."""
        return self._table.read("figures")

    def _publish(self, counts: DataFrame, version: int) -> None:
        self._table.publish({"figures": counts.withColumns(self.derived)}, version)
