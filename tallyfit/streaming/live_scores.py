"""Streaming inference with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfit.operators.scoring import StoredScorer, unscorable
from tallyfit.sources.versions import VersionedFolder
from tallyfit.streaming import runner
from tallyfit.streaming.deliveries import deduplicate_stream


class PredictionSink:
    """A streaming sink that writes each model's prediction for each record exactly once.

    Batch ``b`` appends version ``b + 1``, which contains its predictions and its unscorable
    records. Writes are idempotent: a batch replayed after a restart adds nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: StoredScorer, key: str
    ):
        self.spark = spark
        self.folder = folder
        self.scorer = scorer
        self.key = key
        self._table = VersionedFolder(spark, f"{folder}/table")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score and write a micro-batch of already deduplicated records."""
        if runner.skip_if_committed(batch_df, batch_id, self._table):
            return
        batch_df.persist()
        try:
            self._publish(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring the stream. Late records are scored and duplicates are dropped."""
        deduplicated_df = deduplicate_stream(
            stream_df, self.key, self.scorer.features.columns
        )
        if not self._table.has(0):
            self._publish(runner.empty_batch(deduplicated_df), 0)
        writer = deduplicated_df.writeStream.foreachBatch(self.append)
        return runner.start(self.spark, writer, self.folder, interval)

    def predictions(self) -> DataFrame:
        """Return all predictions committed so far."""
        return self._table.read_all("predictions")

    def set_aside(self) -> DataFrame:
        """Return all records excluded so far because of a missing numeric feature."""
        return self._table.read_all("set_aside")

    def _publish(self, records: DataFrame, version: int) -> None:
        tables = {
            "predictions": self.scorer.score(records, self.key),
            "set_aside": unscorable(records, self.scorer.features),
        }
        self._table.publish(tables, version)
