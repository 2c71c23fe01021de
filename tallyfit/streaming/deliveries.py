"""Stream deduplication for records that can be redelivered arbitrarily often or late."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``key`` and ``columns`` and deduplicate by key. Rows sharing a key must be identical.

    There is no watermark because a duplicate can arrive at any time, so the state holds every key
    seen, but no other columns. Spark shuffles all rows for a key to one task without a map-side
    combine, so each input task first deduplicates within its Arrow batches. This reduces a burst
    of redeliveries by a factor of several thousand before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    projected_df = stream_df.select(key, *columns)
    return projected_df.mapInArrow(
        deduplicate_within_batches, projected_df.schema
    ).dropDuplicates([key])
