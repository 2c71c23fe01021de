"""Parquet storage for token ids, laid out for predicate pushdown and column pruning.

A store is a folder with two tables. ``documents`` holds one list of ids per document, sorted by
``doc_id`` within and across files. Small row groups and pages with min/max statistics let a filter
skip all but a few pages. ``shards`` records each file's start offset in the global token stream.
It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.llm.arrays import iter_chunk_slices
from tallyfit.llm.frames import select_id_and_text, ship_package
from tallyfit.llm.tokenizing import (
    to_id_lists,
    library_encoder,
    read_tokenizer_definition,
)
from tallyfit.operators.ordering import estimate_slice_boundaries, with_slice_id

DOCUMENTS_SCHEMA = (
    "shard int, doc_id long, shard_offset long, n_tokens long, ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings for token ids. ``encoding`` is ``"dictionary"`` or ``"delta"``."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")

    def writer_options(self) -> dict[str, str]:
        """Return Spark Parquet writer options. Integers without a dictionary are delta encoded."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


class TokenStore:
    """Reader for a store created by ``write_tokens``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._documents = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            f"{folder}/documents"
        )
        self._shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        Filtering on ``doc_id`` skips row groups and pages. Dropping ``ids`` avoids reading tokens.
        """
        return self._positioned(self._documents)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in ``[start, stop)`` of the global stream, one row per document.

        The schema matches ``documents``, with each row clipped to the range.
        """
        first_shard, last_shard, last_shard_start = (
            self._shards.filter(
                f"shard_start < {stop:d} AND shard_start + shard_tokens > {start:d}"
            )
            .agg(F.min("shard"), F.max("shard"), F.max("shard_start"))
            .first()
        )
        if first_shard is None or start >= stop:
            return self.documents().limit(0)
        candidates_df = self._documents.filter(
            F.col("shard").between(first_shard, last_shard)
        ).filter(f"shard < {last_shard} OR shard_offset < {stop - last_shard_start}")
        start_expr = f"greatest(start, {start:d})"
        stop_expr = f"least(start + n_tokens, {stop:d})"
        overlapping_df = self._positioned(candidates_df).filter(
            f"{start_expr} < {stop_expr}"
        )
        return overlapping_df.selectExpr(
            "doc_id",
            f"{start_expr} AS start",
            f"{stop_expr} - {start_expr} AS n_tokens",
            f"slice(ids, int({start_expr} - start + 1), int({stop_expr} - {start_expr})) AS ids",
        )

    def _positioned(self, documents_df: DataFrame) -> DataFrame:
        # The shard table is small enough to broadcast: one row per writer task.
        return documents_df.join(F.broadcast(self._shards), "shard").selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    layout: StorageLayout = StorageLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize each text, append ``end_id`` and write a token store to a new ``folder``.

    Writes one file per shuffle partition. Null text is treated as empty and produces only the end
    id. Rows with a null id are dropped; rows with duplicate ids are all kept, sorted by text.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)

    def tokenize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids, offsets = library_encoder(definition)(batch["text"][chunk], end_id)
                yield pa.record_batch(
                    {
                        "shard": batch["_slice"][chunk],
                        "doc_id": batch["doc_id"][chunk],
                        "shard_offset": shard_offset + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "ids": to_id_lists(ids, offsets),
                    }
                )
                shard_offset += len(ids)

    ship_package(spark)
    texts_df = select_id_and_text(docs, id_column, text_column)
    boundaries = estimate_slice_boundaries(texts_df, "doc_id") or [0.0]
    (
        with_slice_id(texts_df, "doc_id", boundaries)
        .repartitionById(len(boundaries) + 1, "_slice")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(tokenize_shard, DOCUMENTS_SCHEMA)
        .write.options(**layout.writer_options())
        .parquet(f"{folder}/documents")
    )

    documents_df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    shard_sizes_df = documents_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes_df.withColumn("shard_start", shard_start).write.parquet(
        f"{folder}/shards"
    )
    return TokenStore(spark, folder)
