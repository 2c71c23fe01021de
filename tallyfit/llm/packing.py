"""Pack tokenized documents into training sequences with minimal padding.

Documents are split into full-window chunks and a shorter remainder. ``packing_plan`` uses the
histogram of chunk lengths to decide which lengths share a sequence. Each chunk is then placed by
its rank among chunks of the same length, so no task has to process more than its own partition.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import to_binary_array
from tallyfit.llm.frames import chunked_udf, column, stored, clean_text_column
from tallyfit.llm.packing_plan import plan_slots
from tallyfit.llm.tokenizing import (
    ID,
    library_encoder,
    read_tokenizer_definition,
    unpack_ids,
)
from tallyfit.operators.ordering import with_row_number
from tallyfit.sources.tables import create_local_df

SLOT_SCHEMA = "length long, first_rank long, pieces long, position long, stride long"


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and assign every token to exactly one packed chunk.

    Returns one row per chunk: ``doc_id``, ``start`` (in its document), ``length``, ``doc_tokens``,
    ``sequence_id`` (zero-based), ``offset`` (in its sequence, without gaps) and binary ``ids``.
    Every sequence except the last is about 99% full or more, and the result is independent of the
    input partitioning. ``depth`` is the maximum number of chunks in a least-squares combination.

    Null text is treated as empty and yields only ``end_id``. Each row is a separate document, even
    if its ID is null or duplicated. Other columns are ignored, and empty input yields no chunks.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    tokenizer_definition = read_tokenizer_definition(tokenizer_path)
    tokenize_udf = chunked_udf(
        lambda texts: to_binary_array(
            *library_encoder(tokenizer_definition)(texts, end_id)
        ),
        "binary",
    )
    encoded_df = docs.select(
        column(id_column).alias("doc_id"),
        tokenize_udf(clean_text_column(text_column)).alias("ids"),
    )
    documents_df = stored(
        encoded_df.selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            f"length(ids) DIV {ID.itemsize} AS doc_tokens",
            "xxhash64(ids) AS content",
            "ids",
        ),
        "tokens",
    )
    placements_df = _assign_placements(documents_df.drop("ids"), window, depth)
    doc_placements_df = placements_df.groupBy("row").agg(
        F.collect_list("place").alias("places")
    )
    return (
        documents_df.join(doc_placements_df, "row")
        .select("doc_id", "doc_tokens", F.inline(F.transform("places", _with_ids)))
        .select(
            "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
        )
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Assemble chunks from ``pack`` into ``sequence_id``, ``doc_ids``, ``lengths`` and ``ids``.

    ``ids`` is an ``array<int>``, padded to the window size unless its length is a power of two. The
    other arrays have one entry per chunk, from which a trainer can build its attention mask.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, window * ID.itemsize, F.lit(np.array(pad_id, ID).tobytes())
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            unpack_ids(
                F.when(F.bit_count("used") == 1, concatenated_ids).otherwise(padded_ids)
            ).alias("ids"),
        )
    )


def _assign_placements(documents_df: DataFrame, window: int, depth: int) -> DataFrame:
    """Return a ``place`` struct (start, length, sequence_id, offset) per chunk of each ``row``."""
    chunks_df = documents_df.selectExpr(
        "*", f"explode(sequence(0L, doc_tokens - 1, {window}L)) AS start"
    ).selectExpr(
        "row",
        "doc_id",
        "content",
        "start",
        f"least(doc_tokens - start, {window}) length",
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks_df.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: each packing pattern exhausts a length or a combination, so the plan size
    # depends only on the window size.
    slots_df = F.broadcast(
        create_local_df(
            documents_df.sparkSession, plan_slots(histogram, depth), SLOT_SCHEMA
        )
    )

    ranked_df = with_row_number(
        chunks_df, ["length"], ["doc_id", "content", "start", "row"], "rank"
    )
    return (
        ranked_df.join(slots_df, "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .withColumn("at", F.expr("position + (rank - first_rank) * stride"))
        .withColumn("head", F.expr(f"least(length, {window} - at % {window})"))
        .selectExpr(
            "row",
            f"""explode(array(
                struct(start, head AS length, at DIV {window} AS sequence_id,
                       at % {window} AS offset),
                struct(start + head AS start, length - head AS length,
                       at DIV {window} + 1 AS sequence_id, 0L AS offset)
            )) AS place""",
        )
        .filter("place.length > 0")
    )


def _with_ids(place):
    byte_offset, byte_length = (
        place[field].cast("int") * ID.itemsize for field in ("start", "length")
    )
    return place.withField("ids", F.substring("ids", byte_offset + 1, byte_length))
