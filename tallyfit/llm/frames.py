"""DataFrame helpers shared by the operators in this package."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import identifier
from tallyfit.llm.arrays import iter_chunk_slices, unpack_arrays
from tallyfit.sources.file_system import FileSystem
from tallyfit.sources.workspace import new_scratch_folder

# Write one row per file, so that multi-megabyte rows are written and read one at a time.
LARGE_ROW_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

HITS_SCHEMA = "query_id long, hit_id long, score double"

_shipped = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this library to the executors once per context, so it need not be installed on them."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if context in _shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_folder(spark, "code")
    fs = FileSystem(spark, folder)
    path = fs.absolute(f"{folder}/{package_dir.name}-{uuid.uuid4().hex}.zip")
    fs.create(path, buffer.getvalue())
    context.addPyFile(path)
    _shipped.add(context)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(identifier(name))


def clean_text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def select_id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    texts = df.select(
        column(id_column).cast("long").alias("doc_id"),
        clean_text_column(text_column).alias("text"),
    )
    return texts.filter("doc_id IS NOT NULL")


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on a few megabytes of texts or lists at a time."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                yield func(batch[chunk_slice])

    return apply_in_chunks


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns of the same name."""
    return df.withColumns({name: struct[name] for name in names})


def stored(
    df: DataFrame, purpose: str, *partition_by: str, **options: str
) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, so later reads can prune columns."""
    spark = df.sparkSession
    path = f"{new_scratch_folder(spark, purpose)}/rows"
    df.write.options(compression="zstd", **options).parquet(
        path, partitionBy=[*partition_by]
    )
    return spark.read.schema(df.schema).parquet(path)


def sample_rows(
    df: DataFrame, size: int, key: str, value: Column, row_count: int | None = None
) -> pa.Array:
    """Collect ``value`` from up to ``size`` rows with the lowest key hashes, in hash order.

    The sample is independent of partitioning. Pass ``row_count`` to avoid counting the rows.
    """
    n_buckets = 2**40
    bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets)).alias("lot")
    fraction = (1.2 * size + 100) / max(
        df.count() if row_count is None else row_count, 1
    )
    sampled_df = df.filter(bucket < fraction * n_buckets).select(
        bucket, value.alias("value")
    )
    return (
        sampled_df.orderBy("lot", "value")
        .limit(size)
        .toArrow()["value"]
        .combine_chunks()
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def search_shards(
    shards: DataFrame,
    batches: DataFrame,
    search: Callable[[dict, dict], list[np.ndarray]],
) -> DataFrame:
    """Run every batch of queries against every shard of an index.

    Both inputs are materialized tables with one ``shard`` or ``batch`` of packed arrays per row.
    Tasks read both from storage, so neither is shuffled or broadcast. ``search`` takes the arrays
    of a shard and a batch, and returns ``query_id``, ``hit_id`` and ``score`` arrays.
    """

    def search_partition(
        pair_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in pair_batches:
            for shard, batch in zip(pairs["shard"], pairs["batch"]):
                hits = search(
                    unpack_arrays(shard.as_py()), unpack_arrays(batch.as_py())
                )
                yield pa.record_batch(hits, names=["query_id", "hit_id", "score"])

    ship_package(shards.sparkSession)
    pairs_df = shards.hint("shuffle_replicate_nl").join(batches)
    return pairs_df.mapInArrow(search_partition, HITS_SCHEMA)


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits by score, with ``rank``. Ties go to the smaller id."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top_hits = top_k_per_group(hits, ["query_id"], [F.desc("score"), "hit_id"], k)
    return top_hits.select("query_id", "rank", "hit_id", "score")
