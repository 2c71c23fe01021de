"""Helpers to read Parquet tables from a data directory and create small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 64 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory. Pass a schema to skip inference."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and does not skip old files."""
    # The default maxFileAge silently ignores files over a week older than the newest one.
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet table as a file stream."""
    reader = create_file_stream_reader(spark, max_batch_bytes).schema(schema)
    # File streams treat a plain path as a directory; a one-item glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it launches no Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
