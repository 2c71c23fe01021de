"""Running totals and row numbers within groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows into slices, process each slice independently, and add an offset for the preceding slices. The
only window that spans a whole group processes one row per slice.
"""

from collections.abc import Sequence
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import identifier
from tallyfit.session import get_shuffle_partitions
from tallyfit.sources.workspace import checkpoint_df

SLICE_COLUMNS = ("_slice", "_task")
SAMPLE_BUCKETS_PER_SLICE = 100
# Lower partition IDs get more buckets, so tables with few partitions are still sampled well.
SAMPLE_BUCKETS_PER_TASK = (
    "greatest(64, least(4096, 32768 DIV (1 + spark_partition_id())))"
)


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, without a shuffle, before a fixed-accuracy quantile sketch.

    A single task merges the sketches of all partitions. Coalescing makes the number of sketches
    scale with cluster size rather than table size.
    """
    return df.coalesce(2 * get_shuffle_partitions(df.sparkSession))


def estimate_slice_boundaries(df: DataFrame, column: str) -> list[float]:
    """Estimate boundaries that split a finite numeric column into one equal-sized slice per task.

    A single pass assigns rows at random to a fixed number of sample buckets per slice, keeping one
    value and the row count of each bucket. A task fills at most ``SAMPLE_BUCKETS_PER_TASK``
    buckets, so neither per-task state nor the sample grows with the table. Boundaries only affect
    load balancing: any list gives the same totals.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    bucket_hash_sql = (
        f"xxhash64(spark_partition_id(), floor(rand(1) * {SAMPLE_BUCKETS_PER_TASK}))"
    )
    sample = (
        df.selectExpr(
            f"double({identifier(column)}) AS value",
            f"pmod({bucket_hash_sql}, {SAMPLE_BUCKETS_PER_SLICE * num_slices}) AS urn",
            "xxhash64(monotonically_increasing_id()) AS lot",
        )
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("urn")
        .agg(F.expr("min_by(value, lot) AS value"), F.expr("count(*) AS weight"))
        .toArrow()
        .sort_by("value")
    )
    if not sample.num_rows:
        return []
    cum_weights = sample["weight"].to_numpy().cumsum()
    indices = cum_weights.searchsorted(
        cum_weights[-1] * (np.arange(1, num_slices) / num_slices)
    )
    return sorted(set(sample["value"].to_numpy()[indices].tolist()))


def with_slice_id(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row's value."""
    bucketizer = Bucketizer(
        splits=[-inf, *(boundaries or [0.0]), inf],
        inputCol=value_col,
        outputCol="_slice",
    )
    return bucketizer.transform(df).withColumn("_slice", F.expr("int(_slice)"))


def repartition_by_slice(sliced_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distribute each group's slices round-robin, for a window over ``by`` and ``SLICE_COLUMNS``.

    Hash partitioning would put several slices of a large group in one partition. Only each group's
    starting partition is hashed, which also spreads out many small groups.
    """
    num_partitions = get_shuffle_partitions(sliced_df.sparkSession)
    partition_id = F.pmod(
        F.hash(F.lit(0), *by) % num_partitions + F.col("_slice"), num_partitions
    )
    return sliced_df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def with_running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    boundaries: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<count>`` (including the current row) and ``total_<count>`` per count column.

    ``counts_df`` is pre-aggregated to one row per group and distinct value of the numeric
    ``value_col``, so a frequent value takes only one row. ``boundaries`` usually come from
    ``estimate_slice_boundaries``.
    """
    keys = [identifier(name) for name in by]
    direction = "DESC" if descending else "ASC"
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    group_window_prefix = f"{partition_clause} ORDER BY _slice {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    slice_window = (
        f"PARTITION BY {', '.join([*keys, *SLICE_COLUMNS])} "
        f"ORDER BY {value_col} {direction} NULLS FIRST ROWS UNBOUNDED PRECEDING"
    )

    sliced_df = with_slice_id(counts_df, value_col, boundaries)
    # Each slice starts with a null-valued offset row that holds the sums of the preceding slices.
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.expr(f"sum({c}) AS {c}") for c in count_cols))
        .selectExpr(
            # Re-alias the keys so both sides of the union optimise alike and share one shuffle.
            *(f"{key} AS {key}" for key in keys),
            "_slice",
            *(
                f"sum({c}) OVER ({group_window_prefix} 1 PRECEDING) AS {c}"
                for c in count_cols
            ),
            *(
                f"sum({c}) OVER ({group_window_prefix} UNBOUNDED FOLLOWING) AS total_{c}"
                for c in count_cols
            ),
        )
    )
    return (
        repartition_by_slice(
            offsets_df.unionByName(sliced_df, allowMissingColumns=True), keys
        )
        .selectExpr(
            *keys,
            value_col,
            *count_cols,
            *(f"sum({c}) OVER ({slice_window}) AS running_{c}" for c in count_cols),
            *(f"max(total_{c}) OVER ({slice_window}) AS total_{c}" for c in count_cols),
        )
        .filter(f"{value_col} IS NOT NULL")
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add ``output_col``, numbering each group's rows consecutively from ``start``.

    ``order_by`` may use columns of any type and must leave no ties. The slices are the partitions
    of one distributed sort. Their boundaries are sampled, so the sorted rows are checkpointed.
    """
    sorted_df = checkpoint_df(
        df.orderBy(*by, *order_by).select(
            "*",
            F.struct(*by, F.spark_partition_id().alias("_partition")).alias("_slice"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    preceding_window = (
        Window.partitionBy(*(f"_slice.{identifier(key)}" for key in by))
        .orderBy("_first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(F.expr("min(_serial) AS _first"), F.expr("count(*) AS _size"))
        .select(
            "_slice", "_first", F.sum("_size").over(preceding_window).alias("_before")
        )
    )
    if not by:
        # Broadcast to avoid shuffling all rows: Spark cannot tell there is one offset per partition.
        offsets_df = F.broadcast(offsets_df)
    row_number_sql = f"{start:d} + coalesce(_before, 0) + _serial - _first AS {identifier(output_col)}"
    return sorted_df.join(offsets_df, "_slice").selectExpr(
        *map(identifier, df.columns), row_number_sql
    )
