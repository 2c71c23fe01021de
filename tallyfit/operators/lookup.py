"""Join a large table to a lookup table of unknown size, handling skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.session import get_shuffle_partitions
from tallyfit.sources.workspace import checkpoint_df

MAX_BROADCAST_BYTES = 32 * 2**20
# A skewed key's salt buckets are assigned to tasks by hash. Several per task balance the load.
PARTITIONS_PER_TASK = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the lookup table's non-key columns to ``df`` with a null-safe equi-join.

    The lookup table is checkpointed and its size estimated. A small one is broadcast to avoid
    shuffling ``df``. A large one uses a shuffle join, with each skewed key salted in proportion to
    its share of the rows. ``how`` is ``"left"`` or ``"inner"``.
    """
    join_key = F.struct(*on) if on else F.lit(0)
    df = df.withColumn("_key", join_key)
    lookup_df = checkpoint_df(lookup_df.withColumn("_key", join_key).drop(*on))
    if _fits_in_broadcast(lookup_df, max_broadcast_bytes):
        return df.join(F.broadcast(lookup_df), "_key", how).drop("_key")

    skewed_keys_df = F.broadcast(_find_skewed_keys(df))

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = input_df.withColumn("_hash", F.xxhash64("_key")).join(
            skewed_keys_df, "_hash", "left"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_hash", "_ways")

    # Salt by input partition ID: it distributes even identical rows and is stable across retries.
    salted_df = add_salt(df, "spark_partition_id() % coalesce(_ways, 1)")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_ways, 1) - 1))"
    )
    return salted_df.join(replicated_lookup_df, ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )


def _fits_in_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Whether the estimated size (JSON length plus 8 bytes per field) is within ``max_bytes``."""
    row_bytes_sql = f"octet_length(to_json(struct(*))) + {8 * len(df.columns)}"
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0] <= max_bytes


def _find_skewed_keys(df: DataFrame) -> DataFrame:
    """Return the hash of each skewed key and its number of salt buckets.

    A skewed key has over ``1 / n_buckets`` of the rows, so there are fewer than ``n_buckets`` of them.
    """
    n_buckets = PARTITIONS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts_df = df.groupBy(F.xxhash64("_key").alias("_hash")).count()
    row_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    salt_buckets_df = counts_df.select(
        "_hash", F.ceil(row_fraction * n_buckets).cast("int").alias("_ways")
    )
    return checkpoint_df(salt_buckets_df.filter("_ways > 1"))
