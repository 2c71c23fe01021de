"""Train/test splits and cross-validation folds. Splitting requires no shuffle or sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.hashing import hash_bucket
from tallyfit.functions.sql_text import identifier
from tallyfit.operators.ordering import with_row_number

SPLIT_SEED = 100
FOLDS = 2
FOLD_SEED = 7
TRAIN_PERCENT = 70


def is_training_row(
    key: str, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> Column:
    """Return whether the keyed split assigns the row to the training set."""
    return hash_bucket(key, seed, 100) < train_percent


def with_keyed_split(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` ('train' or 'test').

    A row's assignment depends only on its key, so it is stable across changes in row order,
    cluster size and table size.
    """
    bucketed_df = df.withColumn("bucket", hash_bucket(key, seed, 100))
    return bucketed_df.withColumn(
        "split", _split_label(F.col("bucket") < train_percent)
    )


def with_random_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split`` using seeded Bernoulli sampling, for tables without a key.

    The split is reproducible while partitioning and row order stay the same, as in a scan of the
    same files. A shuffle may change them, so save the result or use the keyed split in that case.
    """
    return df.withColumn("split", _split_label(F.rand(seed) < train_percent / 100))


def with_row_key(df: DataFrame, output_col: str = "row_id") -> DataFrame:
    """Add a unique surrogate key for keyed splits and folds, using a single sort.

    The keys depend only on row values, not on file layout or row order. Duplicate rows get distinct
    keys, so they are sampled independently, and are distributed across tasks like other rows.
    """
    columns = [F.col(identifier(column)) for column in df.columns]
    sort_keys = {
        "_hash": F.xxhash64(*columns),
        "_copy": F.monotonically_increasing_id(),
    }
    hashed_df = df.withColumns(sort_keys)
    return with_row_number(
        hashed_df, [], ["_hash", *columns, "_copy"], output_col
    ).drop("_hash", "_copy")


def assign_fold(key: str, num_folds: int, seed: int = FOLD_SEED) -> Column:
    """Return the zero-based cross-validation fold, using a hash independent of the split hash."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), num_folds).cast("int")


def _split_label(is_training: Column) -> Column:
    return F.when(is_training, "train").otherwise("test")
