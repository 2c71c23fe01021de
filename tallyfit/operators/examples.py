"""Prepare a raw table for training: label it, encode it and split it into train and test sets."""

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Semaphore
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import identifier, text_literal
from tallyfit.operators.blocks import BatchCache, unpack_numeric_columns
from tallyfit.operators.encoding import (
    MAX_SLOTS,
    Encoding,
    FeatureColumns,
    WideEncoding,
    build_encoding_from_counts,
    fit_encoding,
)
from tallyfit.operators.indexing import category_counts
from tallyfit.operators.labels import LabelMapping, Target
from tallyfit.operators.splits import SPLIT_SEED, TRAIN_PERCENT, is_training_row
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.workspace import ensure_shared_folder

log = logging.getLogger(__name__)

# Training makes hundreds of passes. Below the minimum, task launch overhead exceeds run time;
# above the maximum, cached partitions become too large.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 1_000_000
# An aggregation-only task may read several partitions, up to this many rows in total.
MAX_TASK_ROWS = 8_000_000
# A table with fewer rows per core than this is scanned by only a few tasks.
SPREAD_ROWS_PER_CORE = 40_000
# With at least this many training rows, each representation is materialised only on demand.
MIN_PLAIN_ROWS = 500_000


@dataclass(frozen=True)
class ProblemSpec:
    """The features, target and train/test split settings. Rows are split on their unique ``key``."""

    key: str
    features: FeatureColumns
    target: Target
    train_percent: int = TRAIN_PERCENT
    seed: int = SPLIT_SEED

    def is_usable(self) -> Column:
        """Whether the row has complete features and a valid target value. Never null."""
        return self.features.is_complete() & self.target.is_known()

    def is_training(self) -> Column:
        return is_training_row(self.key, self.train_percent, self.seed)


class SplitSize(NamedTuple):
    """Total and positive row counts of the training or test set."""

    n: int
    positives: int

    @property
    def positive_rate(self) -> float | None:
        return self.positives / self.n if self.n else None

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.n


@dataclass(frozen=True)
class ClassBalance:
    """The positive class and the counts of training, test and excluded rows."""

    positive: str
    train: SplitSize
    test: SplitSize
    set_aside: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``n``, ``positives`` and ``positive_rate`` for each ``split``."""
        splits = {"train": self.train, "test": self.test}
        rows = [(name, *split, split.positive_rate) for name, split in splits.items()]
        schema = "split string, n bigint, positives bigint, positive_rate double"
        return create_local_df(spark, rows, schema)


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``key``, ``label`` and ``features`` rows, with the metadata available to a fit.

    Each running fit caches a working copy of its rows while holding the ``turns`` semaphore.
    ``plain`` has the same rows with the raw feature columns instead of the vector. ``pieces``
    returns them as compact batches from ``piece_cache``, which covers all training rows.
    """

    rows: DataFrame
    key: str
    encoding: Encoding | WideEncoding
    classes: LabelMapping
    size: SplitSize
    turns: Semaphore
    plain: DataFrame
    piece_cache: BatchCache
    pieces: Callable[[], DataFrame]
    # Number of training sets fitted concurrently, such as cross-validation folds.
    sharers: int = 1
    # Boosted trees already fitted on exactly these rows during tuning, keyed by hyperparameters.
    grown: dict[tuple, list] = field(default_factory=dict, compare=False)

    def in_fixed_order(self) -> DataFrame:
        """Partition and sort the rows deterministically, for estimators that sample by position."""
        return _partition_and_sort(self.rows, self.key, self.size.n)

    def numbers_in_fixed_order(self) -> DataFrame:
        """Return the numeric features, partitioned and sorted as in ``in_fixed_order``."""
        numeric_df = unpack_numeric_columns(
            self.pieces(), len(self.encoding.features.numeric)
        )
        return _partition_and_sort(numeric_df, "_row_key", self.size.n).drop("_row_key")

    def tasks(self, min_task_rows: int) -> int:
        """Return the task count for an aggregation pass: one per core, subject to size limits."""
        cores = math.ceil(
            self.rows.sparkSession.sparkContext.defaultParallelism / self.sharers
        )
        min_tasks = math.ceil(self.size.n / MAX_TASK_ROWS)
        return max(1, min_tasks, min(cores, self.size.n // min_task_rows))

    def in_few_tasks(self, min_partition_rows: int) -> DataFrame:
        """Coalesce into larger partitions, without a shuffle, for estimators that only aggregate."""
        return self.rows.coalesce(self.tasks(min_partition_rows))


@dataclass(frozen=True)
class PreparedDataset:
    """A table prepared for a ``ProblemSpec``. Its DataFrames are lazy views of the source."""

    source: DataFrame
    problem: ProblemSpec
    encoding: Encoding | WideEncoding
    balance: ClassBalance

    @property
    def spark(self) -> SparkSession:
        return self.source.sparkSession

    @property
    def classes(self) -> LabelMapping:
        return self.problem.target.named_classes(self.balance.positive)

    def labelled(self) -> DataFrame:
        """Return the usable rows with ``label`` added."""
        return self._spread(self._usable(), self.balance.train.n + self.balance.test.n)

    def encoded(self) -> DataFrame:
        """Return the usable rows with ``label`` and ``features`` added."""
        return self.encoding.transform(self.labelled())

    def set_aside(self) -> DataFrame:
        """Return the source rows excluded as unusable, unchanged."""
        return self.source.filter(~self.problem.is_usable())

    def test(self) -> DataFrame:
        """Return the encoded test set."""
        test_df = self._usable().filter(~self.problem.is_training())
        return self.encoding.transform(self._spread(test_df, self.balance.test.n))

    @contextmanager
    def training(self, max_fits: int = 6) -> Iterator[TrainingSet]:
        """Yield a cached training set and unpersist it on exit.

        At most ``max_fits`` fits run on it concurrently, across all hyperparameter searches.
        """
        ensure_shared_folder(self.spark)
        key, size = self.problem.key, self.balance.train
        required_cols = dict.fromkeys([key, "label", *self.encoding.features.columns])
        train_df = self._usable().filter(self.problem.is_training())
        raw_df = train_df.select(*map(identifier, required_cols))
        caches = [raw_df.persist()] if size.n >= MIN_PLAIN_ROWS else []
        # Build batches from the source: caching and rereading strings costs more than a scan.
        batch_cache = BatchCache(train_df, key, self.encoding)
        if size.n >= MIN_PLAIN_ROWS and isinstance(self.encoding, Encoding):
            encoded_df = _partition_and_sort(batch_cache.vectors(), key, size.n)
        else:
            encoded_df = self.encoding.transform(
                _partition_and_sort(raw_df, key, size.n)
            )
        rows = encoded_df.select(key, "label", "features")
        caches += [batch_cache, rows.persist()]
        try:
            if size.n < MIN_PLAIN_ROWS:
                rows.count()
            semaphore = Semaphore(max_fits)
            yield TrainingSet(
                rows,
                key,
                self.encoding,
                self.classes,
                size,
                semaphore,
                raw_df,
                batch_cache,
                batch_cache.by_fold,
            )
        finally:
            for cache in reversed(caches):
                cache.unpersist()

    def _spread(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition inputs whose files are too small to use all cores. Larger tables are unchanged."""
        cores = self.spark.sparkContext.defaultParallelism
        if MIN_PARTITION_ROWS < size < cores * SPREAD_ROWS_PER_CORE:
            return rows.repartition(min(cores, size // 5_000), self.problem.key)
        return rows

    def _usable(self) -> DataFrame:
        label = self.problem.target.label(self.balance.positive)
        return self.source.filter(self.problem.is_usable()).withColumn("label", label)


def class_balance(df: DataFrame, problem: ProblemSpec) -> ClassBalance:
    """Count unusable rows and each split's classes in one scan, and choose the positive class."""
    return _compute_class_balance(
        dict(df.groupBy(_destination(problem)).count().collect()), problem
    )


def _destination(problem: ProblemSpec) -> Column:
    """Tag each row as 'no key', 'aside' (excluded), or its split and class index, e.g. 'test 2'."""
    matches = [
        F.col(problem.target.column) == value for value in problem.target.counted
    ]
    class_index = F.array_position(F.array(*matches), True)
    split_prefix = F.when(problem.is_training(), "train ").otherwise("test ")
    return (
        F.when(F.col(identifier(problem.key)).isNull(), "no key")
        .when(~problem.is_usable(), "aside")
        .otherwise(F.concat(split_prefix, class_index.cast("string")))
    )


def _compute_class_balance(
    counts: Mapping[str, int], problem: ProblemSpec
) -> ClassBalance:
    if "no key" in counts:
        raise ValueError(f"The key {problem.key} is null in some rows")
    indexed_classes = list(enumerate([None, *problem.target.counted]))
    train_counts, test_counts = (
        Counter(
            {
                value: counts.get(f"{split} {index}", 0)
                for index, value in indexed_classes
            }
        )
        for split in ("train", "test")
    )
    positive = problem.target.choose_positive(train_counts + test_counts)
    balance = ClassBalance(
        positive,
        train=SplitSize(train_counts.total(), train_counts[positive]),
        test=SplitSize(test_counts.total(), test_counts[positive]),
        set_aside=counts.get("aside", 0),
    )
    log.info(
        "%d training rows, %d test rows, %d unusable rows set aside",
        balance.train.n,
        balance.test.n,
        balance.set_aside,
    )
    return balance


def count_exclusion_reasons(df: DataFrame, problem: ProblemSpec) -> DataFrame:
    """Count the rows excluded because of each feature column and the target.

    ``n_rows`` counts the rows where the column is invalid. ``n_sole_fault`` counts those where it
    is the only invalid column, which fixing or dropping the column would recover.
    """
    features = problem.features
    target = problem.target
    validity_checks = {
        **{
            c: FeatureColumns(categorical=(c,)).is_complete()
            for c in features.categorical
        },
        **{c: FeatureColumns(numeric=(c,)).is_complete() for c in features.numeric},
        target.column: target.is_known(),
    }
    structs_sql = ", ".join(
        f"struct({text_literal(column)} AS column_name, count_if(NOT sound[{i}]) AS n_rows, "
        f"count_if(NOT sound[{i}] AND n_faults = 1) AS n_sole_fault)"
        for i, column in enumerate(validity_checks)
    )
    return (
        df.filter(~problem.is_usable())
        .select(F.array(*validity_checks.values()).alias("sound"))
        .withColumn("n_faults", F.expr("size(array_remove(sound, true))"))
        .selectExpr(f"array({structs_sql}) AS entries")
        .selectExpr("inline(entries)")
    )


def prepare_dataset(
    df: DataFrame, problem: ProblemSpec, fit_on: Literal["train", "all"] = "train"
) -> PreparedDataset:
    """Count the classes and fit the encoding, in one scan unless the vocabulary is very large.

    With ``fit_on="train"``, every category in the training set gets a slot, which suits a model
    that will score new data. With ``"all"``, categories come from all usable rows and each column's
    least frequent one is the reference level, which suits analysis of a fixed dataset.
    """
    if fit_on not in ("train", "all"):
        raise ValueError(f"fit_on must be 'train' or 'all', not {fit_on!r}")
    tagged_df = df.withColumn("_destination", _destination(problem))
    destination = F.col("_destination")
    features = problem.features
    drop_last = fit_on == "all"
    is_fit_row = (
        destination != "aside" if drop_last else destination.startswith("train")
    )
    masked_cols = [
        F.when(is_fit_row, F.col(identifier(c))).alias(c) for c in features.categorical
    ]
    # Count the destination tag as an extra categorical column so that one scan covers both.
    categorical_df = tagged_df.select(destination, *masked_cols)
    counts = category_counts(categorical_df, categorical_df.columns).take(MAX_SLOTS + 1)
    if len(counts) > MAX_SLOTS:
        encoding = fit_encoding(tagged_df.filter(is_fit_row), features, drop_last)
        return PreparedDataset(df, problem, encoding, class_balance(df, problem))
    tag_counts = {
        row.category: row.n for row in counts if row.column_name == "_destination"
    }
    return PreparedDataset(
        df,
        problem,
        build_encoding_from_counts(counts, features, drop_last),
        _compute_class_balance(tag_counts, problem),
    )


def _partition_and_sort(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition and sort by key, so that the layout depends only on the data.

    Tree estimators sample and zip rows by position. They need a deterministic layout to produce the
    same model on another cluster, and to recompute a partition after an executor is lost.
    """
    return rows.repartition(_partitions(count), key).sortWithinPartitions(key)


def _partitions(rows: int) -> int:
    """Return the partition count, which scales with the square root of ``rows`` within size limits."""
    target_partitions = math.isqrt(rows // 2_000)
    return max(
        1,
        min(target_partitions, rows // MIN_PARTITION_ROWS),
        math.ceil(rows / MAX_PARTITION_ROWS),
    )
