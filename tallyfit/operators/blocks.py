"""Pack labelled rows into NumPy blocks directly from raw columns, without assembling vectors.

A block is a tuple of ``codes`` (one array row per categorical column: the 1-based category index,
or 0 if no category matches), ``numbers`` (one array row per numeric column) and ``labels``. Blocks
are serialised to the binary ``piece`` column for transfer between tasks. Numeric values are stored
as float32 when that is lossless, so they must be upcast before any arithmetic.
"""

import gc
import operator
import os
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyfit.functions.sql_text import identifier, text_literal
from tallyfit.operators.encoding import Encoding, WideEncoding
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.splits import FOLD_SEED, FOLDS, assign_fold

Block = tuple[np.ndarray, ...]

# Columns with more categories than this are encoded with a lookup join instead of an array search.
MAX_LISTED_CATEGORIES = 256
# Above this many partial sums across all tasks, merge them on the executors before collecting.
MAX_COLLECTED_SUMS = 200_000
# Flags a worker process as initialised, since each task gets a fresh copy of this module.
WORKER_INITIALISED_ENV_VAR = "TALLYFIT_WORKER_SETTLED"
BATCH_SCHEMA = "fold long, n long, positives long, piece binary, sample binary"
ROWS_PER_SAMPLE = 200

# Pickle these functions by value so executors don't need the library installed. Tasks must
# reference them by name, because the module as a whole depends on other parts of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BatchCache:
    """Lazy cache of the serialised batches from ``pieces``, shared by all training and scoring."""

    def __init__(self, rows: DataFrame, key: str, encoding: Encoding | WideEncoding):
        self._rows = rows
        self._key = key
        self._encoding = encoding
        self._cached = {}
        self._filled = set()
        self._lock = Lock()

    def by_fold(self, n_folds: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
        """Materialise and return the cached batches, each of which belongs to a single fold."""
        with self._lock:
            batches_df = self._planned(n_folds, seed)
            if (n_folds, seed) not in self._filled:
                batches_df.count()
                self._filled.add((n_folds, seed))
            return batches_df

    def vectors(self) -> DataFrame:
        """Return each row's key, ``label`` and ``features``. Batches are materialised lazily."""
        with self._lock:
            batches_df = self._planned(FOLDS, FOLD_SEED)
        inputs = self._rows.select(
            *map(identifier, dict.fromkeys(self._encoding.features.columns))
        )
        metadata = self._encoding.transform(inputs).schema["features"].metadata
        df = unpack_feature_vectors(batches_df, get_cardinalities(self._encoding))
        return df.withColumnRenamed("_row_key", self._key).withMetadata(
            "features", metadata
        )

    def unpersist(self) -> None:
        self._filled.clear()
        while self._cached:
            self._cached.popitem()[1].unpersist()

    def _planned(self, n_folds: int, seed: int) -> DataFrame:
        if (n_folds, seed) not in self._cached:
            df = pieces(
                self._rows,
                self._encoding,
                assign_fold(self._key, n_folds, seed),
                self._key,
            )
            self._cached[n_folds, seed] = df.persist()
        return self._cached[n_folds, seed]


def get_categories(encoding: Encoding | WideEncoding) -> dict[str, list[str]]:
    """Return each categorical column's categories in feature index order."""
    categories = defaultdict(list)
    for column, category in encoding.slots:
        if category is not None:
            categories[column].append(category)
    return categories


def get_cardinalities(encoding: Encoding | WideEncoding) -> list[int]:
    """Return the number of codes per categorical column, including 0 for no match."""
    return [len(categories) + 1 for categories in get_categories(encoding).values()]


def numeric_column_exprs(encoding: Encoding | WideEncoding) -> list[str]:
    """Return SQL expressions that cast the numeric columns to double."""
    return [f"double({identifier(name)})" for name in encoding.features.numeric]


def encode_rows(
    rows: DataFrame, encoding: Encoding | WideEncoding, *extra_cols: str
) -> DataFrame:
    """Encode rows as ``codes`` (with the label last) and ``numbers`` arrays for ``from_arrow``."""
    code_exprs, offset = [], 0
    for i, (column, categories) in enumerate(get_categories(encoding).items()):
        text_expr = f"string({identifier(column)})"
        if isinstance(encoding, Encoding) and any(
            "\ufffd" in category for category in categories
        ):
            text_expr = f"make_valid_utf8({text_expr})"
        if len(categories) <= MAX_LISTED_CATEGORIES:
            code = f"array_position(array({', '.join(map(text_literal, categories))}), {text_expr})"
        else:
            categories_df = encoding.to_table(rows.sparkSession).filter(
                F.col("column_name") == column
            )
            code = f"_code_{i}"
            lookup_df = categories_df.selectExpr(
                "category AS _text", f"idx + 1 - {offset} AS {code}"
            )
            rows = join_lookup(
                rows.withColumn("_text", F.expr(text_expr)),
                lookup_df.dropna(),
                ["_text"],
            )
        code_exprs.append(f"int(coalesce({code}, 0))")
        offset += len(categories)
    # Transferring rows to Python has a per-column overhead, so pack the values into two arrays.
    return rows.selectExpr(
        f"array({', '.join([*code_exprs, 'int(label)'])}) AS codes",
        f"CAST(array({', '.join(numeric_column_exprs(encoding))}) AS ARRAY<DOUBLE>) AS numbers",
        *extra_cols,
    )


def from_arrow(rows: pa.RecordBatch) -> Block:
    """Convert a non-empty Arrow batch of encoded rows to a block."""
    arrays = rows["codes"], rows["numbers"]
    codes, numbers = (
        array.flatten().to_numpy().reshape(len(rows), -1).T for array in arrays
    )
    code_dtype = np.min_scalar_type(int(codes.max()))
    return codes[:-1].astype(code_dtype, order="C"), numbers.copy(), codes[-1] == 1


def take_rows(block: Block, indices: np.ndarray) -> Block:
    """Return a block containing the rows at the given indices."""
    return tuple(array.take(indices, axis=-1) for array in block)


def pieces(
    rows: DataFrame,
    encoding: Encoding | WideEncoding,
    fold: Column,
    key: str | None = None,
) -> DataFrame:
    """Serialise rows to one ``piece`` per batch and ``fold``, with ``n`` and ``positives`` counts.

    ``sample`` holds a serialised subsample of the same rows, and ``keys`` holds each row's ``key``.
    """

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        initialise_worker()
        for batch in batches:
            (codes, numbers, labels), fold_ids = (
                from_arrow(batch),
                batch["_fold"].to_numpy(),
            )
            block = codes, _downcast_if_lossless(numbers), labels
            for fold_id in np.unique(fold_ids).tolist():
                idx = np.flatnonzero(fold_ids == fold_id)
                yield pa.record_batch(
                    {
                        "keys": pa.ListArray.from_arrays(
                            [0, len(idx)], batch["_row_key"].take(idx)
                        ),
                        "fold": [fold_id],
                        "n": [len(idx)],
                        "positives": [int(labels[idx].sum())],
                        "piece": [pickle.dumps(take_rows(block, idx))],
                        "sample": [
                            pickle.dumps(take_rows(block, idx[::ROWS_PER_SAMPLE]))
                        ],
                    }
                )

    extra_cols = {
        "_fold": fold,
        "_row_key": F.col(identifier(key)) if key else F.lit(0),
    }
    encoded_df = encode_rows(rows.withColumns(extra_cols), encoding, *extra_cols)
    keys_field = StructField("keys", ArrayType(encoded_df.schema["_row_key"].dataType))
    return encoded_df.mapInArrow(
        serialise_batches, StructType([keys_field, *StructType.fromDDL(BATCH_SCHEMA)])
    )


def unpack_numeric_columns(batches_df: DataFrame, n_numeric: int) -> DataFrame:
    """Unpack batches into rows with ``_row_key`` and one column per numeric feature."""
    schema = StructType.fromDDL(
        ", ".join(f"number_{i} double" for i in range(n_numeric))
    )
    return _unpack_keyed_rows(
        batches_df, lambda block: list(block[1].astype(float)), schema
    )


def unpack_feature_vectors(
    batches_df: DataFrame, cardinalities: Sequence[int]
) -> DataFrame:
    """Unpack batches into rows with ``_row_key``, ``label`` and a sparse ``features`` vector."""
    starts = np.cumsum(
        [0, *(cardinality - 1 for cardinality in cardinalities)], dtype=np.int32
    )

    def to_columns(block: Block) -> list:
        codes, numbers, labels = block
        n_features = int(starts[-1]) + len(numbers)
        n_rows = len(labels)
        numeric_indices = np.tile(np.arange(starts[-1], n_features), (n_rows, 1))
        indices = np.hstack([codes.T + starts[:-1] - 1, numeric_indices]).astype(
            np.int32
        )
        values = np.hstack([codes.T > 0, numbers.T]).astype(float)
        is_nonzero = values != 0
        offsets = np.append(0, is_nonzero.sum(axis=1).cumsum()).astype(np.int32)
        fields = {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, n_features, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices[is_nonzero]),
            "values": pa.ListArray.from_arrays(offsets, values[is_nonzero]),
        }
        return [
            labels.astype(float),
            pa.StructArray.from_arrays([*fields.values()], [*fields]),
        ]

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return _unpack_keyed_rows(batches_df, to_columns, schema)


def _unpack_keyed_rows(
    batches_df: DataFrame, to_columns: Callable[[Block], list], schema: StructType
) -> DataFrame:
    """Unpack batches into rows with ``_row_key`` and the columns in ``schema``."""
    names = ["_row_key", *schema.names]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initialise_worker()
        for batch in batches:
            for keys, payload in zip(*batch.columns):
                columns = to_columns(pickle.loads(payload.as_buffer()))
                yield pa.record_batch([keys.values, *columns], names=names)

    key_field = StructField("_row_key", batches_df.schema["keys"].dataType.elementType)
    return batches_df.select("keys", "piece").mapInArrow(
        unpack, StructType([key_field, *schema])
    )


def read(batches_df: DataFrame) -> RDD:
    """Deserialise the ``piece`` column to an RDD of blocks, streamed to Python a few at a time."""

    def deserialise(rows: Iterator[tuple]) -> Iterator[Block]:
        initialise_worker()
        return (pickle.loads(payload) for (payload,) in rows)

    return batches_df.select("piece").rdd.mapPartitions(deserialise)


def coalesce_batches(batches: Iterable[Block], block_rows: int) -> Iterator[Block]:
    """Concatenate batches into blocks of at least ``block_rows`` rows; the last may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch[-1].shape[-1]
        if n_rows >= block_rows:
            yield _concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield _concat_batches(buffer)


def distribute_blocks(
    batches_df: DataFrame,
    pack: Callable[..., Block],
    n_partitions: int,
    block_rows: int,
) -> RDD:
    """Repartition batches evenly, apply ``pack`` to each and coalesce the results into blocks."""
    rdd = read(batches_df.select("piece").repartition(n_partitions))
    return rdd.mapPartitions(
        lambda partition: coalesce_batches(
            (pack(*block) for block in partition), block_rows
        )
    )


def distribute_table_blocks(
    tables: Sequence[DataFrame],
    pack: Callable[..., Block],
    n_partitions: int,
    block_rows: int,
) -> RDD:
    """Like ``distribute_blocks``, but take several tables and return (table index, block) pairs.

    ``pack`` receives the table index as its first argument.
    """

    def deserialise(rows: Iterator[tuple]) -> Iterator[tuple[int, Block]]:
        initialise_worker()
        for source, group in groupby(rows, operator.itemgetter(0)):
            batches = (
                pack(table_idx, *pickle.loads(payload)) for table_idx, payload in group
            )
            for block in coalesce_batches(batches, block_rows):
                yield source, block

    tagged_dfs = (
        table.selectExpr(f"{i} AS source", "piece") for i, table in enumerate(tables)
    )
    repartitioned_df = reduce(DataFrame.union, tagged_dfs).repartition(n_partitions)
    return repartitioned_df.sortWithinPartitions("source").rdd.mapPartitions(
        deserialise
    )


def sum_over_blocks(
    blocks: RDD, aggregate: Callable[[Block], np.ndarray], n_sums: int
) -> np.ndarray:
    """Sum ``aggregate(block)``, an array of about ``n_sums`` elements, over all blocks."""

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        initialise_worker()
        return map(aggregate, partition)

    partial_sums = blocks.mapPartitions(aggregate_partition)
    if blocks.getNumPartitions() * n_sums <= MAX_COLLECTED_SUMS:
        return partial_sums.reduce(operator.add)
    return partial_sums.treeReduce(operator.add)


def initialise_worker() -> None:
    """Tune a Python worker for many short tasks, once per process."""
    if WORKER_INITIALISED_ENV_VAR not in os.environ:
        os.environ[WORKER_INITIALISED_ENV_VAR] = "1"
        # Workers run garbage collection after each task, and scanning all imported modules takes
        # longer than the aggregation itself, so exclude them from collection.
        gc.freeze()
        # Freeing a large array makes the allocator retain the memory of smaller ones for reuse.
        np.empty(24 * 2**20, np.uint8)


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values


def _concat_batches(batches: Sequence[Block]) -> Block:
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*batches))
