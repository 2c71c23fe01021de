"""Encode categorical and numeric columns as one sparse feature vector per row.

The vector has a one-hot slot for each category, followed by the unscaled numeric features. A null
or unseen category is encoded as all zeros. Numeric values must be finite; see
``FeatureColumns.has_numbers``.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import is_finite_sql, identifier
from tallyfit.functions.vectors import nonzero_indices, nonzero_values, sparse_vector
from tallyfit.operators.indexing import category_counts, category_index
from tallyfit.operators.labels import LabelMapping
from tallyfit.operators.lookup import join_lookup
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.versions import VersionedFolder
from tallyfit.sources.workspace import checkpoint_df

# Up to this many slots, every task holds the full encoding in memory.
MAX_SLOTS = 200_000
SLOT_SCHEMA = "idx int, feature_name string, column_name string, category string"
CLASSES_SCHEMA = "target string, negative_class string, positive_class string"
SPARSE_COLUMNS = ("n_slots", "slots", "slot_values")
# Separator between the column name and the category in a slot name.
NAME_INFIX = "classVec_"


@dataclass(frozen=True)
class FeatureColumns:
    """The categorical and numeric input columns of a model."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def has_numbers(self) -> Column:
        """Whether all numeric features are finite, as required for scoring. Never null."""
        conditions = [
            "true",
            *(
                f"{identifier(c)} IS NOT NULL AND {is_finite_sql(c)}"
                for c in self.numeric
            ),
        ]
        return F.expr(" AND ".join(conditions))

    def is_complete(self) -> Column:
        """Whether ``has_numbers`` holds and no category is null, as required for training. Never null."""
        conditions = [
            "true",
            *(f"{identifier(c)} IS NOT NULL" for c in self.categorical),
        ]
        return self.has_numbers() & F.expr(" AND ".join(conditions))


class FeatureSlot(NamedTuple):
    """One position in the feature vector: a numeric column, or one value of a categorical column."""

    column: str
    category: str | None = None

    @property
    def name(self) -> str:
        return (
            self.column
            if self.category is None
            else self.column + NAME_INFIX + self.category
        )


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding that is small enough to hold in memory."""

    slots: tuple[FeatureSlot, ...]

    @property
    def features(self) -> FeatureColumns:
        """The input columns that have at least one slot."""
        categorical = dict.fromkeys(
            s.column for s in self.slots if s.category is not None
        )
        numeric = (s.column for s in self.slots if s.category is None)
        return FeatureColumns(tuple(categorical), tuple(numeric))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the Spark ML vector column ``features``, with the slot names in its metadata."""
        features = self.features
        input_cols = list(features.numeric)
        if features.categorical:
            # Prefix each value with its column index so one hash lookup stage encodes all columns.
            prefixes = {
                column: f"{i}:" for i, column in enumerate(features.categorical)
            }
            tokens_sql = ", ".join(
                f"'{prefix}' || string({identifier(c)})"
                for c, prefix in prefixes.items()
            )
            vocabulary = [
                prefixes[s.column] + s.category
                for s in self.slots
                if s.category is not None
            ]
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_tagged", "_one_hot"
            )
            df = vectorizer.transform(
                df.withColumn("_tagged", F.expr(f"array({tokens_sql})"))
            )
            input_cols.insert(0, "_one_hot")
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        attributes = [
            {"idx": i, "name": slot.name} for i, slot in enumerate(self.slots)
        ]
        metadata = _vector_metadata(attributes, len(features.numeric))
        return assembled_df.drop("_tagged", "_one_hot").withMetadata(
            "features", metadata
        )

    def with_sparse_columns(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as separate columns: its size, non-zero indices and values."""
        components = (
            F.lit(len(self.slots)),
            nonzero_indices("features"),
            nonzero_values("features"),
        )
        return (
            self.transform(df)
            .withColumns(dict(zip(SPARSE_COLUMNS, components)))
            .drop("features")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot: ``idx``, ``feature_name``, ``column_name`` and ``category``."""
        rows = [(i, slot.name, *slot) for i, slot in enumerate(self.slots)]
        return create_local_df(spark, rows, SLOT_SCHEMA)


class WideEncoding:
    """A fitted encoding of any size, backed by a DataFrame and applied with joins."""

    def __init__(self, slots: DataFrame):
        self._slots = slots
        slots_by_column = slots.groupBy(
            "column_name", F.expr("category IS NULL AS is_number")
        )
        self._columns = (
            slots_by_column.agg(
                F.expr("min(idx) AS start"), F.expr("count(*) AS width")
            )
            .orderBy("start")
            .collect()
        )
        self._size = sum(column.width for column in self._columns)

    @property
    def features(self) -> FeatureColumns:
        """The input columns that have at least one slot."""
        categorical = tuple(c.column_name for c in self._columns if not c.is_number)
        return FeatureColumns(
            categorical, tuple(c.column_name for c in self._columns if c.is_number)
        )

    @cached_property
    def slots(self) -> tuple[FeatureSlot, ...]:
        """All slots in index order, collected to the driver. Only used to name fitted weights."""
        return _collect_slots(self._slots)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the Spark ML vector column ``features``, without slot names in its metadata."""
        vector = sparse_vector(*SPARSE_COLUMNS)
        encoded_df = (
            self.with_sparse_columns(df)
            .withColumn("features", vector)
            .drop(*SPARSE_COLUMNS)
        )
        attributes = [{"idx": i} for i in range(self._size)]
        metadata = _vector_metadata(attributes, len(self.features.numeric))
        return encoded_df.withMetadata("features", metadata)

    def with_sparse_columns(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as separate columns. Only high-cardinality columns need a shuffle."""
        original_cols = [identifier(name) for name in df.columns]
        index_exprs, value_exprs = [], []
        for name, is_numeric, offset, _ in self._columns:
            if is_numeric:
                index_expr = offset
                value_expr = f"double({identifier(name)})"
            else:
                index_expr = f"_slot_{offset}"
                value_expr = f"double(_slot_{offset} IS NOT NULL)"
                column_slots_df = self._slots.filter(F.col("column_name") == name)
                df = join_lookup(
                    df.withColumn("_text", F.expr(f"string({identifier(name)})")),
                    column_slots_df.selectExpr(
                        "category AS _text", f"idx AS {index_expr}"
                    ),
                    ["_text"],
                )
            index_exprs.append(f"IF({value_expr} != 0, {index_expr}, -1)")
            value_exprs.append(value_expr)
        return df.selectExpr(
            *original_cols,
            f"{self._size} AS n_slots",
            f"array_remove(array({', '.join(index_exprs)}), -1) AS slots",
            f"array_remove(array({', '.join(value_exprs)}), 0D) AS slot_values",
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot, with the same schema as ``Encoding.to_table``."""
        return self._slots


def fit_encoding(
    df: DataFrame, features: FeatureColumns, drop_last: bool, max_slots: int = MAX_SLOTS
) -> Encoding | WideEncoding:
    """Fit an encoding for all feature columns at once.

    Each column's categories are ordered by descending frequency, with ties in code point order.
    ``drop_last`` omits the last category, making it the reference level of a linear model; it is
    then indistinguishable from an unseen category.
    """
    counts = []
    if features.categorical:
        counts = category_counts(df, features.categorical).take(max_slots + 1)
    if len(counts) > max_slots:
        return WideEncoding(checkpoint_df(_build_slot_table(df, features, drop_last)))
    return build_encoding_from_counts(counts, features, drop_last)


def build_encoding_from_counts(
    counts: list[Row], features: FeatureColumns, drop_last: bool
) -> Encoding:
    """Build the same encoding as ``fit_encoding`` from the full output of ``category_counts``."""
    counts = sorted(counts, key=lambda row: (-row.n, row.category))
    slots = []
    for column in features.categorical:
        column_slots = [
            FeatureSlot(column, row.category)
            for row in counts
            if row.column_name == column
        ]
        slots += column_slots[:-1] if drop_last else column_slots
    return Encoding((*slots, *map(FeatureSlot, features.numeric)))


def save_encoding(
    spark: SparkSession,
    encoding: Encoding | WideEncoding,
    folder: str,
    label_mapping: LabelMapping | None = None,
) -> None:
    """Save the slot table and label mapping, replacing any previous version."""
    tables = {
        "slots": encoding.to_table(spark).hint("rebalance"),
        "classes": create_local_df(
            spark, [label_mapping] if label_mapping else [], CLASSES_SCHEMA
        ),
    }
    VersionedFolder(spark, folder).publish(tables)


def load_classes(spark: SparkSession, folder: str) -> LabelMapping | None:
    """Load the label mapping saved with the encoding, if any."""
    row = VersionedFolder(spark, folder).read("classes").first()
    return row and LabelMapping(*row)


def load_encoding(
    spark: SparkSession, folder: str, max_slots: int = MAX_SLOTS
) -> Encoding | WideEncoding:
    """Load the latest encoding saved in the folder."""
    slots = VersionedFolder(spark, folder).read("slots")
    return (
        WideEncoding(slots)
        if slots.count() > max_slots
        else Encoding(_collect_slots(slots))
    )


def _collect_slots(slots: DataFrame) -> tuple[FeatureSlot, ...]:
    table = slots.select("idx", "column_name", "category").toArrow().sort_by("idx")
    return tuple(
        map(
            FeatureSlot, table["column_name"].to_pylist(), table["category"].to_pylist()
        )
    )


def _vector_metadata(attributes: list[dict], n_numeric: int) -> dict:
    """Build ML attribute metadata marking the last ``n_numeric`` slots numeric and the rest binary.

    Trees choose split thresholds for numeric slots from a sample, which would miss rare categories.
    """
    n_binary = len(attributes) - n_numeric
    attrs_by_type = {"binary": attributes[:n_binary], "numeric": attributes[n_binary:]}
    non_empty_attrs = {
        attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
    }
    return {"ml_attr": {"num_attrs": len(attributes), "attrs": non_empty_attrs}}


def _build_slot_table(
    df: DataFrame, features: FeatureColumns, drop_last: bool
) -> DataFrame:
    """Build the slot table on the cluster, collecting only each column's cardinality."""
    index_df = category_index(df, features.categorical)
    cardinalities = dict(index_df.groupBy("column_name").count().collect())
    slot_ranges, offset = [], 0
    for column in features.categorical:
        width = max(cardinalities.get(column, 0) - drop_last, 0)
        slot_ranges.append((column, offset, width))
        offset += width
    numeric_slots = [
        (offset + i, column, column, None) for i, column in enumerate(features.numeric)
    ]
    spark = df.sparkSession
    return (
        index_df.join(
            create_local_df(
                spark, slot_ranges, "column_name string, start int, width int"
            ),
            "column_name",
        )
        .filter("category_index < width")
        .selectExpr(
            "int(start + category_index) AS idx",
            f"column_name || '{NAME_INFIX}' || category AS feature_name",
            "column_name",
            "category",
        )
        .union(create_local_df(spark, numeric_slots, SLOT_SCHEMA))
    )
