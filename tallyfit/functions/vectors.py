"""Conversions between Spark ML vectors and plain SQL values."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: str, indices: str, values: str) -> Column:
    """Build a sparse vector from columns holding its size, ascending indices and values.

    Spark has no built-in function for this, but its JSON parser can create a vector without leaving
    the JVM, and doubles round-trip exactly.
    """
    fields = F.expr(
        f"struct(0Y AS type, {size} AS size, {indices} AS indices, {values} AS values)"
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def nonzero_indices(vector: str) -> Column:
    """Return the zero-based indices of the vector's non-zero entries, in ascending order."""
    fields = F.unwrap_udt(vector)
    dense_indices = F.array_compact(
        F.transform(fields["values"], lambda v, i: F.when(v != 0, i))
    )
    return F.coalesce(fields["indices"], dense_indices)


def nonzero_values(vector: str) -> Column:
    """Return the vector's non-zero values, in the same order as ``nonzero_indices``."""
    return F.array_remove(F.unwrap_udt(vector)["values"], 0.0)
