"""Helpers for building SQL fragments safely.

Expressions that span many columns or model terms are built as SQL strings. A string takes one JVM
call, whereas the Column API needs several per operation.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return a string literal, hex-encoded so it is exact under every parser escaping mode."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Return a literal for a finite double that round-trips exactly."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    """Return an array literal of finite doubles. The array may be empty."""
    return f"CAST(array({', '.join(map(double_literal, values))}) AS ARRAY<DOUBLE>)"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum expressions pairwise to keep the expression tree shallow, even for thousands of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that excludes NaN and infinity and supports pushdown to file scans."""
    column = identifier(name)
    return f"({column} > double('-inf') AND {column} < double('inf'))"
