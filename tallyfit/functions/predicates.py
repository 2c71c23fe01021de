"""Row predicates for rate tables and filters. Each predicate returns null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import is_finite_sql


def equals(column: str, value: str) -> Column:
    """Check whether the column equals ``value`` exactly, including case and whitespace."""
    return F.col(column) == value


def equals_trimmed(column: str, value: str) -> Column:
    """Check whether the column equals ``value`` after left-trimming spaces (U+0020 only)."""
    return F.ltrim(column) == value


def starts_with_trimmed(column: str, prefix: str) -> Column:
    """Check whether the column starts with ``prefix`` after left-trimming spaces (U+0020 only)."""
    return F.ltrim(column).startswith(prefix)


def contains_ignore_case(column: str, substring: str) -> Column:
    """Check whether the column contains ``substring``, ignoring case."""
    return F.lower(column).contains(substring.lower())


def is_finite(column: str) -> Column:
    """Check that the column is neither NaN nor infinite."""
    return F.expr(is_finite_sql(column))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
