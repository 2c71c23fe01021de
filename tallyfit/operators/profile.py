"""Data profiling: column metadata, row previews, summary statistics and extreme values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import is_finite_sql, identifier, text_literal


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest keys, using a per-task top-K instead of a full sort."""
    return df.orderBy(key).limit(num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name``, ``data_type``, ``n_rows`` and ``non_null`` per column."""
    struct_exprs = [
        f"struct({position} AS position, {text_literal(name)} AS column_name, "
        f"{text_literal(data_type)} AS data_type, count(*) AS n_rows, "
        f"count({identifier(name)}) AS non_null)"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_to_rows(df, struct_exprs)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation and range of each column's finite values."""
    return summarize_columns(
        df,
        columns,
        "count({0}) AS n, avg({0}) AS mean_value, stddev_samp({0}) AS stddev_value, "
        "min({0}) AS min_value, max({0}) AS max_value",
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Return one summary row per numeric column, keyed by ``column_name``, in a single scan.

    ``agg_template`` is a SQL select list with ``{0}`` as a placeholder for the finite values.
    """
    struct_exprs = [
        f"struct({text_literal(name)} AS column_name, "
        + agg_template.format(
            f"IF({is_finite_sql(name)}, double({identifier(name)}), NULL)"
        )
        + ")"
        for name in columns
    ]
    return _aggregate_to_rows(df, struct_exprs)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the column's maximum finite value, pushing the filter down to the scan."""
    quoted_name = identifier(column)
    max_df = df.filter(is_finite_sql(column)).agg(F.max(quoted_name))
    return df.filter(F.col(quoted_name) == max_df.scalar())


def _aggregate_to_rows(df: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Aggregate the table into the given structs and return each of them as a row."""
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").selectExpr(
        "inline(entries)"
    )
