"""Index categories from 0 by descending frequency, with ties in code point order.

The index stays in a distributed DataFrame, so a vocabulary may be as large as the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import identifier
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.ordering import with_row_number
from tallyfit.operators.rates import group_counts_by_column


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``category`` and count ``n`` for each non-null value, cast to string."""
    strings_df = df.selectExpr(
        *(f"string({identifier(c)}) AS {identifier(c)}" for c in columns)
    )
    return group_counts_by_column(strings_df, columns, {}).filter(
        "category IS NOT NULL"
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with each value's ``category_index`` within its column."""
    counts_df = category_counts(df, columns)
    return with_row_number(
        counts_df, ["column_name"], [F.desc("n"), "category"], "category_index"
    )


def with_category_index(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the category index of ``input_col``, or null if the value is null."""
    value = F.col(input_col)
    counts_df = (
        df.filter(value.isNotNull()).groupBy(input_col).agg(F.expr("count(*) AS _rows"))
    )
    index_df = with_row_number(
        counts_df, [], [F.desc("_rows"), value.cast("string")], output_col
    )
    return join_lookup(df, index_df.drop("_rows"), [input_col])
