"""Rate tables: the fraction of each group's rows that match a condition.

Null keys form their own group. A row whose condition is null does not match but still counts in
the denominator. Every table is a single aggregation with a map-side combine, so a skewed group
costs no more than a small one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.fractions import ratio
from tallyfit.functions.sql_text import identifier


def group_counts(
    df: DataFrame,
    by: Sequence[Column | str],
    conditions: Mapping[str, Column],
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's row count ``n`` and a match count for each named condition.

    Unlike rates, counts are additive across batches. For pre-aggregated input, ``weight_col``
    holds the number of records each row represents.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    count_exprs = [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*by).agg(F.sum(weight).alias("n"), *count_exprs)


def group_rates(
    df: DataFrame,
    by: Sequence[Column | str],
    conditions: Mapping[str, Column],
    digits: int | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's row count ``n`` and a match rate for each named condition.

    If ``digits`` is set, the rates are rounded half up.
    """
    rate_exprs = {name: ratio(identifier(name), "n", digits) for name in conditions}
    return group_counts(df, by, conditions, weight_col).withColumns(rate_exprs)


def group_counts_by_column(
    df: DataFrame, columns: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute ``group_counts`` for each of several string columns in one scan.

    The groups are keyed by ``column_name`` and ``category``.
    """
    quoted_names = [identifier(column) for column in columns]
    flagged_df = df.select(
        *quoted_names,
        *(condition.alias(name) for name, condition in conditions.items())
    )
    unpivoted_df = flagged_df.unpivot(
        list(conditions), quoted_names, "column_name", "category"
    )
    return group_counts(
        unpivoted_df, ["column_name", "category"], {c: F.col(c) for c in conditions}
    )


def order_by_measure_desc(
    df: DataFrame,
    measure_col: str,
    tiebreakers: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Order by ``measure_col`` descending, then by ``tiebreakers`` ascending with nulls first.

    If ``limit`` is set, only that many rows are returned, which avoids a full sort.
    """
    sorted_df = df.orderBy(F.desc(measure_col), *tiebreakers)
    return sorted_df if limit is None else sorted_df.limit(limit)
