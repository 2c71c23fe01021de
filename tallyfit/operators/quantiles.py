"""Quantiles of numeric columns, exact or with a bounded rank error.

Null and non-finite values are ignored per column. The result has one row per input column, keyed
by ``column_name``, where ``n`` counts the remaining values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import (
    double_array,
    double_literal,
    is_finite_sql,
    identifier,
)
from tallyfit.operators.ordering import (
    estimate_slice_boundaries,
    coalesce_for_sketch,
    with_slice_id,
)
from tallyfit.operators.profile import summarize_columns
from tallyfit.sources.tables import create_local_df
from tallyfit.sources.workspace import checkpoint_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact quantiles by linear interpolation at sorted position ``p * (n - 1)``.

    Spark's ``percentile`` collects a column's distinct values in one task. This scans the table
    once to count them, and then sorts only the few slices that contain a target position.
    """
    numeric_df = df.selectExpr(
        *(f"double({identifier(c)}) AS {identifier(c)}" for c in columns)
    )
    values_df = numeric_df.unpivot([], None, "column_name", "value").filter(
        is_finite_sql("value")
    )
    counts_df = checkpoint_df(
        values_df.groupBy("column_name", "value").agg(F.expr("count(*) AS copies"))
    )
    sliced_df = with_slice_id(
        counts_df, "value", estimate_slice_boundaries(counts_df, "value")
    )
    target_slices_df = _find_quantile_slices(sliced_df, [0, *quantiles.values(), 1])
    slice_window = (
        "PARTITION BY column_name, _slice ORDER BY value ROWS UNBOUNDED PRECEDING"
    )
    ranked_df = sliced_df.join(
        F.broadcast(target_slices_df), ["column_name", "_slice"]
    ).selectExpr("*", f"earlier + sum(copies) OVER ({slice_window}) AS running_copies")
    column_names_df = create_local_df(
        df.sparkSession, [[c] for c in columns], "column_name string"
    )
    return (
        ranked_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(max(total_copies), 0) AS n"),
            F.expr("min(value) AS min_value"),
            *(
                F.expr(_interpolated_quantile_sql(p)).alias(name)
                for name, p in quantiles.items()
            ),
            F.expr("max(value) AS max_value"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles whose ranks are within ``rank_error * n`` of the targets.

    One scan builds mergeable sketches; no values are shuffled.
    """
    probabilities_sql = double_array(quantiles.values())
    accuracy = math.ceil(1 / rank_error)
    summary_df = summarize_columns(
        coalesce_for_sketch(df),
        columns,
        f"count({{0}}) AS n, percentile_approx({{0}}, {probabilities_sql}, {accuracy}) AS found",
    )
    quantile_exprs = (
        f"found[{i}] AS {identifier(name)}" for i, name in enumerate(quantiles)
    )
    return summary_df.selectExpr("column_name", "n", *quantile_exprs)


def _find_quantile_slices(
    sliced_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return at most two slices per column and quantile, with row offsets and column totals."""
    position = "share * (total_copies - 1)"
    contains_position = (
        f"earlier <= ceil({position}) AND floor({position}) < earlier + size"
    )
    return (
        sliced_df.groupBy("column_name", "_slice")
        .agg(F.expr("sum(copies) AS size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY column_name ORDER BY _slice) - size AS earlier",
            "sum(size) OVER (PARTITION BY column_name) AS total_copies",
        )
        .filter(f"exists({double_array(probabilities)}, share -> {contains_position})")
    )


def _interpolated_quantile_sql(probability: float) -> str:
    """Build a SQL aggregate that interpolates a quantile from a column's ranked distinct values."""
    position = f"({double_literal(probability)} * (total_copies - 1))"
    lower = f"min(IF(running_copies > floor({position}), value, NULL))"
    upper = f"min(IF(running_copies > ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )
