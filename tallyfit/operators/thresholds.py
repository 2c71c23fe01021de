"""Decision threshold selection for binary classifiers.

A threshold of 0.5 suits balanced classes. The base rate (the fraction of positives) compensates
for class imbalance. Both predict 1 when ``score > threshold``. The best-F1 threshold is an observed
score and predicts 1 when ``score >= threshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.fractions import fraction_sort_key, ratio
from tallyfit.functions.predicates import is_finite
from tallyfit.operators.curves import F1_DENOMINATOR, F1_NUMERATOR, score_curve
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.metrics import filter_valid_predictions

# After a curve's first point, F1 can increase only at thresholds that add a true positive.
_IS_BEST_F1_CANDIDATE = "pos > 0 OR tp + fp = neg"


def best_f1_threshold(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``threshold`` with the highest ``f_measure``; ties go to the highest threshold."""
    candidates_df = score_curve(scored_df, by).filter(_IS_BEST_F1_CANDIDATE)
    best_df = candidates_df.groupBy(*by).agg(_best_f1_point().alias("best"))
    return best_df.select(*by, "best.*").select(
        *by, "threshold", ratio(F1_NUMERATOR, F1_DENOMINATOR).alias("f_measure")
    )


def compare_threshold_policies(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the threshold, confusion counts and F1 for 'half', 'base_rate' and 'best_f1'.

    All three policies are evaluated from a single score curve.
    """
    grouped_curve = score_curve(scored_df, by).groupBy(*by)
    policies_df = grouped_curve.agg(
        _point_above_threshold("0.5D").alias("half"),
        _point_above_threshold("positives / (positives + negatives)").alias(
            "base_rate"
        ),
        _best_f1_point().alias("best_f1"),
    )
    return (
        policies_df.unpivot(list(by), None, "policy", "point")
        .select(*by, "policy", "point.*")
        .select(
            *by,
            "policy",
            "threshold",
            F.expr("negatives - fp AS tn"),
            "fp",
            F.expr("positives - tp AS fn"),
            "tp",
            ratio(F1_NUMERATOR, F1_DENOMINATOR).alias("f1"),
        )
    )


def reclassify_at_base_rate(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``threshold`` and ``new_prediction`` to every row that has a finite score.

    The threshold is the mean label of the group's valid rows. Rows with an unknown label are also
    classified. Both columns are null if a group has no valid rows.
    """
    base_rates_df = (
        filter_valid_predictions(predictions_df)
        .groupBy(*by)
        .agg(F.avg("label").alias("threshold"))
    )
    scored_df = join_lookup(
        predictions_df.filter(is_finite("score")).drop("threshold"), base_rates_df, by
    )
    return scored_df.withColumn("new_prediction", F.expr("double(score > threshold)"))


def _best_f1_point() -> Column:
    """Build an aggregate that selects the highest-F1 point, comparing F1 as an exact fraction."""
    point = F.expr("struct(threshold, tp, fp, positives, negatives)")
    sort_key = F.struct(fraction_sort_key(F1_NUMERATOR, F1_DENOMINATOR), "threshold")
    return F.max_by(point, F.when(F.expr(_IS_BEST_F1_CANDIDATE), sort_key))


def _point_above_threshold(threshold_sql: str) -> Column:
    """Build an aggregate with the same fields as ``_best_f1_point`` for ``score > threshold``."""
    return F.expr(f"""struct(
            max({threshold_sql}) AS threshold,
            sum(IF(threshold > {threshold_sql}, pos, 0)) AS tp,
            sum(IF(threshold > {threshold_sql}, neg, 0)) AS fp,
            sum(pos) AS positives,
            sum(neg) AS negatives)""")
