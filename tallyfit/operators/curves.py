"""Exact ROC, precision-recall and F1 curves.

The input is a DataFrame of valid predictions (see ``metrics.filter_valid_predictions``), and
``group_cols`` names the columns that identify a curve, such as the model. A curve has one point per
distinct score ``t``, for the rule "predict 1 where score >= t". Scores are not binned, and no task
holds more than a slice of any curve.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyfit.functions.fractions import ratio
from tallyfit.functions.sql_text import named
from tallyfit.operators.ordering import estimate_slice_boundaries, with_running_totals

F1_NUMERATOR = "2 * tp"
F1_DENOMINATOR = "tp + fp + positives"


def count_by_score(
    predictions: DataFrame, group_cols: Sequence[str], extra_aggs: Mapping[str, str]
) -> DataFrame:
    """Count positive (``pos``) and negative (``neg``) labels per group and distinct score.

    ``extra_aggs`` maps additional column names to SQL aggregates over the same rows.
    """
    aggregates = {
        "pos": "count_if(label = 1)",
        "neg": "count_if(label = 0)",
        **extra_aggs,
    }
    return predictions.groupBy(*group_cols, "score").agg(*named(aggregates))


def score_curve(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals to ``count_by_score`` and rename the score to ``threshold``.

    ``tp`` and ``fp`` count the rows of each class scoring at or above the threshold. ``positives``
    and ``negatives`` are the group's class totals.
    """
    counts_df = count_by_score(predictions, group_cols, extra_aggs or {})
    count_cols = ["pos", "neg", *(extra_aggs or {})]
    boundaries = estimate_slice_boundaries(predictions, "score")
    curve = with_running_totals(
        counts_df, group_cols, "score", count_cols, boundaries, descending=True
    )
    return curve.withColumnsRenamed(
        {
            "score": "threshold",
            "running_pos": "tp",
            "running_neg": "fp",
            "total_pos": "positives",
            "total_neg": "negatives",
        }
    )


def roc_pr_points(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fpr``, ``recall`` and ``precision`` at each threshold."""
    return score_curve(predictions, group_cols).select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        ratio("fp", "negatives").alias("fpr"),
        ratio("tp", "positives").alias("recall"),
        ratio("tp", "tp + fp").alias("precision"),
    )


def f1_curve(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``f_measure`` at each threshold."""
    return _f1_points(score_curve(predictions, group_cols), group_cols)


def downsampled_f1_curve(
    predictions: DataFrame, group_cols: Sequence[str] = (), n_points: int = 1000
) -> DataFrame:
    """Downsample the exact F1 curve for plotting, to at most ``1.5 * n_points`` points per group.

    Up to ``n_points`` thresholds are spaced evenly by rank, so short curves are kept in full. A
    narrow peak could fall between them, so recall is also divided into ``n_points / 2`` bands and
    the first threshold of each is kept. That threshold has the fewest false positives in its band,
    so the best retained F1 is within ``4 / n_points`` of the true maximum.
    """
    n_bands = n_points // 2
    is_rank_sample = f"(running_scores - 1) % ceil(total_scores / {n_points}) = 0"
    band_template = f"({{}}) * {n_bands} DIV nullif(positives, 0)"
    is_band_start = f"{band_template.format('tp')} > {band_template.format('tp - pos')}"
    curve = score_curve(predictions, group_cols, {"scores": "least(count(*), 1)"})
    return _f1_points(curve.filter(f"{is_rank_sample} OR {is_band_start}"), group_cols)


def _f1_points(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return curve.select(
        *group_cols, "threshold", ratio(F1_NUMERATOR, F1_DENOMINATOR).alias("f_measure")
    )
