"""Evaluation metrics for binary classifiers, computed from a predictions table.

Every metric expects the ``label``, ``score`` and ``prediction`` columns returned by
``filter_valid_predictions``, treats class 1 as positive, and is computed per ``by`` group. A metric
that is undefined for a group, such as recall without positives, is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions.fractions import fraction_sort_key, ratio
from tallyfit.functions.sql_text import is_finite_sql, named
from tallyfit.operators.areas import AUC_EXPRESSIONS, compute_roc_auc
from tallyfit.operators.curves import score_curve
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.ordering import estimate_slice_boundaries

IS_VALID = f"label IN (0, 1) AND prediction IN (0, 1) AND {is_finite_sql('score')}"
CONFUSION_CONDITIONS = {
    "tn": "label = 0 AND prediction = 0",
    "fp": "label = 0 AND prediction = 1",
    "fn": "label = 1 AND prediction = 0",
    "tp": "label = 1 AND prediction = 1",
}
# True and false positives are aggregated along with the scores to avoid an extra scan per report.
_PREDICTED_POSITIVE_COUNTS = {
    "hits": f"count_if({CONFUSION_CONDITIONS['tp']})",
    "false_alarms": f"count_if({CONFUSION_CONDITIONS['fp']})",
}


def filter_valid_predictions(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    prediction: str = "prediction",
) -> DataFrame:
    """Keep rows with a finite score and a 0/1 label and prediction, using standard column names."""
    column_mapping = {"label": label, "score": score, "prediction": prediction}
    aliases = {
        name: F.col(source) for name, source in column_mapping.items() if source != name
    }
    return df.withColumns(aliases).filter(IS_VALID)


def confusion_counts(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp``. Invalid rows are counted in ``n_skipped``."""
    count_exprs = (
        F.expr(f"count_if(_valid AND {condition}) AS {name}")
        for name, condition in CONFUSION_CONDITIONS.items()
    )
    flagged_df = df.withColumn("_valid", F.expr(f"coalesce({IS_VALID}, false)"))
    return flagged_df.groupBy(*by).agg(
        *count_exprs, F.expr("count_if(NOT _valid) AS n_skipped")
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions, from the ``confusion_counts`` columns."""
    return ratio("tp + tn", "tn + fp + fn + tp")


def build_confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows of ``label``, ``prediction`` and ``n`` per group, including zero counts."""
    stack_sql = "stack(4, 0D, 0D, tn, 0D, 1D, fp, 1D, 0D, fn, 1D, 1D, tp) AS (label, prediction, n)"
    return confusion_counts(scored_df, by).select(*by, F.expr(stack_sql))


def rates_by_class(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall, F1 and FPR, treating each class in turn as positive."""
    stack_sql = "stack(2, 0D, tn, fn, fp, tp, 1D, tp, fp, fn, tn) AS (class_label, tp, fp, fn, tn)"
    return (
        confusion_counts(scored_df, by)
        .select(*by, F.expr(stack_sql))
        .select(
            *by,
            "class_label",
            F.expr("tp + fn AS support"),
            ratio("tp", "tp + fp").alias("precision"),
            ratio("tp", "tp + fn").alias("recall"),
            ratio("2 * tp", "2 * tp + fp + fn").alias("f1"),
            ratio("fp", "fp + tn").alias("fpr"),
        )
    )


def performance_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, exact ROC and PR AUC, accuracy and rates.

    ``auc_*`` rank by the score and ``hard_auc_*`` by the 0/1 prediction. With one label per row the
    three micro-averages all equal accuracy; see ``rates_by_class`` for per-class metrics.
    """
    recall = "try_divide(tp, tp + fn)"
    base_rate = "try_divide(tp + fn, n)"
    precision = f"coalesce(try_divide(tp, tp + fp), {base_rate})"
    hard_auc_pr = (
        f"{recall} * {precision} + (1 - {recall}) * ({precision} + {base_rate}) / 2"
    )
    accuracy_expr = accuracy()
    sum_exprs = {
        count: f"sum({count})" for count in ("pos", "neg", *_PREDICTED_POSITIVE_COUNTS)
    }
    totals_df = (
        score_curve(scored_df, by, _PREDICTED_POSITIVE_COUNTS)
        .groupBy(*by)
        .agg(*named(sum_exprs | AUC_EXPRESSIONS))
    )
    return _with_confusion_counts(totals_df).select(
        *by,
        "n",
        *CONFUSION_CONDITIONS,
        "auc_roc",
        "auc_pr",
        F.expr(f"({recall} + try_divide(tn, tn + fp)) / 2 AS hard_auc_roc"),
        F.expr(f"{hard_auc_pr} AS hard_auc_pr"),
        accuracy_expr.alias("accuracy"),
        accuracy_expr.alias("micro_f1"),
        accuracy_expr.alias("micro_precision"),
        accuracy_expr.alias("micro_recall"),
        ratio("fn", "fn + tp").alias("fpr_class_0"),
        ratio("tp", "tp + fn").alias("tpr_class_1"),
    )


def segment_report(
    scored_df: DataFrame, segments_df: DataFrame, join_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute actual and predicted positive rates, accuracy and ROC AUC per segment.

    ``segments_df`` has one row per ``join_key``, and its other columns identify the segment.
    Predictions with no matching key are assigned to the null segment.
    """
    by = [*by, *(column for column in segments_df.columns if column != join_key)]
    joined_df = join_lookup(scored_df, segments_df, [join_key])
    return _with_confusion_counts(
        compute_roc_auc(
            joined_df,
            by,
            _PREDICTED_POSITIVE_COUNTS,
            estimate_slice_boundaries(scored_df, "score"),
        )
    ).select(
        *by,
        "n",
        ratio("tp + fn", "n").alias("positive_rate"),
        ratio("tp + fp", "n").alias("predicted_rate"),
        accuracy().alias("accuracy"),
        "auc_roc",
    )


def rank_models(
    scored_df: DataFrame, model_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return each model's accuracy, ROC AUC and AUC rank (``place``) in its ``within`` group.

    AUCs are compared as exact fractions. Nulls rank last, and ties are broken by model name.
    """
    auc_sort_key = fraction_sort_key("wins", "pairs", max_digits=26)
    rank_window = Window.partitionBy(*within).orderBy(
        auc_sort_key.desc_nulls_last(), model_col
    )
    return _with_confusion_counts(
        compute_roc_auc(scored_df, [*within, model_col], _PREDICTED_POSITIVE_COUNTS)
    ).select(
        *within,
        model_col,
        "n",
        accuracy().alias("accuracy"),
        "auc_roc",
        F.row_number().over(rank_window).alias("place"),
    )


def _with_confusion_counts(totals_df: DataFrame) -> DataFrame:
    """Derive ``n`` and the confusion counts from each group's aggregated counts."""
    count_exprs = {
        "n": "pos + neg",
        "tn": "neg - false_alarms",
        "fp": "false_alarms",
        "fn": "pos - hits",
        "tp": "hits",
    }
    return totals_df.selectExpr(
        "*", *(f"coalesce({sql}, 0) AS {name}" for name, sql in count_exprs.items())
    )
