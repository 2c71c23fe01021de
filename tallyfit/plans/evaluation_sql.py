"""DuckDB reference queries for the evaluation jobs."""

from tallyfit.plans.census_sql import ARRIVED_CTE, IS_VALID, hits, share, utc_date

_VALID_CTE = f"valid AS (SELECT * FROM prediction_log WHERE {IS_VALID})"


def confusion_counts_sql(
    predicted: str = "prediction = 1", counted: str = "true"
) -> str:
    """Build the TN, FP, FN and TP aggregates over rows matching the ``counted`` predicate."""
    return f"""{hits(f"{counted} AND label = 0 AND NOT ({predicted})")} AS tn,
               {hits(f"{counted} AND label = 0 AND ({predicted})")} AS fp,
               {hits(f"{counted} AND label = 1 AND NOT ({predicted})")} AS fn,
               {hits(f"{counted} AND label = 1 AND ({predicted})")} AS tp"""


def _score_curve_sql(score_col: str) -> str:
    """Build a subquery of metrics per model, using each distinct ``score_col`` as a threshold."""
    return f"""(
        SELECT model_name, threshold,
               CAST(sum(pos) OVER above AS BIGINT) AS tp, CAST(sum(neg) OVER above AS BIGINT) AS fp,
               sum(pos) OVER whole AS positives, sum(neg) OVER whole AS negatives,
               tp / nullif(positives, 0) AS recall, tp / (tp + fp) AS precision,
               2 * tp / (tp + fp + positives) AS f_measure
        FROM (SELECT model_name, {score_col} AS threshold,
                     {hits("label = 1")} AS pos, {hits("label = 0")} AS neg
              FROM valid GROUP BY model_name, threshold)
        WINDOW whole AS (PARTITION BY model_name),
               above AS (PARTITION BY model_name ORDER BY threshold DESC)
    )"""


def _roc_auc_sql(table: str, group_by: str, score_col: str = "score") -> str:
    """Build a subquery of ROC AUC per group, computed from the sum of the positives' mid-ranks."""
    return f"""(
        SELECT {group_by}, count(*) AS n, avg(label) AS positive_rate, avg(prediction) AS predicted_rate,
               {share("label = prediction")} AS accuracy,
               (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                   / nullif(sum(label) * sum(1 - label), 0) AS auc_roc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col})
                        + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS mid_rank
              FROM {table})
        GROUP BY {group_by}
    )"""


def _pr_auc_sql(score_col: str) -> str:
    """Build a subquery of precision-recall AUC per model, using the trapezoidal rule."""
    return f"""(
        SELECT model_name, sum(strip) AS auc_pr
        FROM (SELECT model_name, (recall - lag(recall, 1, 0) OVER w)
                     * (precision + coalesce(lag(precision) OVER w, precision)) / 2 AS strip
              FROM {_score_curve_sql(score_col)} WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC))
        GROUP BY model_name
    )"""


METRICS_REPORT_SELECT = f"""
SELECT model_name, soft.n, tn, fp, fn, tp, soft.auc_roc, soft_pr.auc_pr,
       hard.auc_roc AS hard_auc_roc, hard_pr.auc_pr AS hard_auc_pr, soft.accuracy,
       soft.accuracy AS micro_f1, soft.accuracy AS micro_precision, soft.accuracy AS micro_recall,
       fn / nullif(fn + tp, 0) AS fpr_class_0, tp / nullif(fn + tp, 0) AS tpr_class_1
FROM (SELECT model_name, {confusion_counts_sql()} FROM valid GROUP BY model_name)
JOIN {_roc_auc_sql("valid", "model_name")} AS soft USING (model_name)
JOIN {_roc_auc_sql("valid", "model_name", "prediction")} AS hard USING (model_name)
JOIN {_pr_auc_sql("score")} AS soft_pr USING (model_name)
JOIN {_pr_auc_sql("prediction")} AS hard_pr USING (model_name)
"""

METRICS_REPORT = f"WITH {_VALID_CTE} {METRICS_REPORT_SELECT}"

CONFUSION_MATRIX = f"""
WITH {_VALID_CTE}
SELECT model_name, CAST(actual AS DOUBLE) AS label, CAST(predicted AS DOUBLE) AS prediction,
       {hits("valid.label = actual AND valid.prediction = predicted")} AS n
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM valid) valid
GROUP BY model_name, actual, predicted
"""

CLASS_RATES = f"""
WITH {_VALID_CTE}, viewed AS (
    SELECT model_name, class_label, CAST(label = class_label AS INTEGER) AS label,
           CAST(prediction = class_label AS INTEGER) AS prediction
    FROM (SELECT *, CAST(unnest([0, 1]) AS DOUBLE) AS class_label FROM valid)
)
SELECT model_name, class_label, tp + fn AS support, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       fp / nullif(fp + tn, 0) AS fpr
FROM (SELECT model_name, class_label, {confusion_counts_sql()} FROM viewed GROUP BY model_name, class_label)
"""

ROC_PR_CURVES = f"""
WITH {_VALID_CTE}
SELECT model_name, threshold, tp, fp, fp / nullif(negatives, 0) AS fpr, recall, precision
FROM {_score_curve_sql("score")}
"""

F_MEASURE_CURVE = f"WITH {_VALID_CTE} SELECT model_name, threshold, f_measure FROM {_score_curve_sql('score')}"

BEST_THRESHOLD = f"""
{F_MEASURE_CURVE}
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f_measure DESC, threshold DESC) = 1
"""

COMPARE_THRESHOLDS = f"""
WITH {_VALID_CTE}, cuts AS (
    SELECT DISTINCT model_name, 'half' AS policy, CAST(0.5 AS DOUBLE) AS threshold FROM valid
    UNION ALL SELECT model_name, 'base_rate', avg(label) FROM valid GROUP BY model_name
    UNION ALL SELECT model_name, 'best_f1', threshold FROM ({BEST_THRESHOLD})
)
SELECT model_name, policy, threshold,
       {confusion_counts_sql("score > threshold OR policy = 'best_f1' AND score = threshold")},
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM valid JOIN cuts USING (model_name) GROUP BY model_name, policy, threshold
"""

BASE_RATE_PREDICTIONS = f"""
SELECT record_id, model_name, score,
       avg(label) FILTER (WHERE {IS_VALID}) OVER (PARTITION BY model_name) AS threshold,
       CAST(score > threshold AS DOUBLE) AS new_prediction
FROM prediction_log WHERE isfinite(score)
"""

METRICS_BY_OCCUPATION = f"""
WITH {_VALID_CTE}, {ARRIVED_CTE}, placed AS (FROM valid LEFT JOIN arrived USING (record_id))
SELECT * FROM {_roc_auc_sql("placed", "model_name, occupation")}
"""

WEEKLY_MODEL_RANKING = f"""
WITH {_VALID_CTE}, dated AS (
    SELECT *, CAST(date_trunc('week', {utc_date("scored_at")}) AS DATE) AS week_start FROM valid
)
SELECT week_start, model_name, n, accuracy, auc_roc,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY auc_roc DESC NULLS LAST, model_name)
            AS INTEGER) AS place
FROM {_roc_auc_sql("dated", "week_start, model_name")}
"""
