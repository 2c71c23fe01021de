"""DuckDB reference queries for the jobs that use saved models."""

from tallyfit.plans.census_sql import (
    ARRIVED_CTE,
    HAS_FINITE_NUMERICS,
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
)
from tallyfit.plans.evaluation_sql import METRICS_REPORT_SELECT

_FEATURE_VALUE_EXPR = "CASE feature {} {} ELSE 0 END".format(
    " ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_COLUMNS),
    " ".join(
        f"WHEN '{name}' THEN IF({name} = category, 1, 0)"
        for name in CATEGORICAL_COLUMNS
    ),
)


def _record_model_pairs_cte(kind: str) -> str:
    """Build the ``wanted`` CTE, which pairs each scorable record with each model of ``kind``."""
    return f"""{ARRIVED_CTE}, wanted AS (
        FROM arrived JOIN saved_models ON kind = '{kind}' AND {HAS_FINITE_NUMERICS}
    )"""


def _tree_scores_sql(kind: str, probability_expr: str) -> str:
    """Build a recursive query that traverses each tree per record and aggregates leaf values."""
    return f"""
    WITH RECURSIVE {_record_model_pairs_cte(kind)}, walk AS (
        SELECT model_id, record_id, tree_no, node_no
        FROM wanted JOIN model_nodes USING (model_id) WHERE node_no = 1
        UNION ALL
        SELECT model_id, record_id, tree_no, 2 * node_no + IF({_FEATURE_VALUE_EXPR} <= cut, 0, 1)
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) JOIN arrived USING (record_id)
        WHERE feature IS NOT NULL AND cut IS NOT NULL
    ), leaves AS (
        FROM walk JOIN model_nodes USING (model_id, tree_no, node_no)
        WHERE feature IS NULL OR cut IS NULL
    )
    SELECT model_id, record_id, {probability_expr} AS probability,
           CAST(probability > threshold AS DOUBLE) AS prediction
    FROM wanted LEFT JOIN leaves USING (model_id, record_id) GROUP BY model_id, record_id, threshold
    """


SCORE_SAVED_LOGISTIC = f"""
WITH {_record_model_pairs_cte("logistic")}
SELECT model_id, record_id,
       1 / (1 + exp(-intercept - coalesce(sum(coef * {_FEATURE_VALUE_EXPR} ORDER BY feature, category), 0)))
           AS probability,
       CAST(probability > threshold AS DOUBLE) AS prediction
FROM wanted LEFT JOIN model_weights USING (model_id)
GROUP BY model_id, record_id, intercept, threshold
"""

SCORE_SAVED_BOOSTED = _tree_scores_sql(
    "boosted",
    "1 / (1 + exp(-2 * coalesce(sum(tree_weight * node_value ORDER BY tree_no), 0)))",
)

SCORE_SAVED_FOREST = _tree_scores_sql("forest", "avg(node_value ORDER BY tree_no)")

EVALUATE_SAVED_MODELS = f"""
WITH valid AS MATERIALIZED (
    SELECT model_id AS model_name, CAST(income = ' >50K' AS DOUBLE) AS label,
           round(probability, 12) AS score, prediction
    FROM (({SCORE_SAVED_LOGISTIC}) UNION ALL ({SCORE_SAVED_BOOSTED})
          UNION ALL ({SCORE_SAVED_FOREST}))
    JOIN (SELECT DISTINCT record_id, income FROM census_arrivals) USING (record_id)
    WHERE income IN (' >50K', ' <=50K') AND probability IS NOT NULL
)
SELECT model_id, kind, report.* EXCLUDE (model_name)
FROM ({METRICS_REPORT_SELECT}) AS report JOIN saved_models ON model_name = model_id
"""

SAVED_TREE_IMPORTANCES = """
SELECT model_id, feature, category, count(*) AS n_splits, sum(share) / n_trees AS importance
FROM (
    SELECT *, gain * n_rows / sum(gain * n_rows) OVER (PARTITION BY model_id, tree_no) AS share,
           count(DISTINCT tree_no) OVER (PARTITION BY model_id) AS n_trees
    FROM model_nodes WHERE feature IS NOT NULL AND cut IS NOT NULL AND gain > 0 AND n_rows > 0
)
GROUP BY model_id, feature, category, n_trees
ORDER BY model_id, importance DESC, feature, category NULLS FIRST
"""
