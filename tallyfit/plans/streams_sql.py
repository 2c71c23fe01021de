"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tallyfit.plans.census_sql import ARRIVED_CTE, IS_VALID, hits, share, utc_date
from tallyfit.plans.evaluation_sql import confusion_counts_sql
from tallyfit.plans.loading_sql import PARSED_CTE
from tallyfit.plans.rate_reports_sql import MARITAL_RATES
from tallyfit.plans.serving_sql import SCORE_SAVED_LOGISTIC

STREAM_CSV_INGEST = f"WITH {PARSED_CTE} SELECT * FROM loaded"
STREAM_MARITAL_RATES = f"WITH {ARRIVED_CTE} {MARITAL_RATES.format(people='arrived')}"
STREAM_SCORE_ARRIVALS = SCORE_SAVED_LOGISTIC

STREAM_DAILY_HIGH_INCOME = f"""
WITH {ARRIVED_CTE}
SELECT {utc_date("surveyed_at")} AS survey_day, occupation, count(*) AS n,
       count(income) AS n_answered, {share("income = ' >50K'")} AS plus_50k
FROM arrived GROUP BY survey_day, occupation
"""

REFRESH_HIGH_INCOME_RATES = f"""
WITH {ARRIVED_CTE}
SELECT occupation, count(*) AS n, {hits("income = ' >50K'")} AS n_high, n_high / n AS plus_50k
FROM (SELECT occupation, income FROM census_records
      UNION ALL SELECT occupation, income FROM arrived)
GROUP BY occupation
"""

STREAM_DAILY_CONFUSION = f"""
SELECT model_name, {utc_date("scored_at")} AS score_day, {confusion_counts_sql(counted=IS_VALID)},
       count(*) - tn - fp - fn - tp AS n_skipped,
       (tp + tn) / nullif(tn + fp + fn + tp, 0) AS accuracy
FROM prediction_log GROUP BY model_name, score_day
"""
