"""DuckDB reference queries for the exploration jobs."""

from tallyfit.plans import rate_reports_sql as reports
from tallyfit.plans.census import FIELDS
from tallyfit.plans.census_sql import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    unpivot_columns,
    hits,
    rounded_rate,
    share,
)

MARITAL_RATES_BY_OCCUPATION = reports.MARITAL_RATES.format(people="census_records")
BACHELOR_RATE_BY_EDUCATION = reports.BACHELOR_RATES.format(people="census_records")
TOP_DIVORCED_OCCUPATIONS = reports.MOST_DIVORCED.format(people="census_records")
TOP_BACHELOR_EDUCATIONS = reports.MOST_BACHELORS.format(people="census_records")
HIGH_INCOME_BY_OCCUPATION = reports.HIGH_INCOME_RATES.format(people="census_records")
SQL_OVER_RESULT_VIEW = f"{MARITAL_RATES_BY_OCCUPATION} LIMIT 5"

HIGH_INCOME_RATE_SUMMARY = f"""
SELECT count(*) AS n, avg(plus_50k) AS mean_rate, stddev_samp(plus_50k) AS stddev_rate,
       min(plus_50k) AS min_rate, quantile_cont(plus_50k, 0.25) AS q25,
       quantile_cont(plus_50k, 0.5) AS q50, quantile_cont(plus_50k, 0.75) AS q75,
       max(plus_50k) AS max_rate
FROM ({HIGH_INCOME_BY_OCCUPATION})
"""

HIGH_INCOME_BY_EVERY_CATEGORY = f"""
SELECT column_name, category, count(*) AS n, {hits("income = ' >50K'")} AS n_high,
       {share("income = ' >50K'")} AS plus_50k
FROM ({unpivot_columns("census_records", CATEGORICAL_COLUMNS, "category")})
GROUP BY column_name, category
"""

MARITAL_STATUS_FLAGS = """
SELECT row_id, ltrim(marital_status, ' ') AS status_trimmed, lower(marital_status) AS status_lower,
       IF(marital_status = ' Divorced', 1, 0) AS is_divorced_exact,
       IF(status_trimmed = 'Divorced', 1, 0) AS is_divorced,
       IF(status_trimmed = 'Separated', 1, 0) AS is_separated,
       IF(status_trimmed = 'Never-married', 1, 0) AS is_bachelor,
       IF(starts_with(status_trimmed, 'Married-'), 1, 0) AS is_married,
       IF(contains(status_lower, 'widow'), 1, 0) AS is_widowed
FROM census_records
"""

RETURN_RATES_BY_PART = f"""
SELECT l_partkey, count(*) AS n,
       {rounded_rate("l_returnflag = 'R'")} AS returned_rate,
       {rounded_rate("l_linestatus = 'O'")} AS open_rate,
       {rounded_rate("isfinite(l_discount) AND l_discount > 0")} AS discounted_rate
FROM lineitem GROUP BY l_partkey ORDER BY n DESC, l_partkey NULLS FIRST
"""

PREVIEW_ROWS = "SELECT * FROM census_records ORDER BY row_id LIMIT 5"

COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type, "
    f"count(*) AS n_rows, count({name}) AS non_null FROM census_records"
    for position, (name, data_type) in enumerate(
        {"row_id": "bigint", **FIELDS}.items(), start=1
    )
)

DESCRIBE_AGE_EDUCATION = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n, avg({name}) AS mean_value, "
    f"stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value "
    f"FROM census_records WHERE isfinite({name})"
    for name in ("age", "education_num")
)

NUMERIC_QUARTILES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n, min({name}) AS min_value, "
    f"quantile_cont({name}, 0.25) AS q25, quantile_cont({name}, 0.5) AS q50, "
    f"quantile_cont({name}, 0.75) AS q75, max({name}) AS max_value "
    f"FROM census_records WHERE isfinite({name})"
    for name in NUMERIC_COLUMNS
)

ROWS_AT_MAX_GAIN = """
SELECT * FROM census_records
WHERE capital_gain = (SELECT max(capital_gain) FROM census_records WHERE isfinite(capital_gain))
"""
