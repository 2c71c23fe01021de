"""DuckDB SQL templates for the five rate reports. ``{people}`` is the source table placeholder."""

from tallyfit.plans.census_sql import rounded_rate, share

MARITAL_RATES = f"""
SELECT occupation, count(*) AS n,
       {rounded_rate("starts_with(ltrim(marital_status, ' '), 'Married-')")} AS married_rate,
       {rounded_rate("contains(lower(marital_status), 'widow')")} AS widow_rate,
       {rounded_rate("ltrim(marital_status, ' ') = 'Divorced'")} AS divorce_rate,
       {rounded_rate("ltrim(marital_status, ' ') = 'Separated'")} AS separated_rate,
       {rounded_rate("ltrim(marital_status, ' ') = 'Never-married'")} AS bachelor_rate
FROM {{people}} GROUP BY occupation ORDER BY n DESC, occupation NULLS FIRST
"""

BACHELOR_RATES = f"""
SELECT education, count(*) AS n,
       {rounded_rate("ltrim(marital_status, ' ') = 'Never-married'")} AS bachelor_rate
FROM {{people}} GROUP BY education ORDER BY n DESC, education NULLS FIRST
"""

MOST_DIVORCED = f"""
SELECT occupation, {rounded_rate("marital_status = ' Divorced'")} AS divorced_rate
FROM {{people}} GROUP BY occupation ORDER BY divorced_rate DESC, occupation NULLS FIRST LIMIT 5
"""

MOST_BACHELORS = f"""
SELECT education, {rounded_rate("marital_status = ' Never-married'")} AS bachelor_rate
FROM {{people}} GROUP BY education ORDER BY bachelor_rate DESC, education NULLS FIRST LIMIT 5
"""

HIGH_INCOME_RATES = f"""
SELECT occupation, {share("income = ' >50K'")} AS plus_50k
FROM {{people}} GROUP BY occupation ORDER BY plus_50k DESC, occupation NULLS FIRST
"""
