"""DuckDB reference queries for the loading jobs. They parse the archived CSV lines in SQL."""

from tallyfit.plans import rate_reports_sql as reports
from tallyfit.plans.census import FIELDS

_NUMBER_PATTERN = r"'[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'"
_FIELD_POSITIONS = {name: position for position, name in enumerate(FIELDS, start=1)}
_TYPED_FIELDS = ", ".join(
    (
        f"nullif(fields[{i}], '') AS {name}"
        if FIELDS[name] == "string"
        else f"IF(regexp_full_match(fields[{i}], {_NUMBER_PATTERN}), "
        f"TRY_CAST(trim(fields[{i}], ' ' || chr(9)) AS DOUBLE), NULL) AS {name}"
    )
    for name, i in _FIELD_POSITIONS.items()
)
_TRIMMED_FIELDS = ", ".join(
    f"nullif(trim({name}, ' '), '') AS {name}" if data_type == "string" else name
    for name, data_type in FIELDS.items()
)
_MALFORMED_NUMBER_CASES = " ".join(
    f"WHEN fields[{i}] != '' AND NOT regexp_full_match(fields[{i}], {_NUMBER_PATTERN}) THEN '{name}'"
    for name, i in _FIELD_POSITIONS.items()
    if FIELDS[name] == "double"
)

PARSED_CTE = rf"""split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM census_lines WHERE trim(line_text, ' ' || chr(9)) != ''
), parsed AS (SELECT is_header, file_id, {_TYPED_FIELDS} FROM split
), loaded AS (SELECT * EXCLUDE (is_header) FROM parsed WHERE NOT is_header)"""

LOAD_CENSUS_TABLE = f"WITH {PARSED_CTE} SELECT * EXCLUDE (file_id) FROM loaded"
READ_CSV_HEADERLESS = f"WITH {PARSED_CTE} SELECT * EXCLUDE (is_header) FROM parsed"
CONVERT_CSV_TRIMMED = f"WITH {PARSED_CTE} SELECT {_TRIMMED_FIELDS} FROM loaded"

CSV_MALFORMED_LINES = f"""
WITH {PARSED_CTE}
SELECT file_id, line_no, line_text, CAST(len(fields) AS INTEGER) AS n_fields,
       CASE WHEN n_fields < 15 THEN 'too_few_fields' WHEN n_fields > 15 THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
       CASE {_MALFORMED_NUMBER_CASES} END AS bad_column
FROM split WHERE NOT is_header AND (n_fields != 15 OR bad_column IS NOT NULL)
"""

CENSUS_REPORT_FROM_FILES = f"WITH {PARSED_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, group_value, position, measure, measure_value
    FROM (
        SELECT {group_col} AS group_value, CAST(COLUMNS(* EXCLUDE ({group_col})) AS DOUBLE),
               row_number() OVER (ORDER BY {sort_col} DESC, {group_col} NULLS FIRST) AS position
        FROM ({sql.format(people="loaded")})
    ) UNPIVOT (measure_value FOR measure IN (COLUMNS(* EXCLUDE (group_value, position))))
    """
    for name, sql, group_col, sort_col in [
        ("marital_rates_by_occupation", reports.MARITAL_RATES, "occupation", "n"),
        ("bachelor_rate_by_education", reports.BACHELOR_RATES, "education", "n"),
        (
            "top_divorced_occupations",
            reports.MOST_DIVORCED,
            "occupation",
            "divorced_rate",
        ),
        (
            "top_bachelor_educations",
            reports.MOST_BACHELORS,
            "education",
            "bachelor_rate",
        ),
        (
            "high_income_by_occupation",
            reports.HIGH_INCOME_RATES,
            "occupation",
            "plus_50k",
        ),
    ]
)
