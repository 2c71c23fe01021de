"""DuckDB reference queries for the label, feature and split jobs."""

from tallyfit.plans.census_sql import (
    ARRIVED_CTE,
    SPLIT_BUCKET,
    HAS_FINITE_NUMERICS,
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    USABLE_CTE,
    unpivot_columns,
    hits,
)


def _layout_cte(table: str, dropped: int) -> str:
    """Build the ``layout`` CTE of feature indices fitted on ``table``.

    The ``dropped`` least frequent categories of each column are omitted.
    """
    return f"""ranked AS (
        SELECT column_no, column_name, category,
               row_number() OVER (PARTITION BY column_no ORDER BY count(*) DESC, category) AS place
        FROM ({unpivot_columns(table, CATEGORICAL_COLUMNS, "category")}) GROUP BY column_no, column_name, category
        QUALIFY place <= count(*) OVER (PARTITION BY column_no) - {dropped}
        UNION ALL
        SELECT {len(CATEGORICAL_COLUMNS)}, unnest({list(NUMERIC_COLUMNS)}), NULL, unnest(range({len(NUMERIC_COLUMNS)}))
    ), layout AS (
        SELECT CAST(row_number() OVER (ORDER BY column_no, place) - 1 AS INTEGER) AS idx,
               column_name, category
        FROM ranked
    )"""


def _vectors_cte(table: str, key: str) -> str:
    """Build the ``vectors`` CTE with a sparse feature vector for each row of ``table``."""
    return f"""entries AS (
        SELECT {key}, idx, CAST(1 AS DOUBLE) AS value
        FROM ({unpivot_columns(table, CATEGORICAL_COLUMNS, "category")}) JOIN layout USING (column_name, category)
        UNION ALL
        SELECT {key}, idx, value
        FROM ({unpivot_columns(table, NUMERIC_COLUMNS, "value")}) JOIN layout USING (column_name)
    ), vectors AS (
        SELECT {key}, (SELECT CAST(count(*) AS INTEGER) FROM layout) AS n_slots,
               coalesce(list(idx ORDER BY idx) FILTER (WHERE value != 0), []) AS slots,
               coalesce(list(value ORDER BY idx) FILTER (WHERE value != 0), []) AS slot_values
        FROM entries GROUP BY {key}
    )"""


INDEX_CATEGORIES = f"""
SELECT column_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS category_index
FROM ({unpivot_columns("census_records", CATEGORICAL_COLUMNS, "category")})
WHERE category IS NOT NULL GROUP BY column_name, category
"""

INDEX_MANY_CATEGORIES = """
SELECT l_orderkey, l_linenumber, l_partkey, part_index
FROM lineitem LEFT JOIN (
    SELECT l_partkey,
           row_number() OVER (ORDER BY count(*) DESC, CAST(l_partkey AS VARCHAR)) - 1 AS part_index
    FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY l_partkey
) USING (l_partkey)
"""

INDEX_LABEL = f"""
WITH high AS (
    SELECT CAST({hits("income = ' >50K'")} <= {hits("income = ' <=50K'")} AS DOUBLE) AS label
    FROM census_records
)
SELECT row_id, income,
       CASE income WHEN ' >50K' THEN (FROM high) WHEN ' <=50K' THEN 1 - (FROM high) END AS label
FROM census_records
"""

FEATURE_NAMES = f"""
WITH {USABLE_CTE}, {_layout_cte("usable", dropped=1)}
SELECT idx, column_name || coalesce('classVec_' || category, '') AS feature_name, column_name,
       category
FROM layout
"""

BUILD_FEATURE_TABLE = f"""
WITH {USABLE_CTE}, {_layout_cte("usable", dropped=1)}, {_vectors_cte("usable", "row_id")}
SELECT row_id, label, n_slots, slots, slot_values, usable.* EXCLUDE (row_id, label, training)
FROM usable JOIN vectors USING (row_id)
"""

ENCODE_NEW_RECORDS = f"""
WITH {USABLE_CTE}, {ARRIVED_CTE},
learned_from AS (FROM usable WHERE training), scorable AS (FROM arrived WHERE {HAS_FINITE_NUMERICS}),
{_layout_cte("learned_from", dropped=0)}, {_vectors_cte("scorable", "record_id")}
SELECT * FROM vectors
"""

_CATEGORICAL_CHECKS = [f"""SELECT '{name}' AS column_name, count(*) AS n_records,
               {hits(f"{name} IS NULL")} AS n_missing,
               (SELECT count(DISTINCT {name}) FROM usable) AS n_known,
               count({name}) FILTER (WHERE {name} NOT IN (SELECT {name} FROM usable)) AS n_unseen
        FROM arrived""" for name in CATEGORICAL_COLUMNS]
_NUMERIC_CHECKS = [
    f"SELECT '{name}', count(*), count(*) - {hits(f'isfinite({name})')}, NULL, NULL FROM arrived"
    for name in NUMERIC_COLUMNS
]
VALIDATE_FEATURE_INPUTS = f"""
WITH {USABLE_CTE}, {ARRIVED_CTE}
SELECT *, n_missing = 0 AND (n_known IS NULL OR n_known >= 2 AND n_unseen = 0) AS passes
FROM ({" UNION ALL ".join(_CATEGORICAL_CHECKS + _NUMERIC_CHECKS)})
"""

_INVALID_CONDITIONS = {
    **{name: f"{name} IS NULL" for name in CATEGORICAL_COLUMNS},
    **{name: f"isfinite({name}) IS NOT TRUE" for name in NUMERIC_COLUMNS},
    "income": "(income IN (' >50K', ' <=50K')) IS NOT TRUE",
}
_HAS_ONE_INVALID_FIELD = (
    " + ".join(
        f"CAST({condition} AS INTEGER)" for condition in _INVALID_CONDITIONS.values()
    )
    + " = 1"
)
UNUSABLE_ROW_REASONS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {hits(condition)} AS n_rows, "
    f"{hits(f'{condition} AND {_HAS_ONE_INVALID_FIELD}')} AS n_sole_fault FROM census_records"
    for name, condition in _INVALID_CONDITIONS.items()
)

KEYED_SPLIT = f"""
SELECT row_id, {SPLIT_BUCKET} AS bucket, IF(bucket < 70, 'train', 'test') AS split FROM census_records
"""

SPLIT_CLASS_BALANCE = f"""
WITH {USABLE_CTE}
SELECT split, count(label) AS n, {hits("label = 1")} AS positives, avg(label) AS positive_rate
FROM (VALUES ('train', true), ('test', false)) AS sides(split, training)
LEFT JOIN usable USING (training)
GROUP BY split
"""
