"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

NUMERIC_COLUMNS = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
CATEGORICAL_COLUMNS = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
)

HAS_FINITE_NUMERICS = " AND ".join(f"isfinite({name})" for name in NUMERIC_COLUMNS)
SPLIT_BUCKET = (
    "CAST(CAST('0x' || substr(md5('100:' || row_id), 1, 8) AS BIGINT) % 100 AS INTEGER)"
)
IS_VALID = "label IN (0, 1) AND prediction IN (0, 1) AND isfinite(score)"

ARRIVED_CTE = "arrived AS (SELECT DISTINCT * FROM census_arrivals)"
USABLE_CTE = f"""complete AS (
    SELECT * FROM census_records
    WHERE {HAS_FINITE_NUMERICS} AND {" AND ".join(f"{name} IS NOT NULL" for name in CATEGORICAL_COLUMNS)}
      AND income IN (' >50K', ' <=50K')
), usable AS (
    SELECT *, {SPLIT_BUCKET} < 70 AS training,
           CAST(income = IF(2 * count_if(income = ' >50K') OVER () <= count(*) OVER (),
                            ' >50K', ' <=50K') AS DOUBLE) AS label
    FROM complete
)"""


def hits(condition: str) -> str:
    """Return SQL that counts a group's rows matching the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def share(condition: str) -> str:
    """Return SQL for the unrounded fraction of a group's rows matching the condition."""
    return f"{hits(condition)} / count(*)"


def rounded_rate(condition: str) -> str:
    """Return SQL for the match rate, rounded half up to two decimals using integer arithmetic."""
    return f"((200 * {hits(condition)} + count(*)) // (2 * count(*))) / 100"


def utc_date(column: str) -> str:
    """Return SQL for a timestamp's UTC date, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def unpivot_columns(table: str, columns: tuple[str, ...], value_col: str) -> str:
    """Return SQL that unpivots columns into ``column_no``, ``column_name`` and ``value_col``."""
    return " UNION ALL ".join(
        f"SELECT {i} AS column_no, '{name}' AS column_name, {name} AS {value_col}, * FROM {table}"
        for i, name in enumerate(columns)
    )
