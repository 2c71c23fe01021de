"""Census table schemas and readers, and the income classification problem.

String values normally retain the leading space from the original CSV line, as in ``' Divorced'``,
and are used exactly as stored unless a job documents otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyfit.functions.predicates import (
    contains_ignore_case,
    equals,
    equals_trimmed,
    starts_with_trimmed,
)
from tallyfit.operators.csv_checks import MAX_LOADABLE_FIELDS, loadable_lines
from tallyfit.operators.encoding import FeatureColumns
from tallyfit.operators.examples import PreparedDataset, ProblemSpec, prepare_dataset
from tallyfit.operators.labels import Target
from tallyfit.sources.line_archive import restore_files
from tallyfit.sources.tables import read_table, stream_table

# The 15 fields of a census record and their types, in file order.
FIELDS = {
    "age": "double",
    "workclass": "string",
    "fnlwgt": "double",
    "education": "string",
    "education_num": "double",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "double",
    "capital_loss": "double",
    "hours_per_week": "double",
    "native_country": "string",
    "income": "string",
}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())
TABLE_SCHEMAS = {
    "census_records": f"row_id bigint, {SCHEMA}",
    "census_lines": "file_id bigint, line_no bigint, line_text string",
    "census_arrivals": f"record_id bigint, surveyed_at timestamp, received_at timestamp, {SCHEMA}",
    "prediction_log": (
        "record_id bigint, model_name string, scored_at timestamp, "
        "label double, score double, prediction double"
    ),
}
CATALOG_TABLE = "census"

# The two income classes, exactly as they appear in the source data.
LOW_INCOME, HIGH_INCOME = " <=50K", " >50K"
INCOME_TARGET = Target("income", classes=(LOW_INCOME, HIGH_INCOME))
FEATURES = FeatureColumns(
    categorical=tuple(
        name
        for name, data_type in FIELDS.items()
        if data_type == "string" and name != INCOME_TARGET.column
    ),
    numeric=tuple(name for name, data_type in FIELDS.items() if data_type == "double"),
)
INCOME_PROBLEM = ProblemSpec("row_id", FEATURES, INCOME_TARGET)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``TABLE_SCHEMAS``."""
    return read_table(spark, data_dir, name, TABLE_SCHEMAS[name])


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with its schema from ``TABLE_SCHEMAS``."""
    return stream_table(spark, data_dir, name, TABLE_SCHEMAS[name])


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed census table, which has one row per ``row_id``."""
    return table(spark, data_dir, "census_records")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental records in arrival order. Rows sharing a ``record_id`` are duplicates."""
    return table(spark, data_dir, "census_arrivals")


def read_normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines, normalized so Spark's CSV reader parses their fields exactly."""
    return loadable_lines(table(spark, data_dir, "census_lines"), SCHEMA)


def restore_extracts(
    spark: SparkSession, data_dir: str, output_dir: str, *, header: bool
) -> dict:
    """Write the extracts as CSV files to a new directory and return their reader options."""
    restore_files(read_normalized_lines(spark, data_dir), output_dir, header=header)
    return {"header": header, "max_fields": MAX_LOADABLE_FIELDS}


def load_income_examples(spark: SparkSession, data_dir: str) -> PreparedDataset:
    """Prepare the census table for income models, fitting categories on all usable rows."""
    return prepare_dataset(records(spark, data_dir), INCOME_PROBLEM, fit_on="all")


def is_high_income() -> Column:
    """Return whether income equals ``HIGH_INCOME``; nulls and other spellings do not match."""
    return equals("income", HIGH_INCOME)


def marital_conditions() -> dict[str, Column]:
    """Return the five marital status predicates by rate name. "Bachelor" means never married."""
    return {
        "married_rate": starts_with_trimmed("marital_status", "Married-"),
        "widow_rate": contains_ignore_case("marital_status", "widow"),
        "divorce_rate": equals_trimmed("marital_status", "Divorced"),
        "separated_rate": equals_trimmed("marital_status", "Separated"),
        "bachelor_rate": equals_trimmed("marital_status", "Never-married"),
    }
