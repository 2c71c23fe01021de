"""Exploratory analysis of the census data: rate tables, flags and summary statistics.

Rows are neither deduplicated nor weighted, and null keys form their own group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.fractions import ratio
from tallyfit.functions.predicates import equals, indicator, is_finite
from tallyfit.operators.profile import describe, preview, profile_columns, rows_at_max
from tallyfit.operators.quantiles import approximate_quantiles, exact_quantiles
from tallyfit.operators.rates import (
    group_counts_by_column,
    group_rates,
    order_by_measure_desc,
)
from tallyfit.plans import census, rate_reports
from tallyfit.sources.tables import read_table

RESULT_VIEW = "result"
LARGEST_OCCUPATIONS = (
    f"SELECT * FROM {RESULT_VIEW} ORDER BY n DESC, occupation LIMIT :k"
)


def marital_rates_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and five marital status rates per occupation, largest group first."""
    return rate_reports.MARITAL_RATES.ordered(census.records(spark, data_dir))


def bachelor_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and never-married rate per education level, largest group first."""
    return rate_reports.BACHELOR_RATES.ordered(census.records(spark, data_dir))


def top_divorced_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five occupations by rounded rate of the exact status ' Divorced'."""
    return rate_reports.MOST_DIVORCED.ordered(census.records(spark, data_dir))


def top_bachelor_educations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five education levels with the highest rounded share of ' Never-married'."""
    return rate_reports.MOST_BACHELORS.ordered(census.records(spark, data_dir))


def high_income_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded high-income rate per occupation, highest first."""
    return rate_reports.HIGH_INCOME_RATES.ordered(census.records(spark, data_dir))


def high_income_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize high-income rates across occupations: mean, standard deviation and quartiles."""
    return rate_reports.summarize_high_income(census.records(spark, data_dir))


def high_income_by_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and high-income rate for each value of every categorical feature."""
    counts_df = group_counts_by_column(
        census.records(spark, data_dir),
        census.FEATURES.categorical,
        {"n_high": census.is_high_income()},
    )
    return counts_df.withColumn("plus_50k", ratio("n_high", "n"))


def sampled_high_income_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 100
) -> DataFrame:
    """Estimate the high-income rate per occupation from a seeded random sample."""
    sample_df = census.records(spark, data_dir).sample(fraction, seed)
    rates_df = group_rates(
        sample_df, ["occupation"], {"plus_50k": census.is_high_income()}
    )
    return rates_df.withColumnRenamed("n", "n_sampled")


def sql_over_result_view(
    spark: SparkSession,
    data_dir: str,
    sql: str = LARGEST_OCCUPATIONS,
    k: int = 5,
    **parameters,
) -> DataFrame:
    """Register the marital rates as the temporary view ``result`` and run a SQL query on it.

    ``k`` and any additional parameters are bound to the query's ``:name`` markers.
    """
    marital_rates_by_occupation(spark, data_dir).createOrReplaceTempView(RESULT_VIEW)
    return spark.sql(sql, args={"k": k, **parameters})


def marital_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode marital status as 0/1 flags, using the same predicates as the rate tables."""
    conditions = census.marital_conditions()
    flags = {
        "is_divorced_exact": equals("marital_status", " Divorced"),
        "is_divorced": conditions["divorce_rate"],
        "is_separated": conditions["separated_rate"],
        "is_bachelor": conditions["bachelor_rate"],
        "is_married": conditions["married_rate"],
        "is_widowed": conditions["widow_rate"],
    }
    return census.records(spark, data_dir).select(
        "row_id",
        F.ltrim("marital_status").alias("status_trimmed"),
        F.lower("marital_status").alias("status_lower"),
        *(indicator(condition).alias(name) for name, condition in flags.items()),
    )


def return_rates_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned, open and discounted line item rates per part (a high-cardinality key)."""
    conditions = {
        "returned_rate": equals("l_returnflag", "R"),
        "open_rate": equals("l_linestatus", "O"),
        "discounted_rate": is_finite("l_discount") & (F.col("l_discount") > 0),
    }
    lineitem_df = read_table(spark, data_dir, "lineitem")
    return order_by_measure_desc(
        group_rates(lineitem_df, ["l_partkey"], conditions, 2), "n", ["l_partkey"]
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in load order."""
    return preview(census.records(spark, data_dir), "row_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and non-null count of each column in the stored census table."""
    return profile_columns(read_table(spark, data_dir, "census_records"))


def describe_age_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range of ``age`` and ``education_num``."""
    return describe(census.records(spark, data_dir), ["age", "education_num"])


def numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and range of each numeric feature."""
    return exact_quantiles(census.records(spark, data_dir), census.FEATURES.numeric)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's quartiles in one scan, with at most 0.05% rank error."""
    return approximate_quantiles(
        census.records(spark, data_dir), census.FEATURES.numeric
    )


def rows_at_max_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with the maximum capital gain, to show how many values are capped."""
    return rows_at_max(census.records(spark, data_dir), "capital_gain")
