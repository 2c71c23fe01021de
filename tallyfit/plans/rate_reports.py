"""The five standard census rate reports, for any DataFrame with the census columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.predicates import equals
from tallyfit.operators.ordering import with_row_number
from tallyfit.operators.profile import describe
from tallyfit.operators.quantiles import exact_quantiles
from tallyfit.operators.rates import group_rates, order_by_measure_desc
from tallyfit.plans import census
from tallyfit.sources.workspace import checkpoint_df

WEIGHT_COLUMN = "_copies"


@dataclass(frozen=True)
class RateReport:
    """A rate report definition: grouping column, conditions, rounding, sort order and row limit.

    The row count ``n`` is included only when it is the sort column. Ties are broken by the
    grouping column, nulls first.
    """

    by: str
    conditions: Callable[[], Mapping[str, Column]]
    order_by: str
    digits: int | None = 2
    top: int | None = None

    def rows(self, df: DataFrame) -> DataFrame:
        """Compute the report from census rows or ``pre_aggregate`` output, in no guaranteed order."""
        weight_col = WEIGHT_COLUMN if WEIGHT_COLUMN in df.columns else None
        rates_df = group_rates(
            df, [self.by], self.conditions(), self.digits, weight_col
        )
        report_df = rates_df if self.order_by == "n" else rates_df.drop("n")
        return (
            order_by_measure_desc(report_df, self.order_by, [self.by], self.top)
            if self.top
            else report_df
        )

    def ordered(self, df: DataFrame) -> DataFrame:
        """Compute the report, sorted by ``order_by`` in descending order."""
        report_df = self.rows(df)
        return (
            report_df
            if self.top
            else order_by_measure_desc(report_df, self.order_by, [self.by])
        )


MARITAL_RATES = RateReport("occupation", census.marital_conditions, order_by="n")
BACHELOR_RATES = RateReport(
    "education",
    lambda: {"bachelor_rate": census.marital_conditions()["bachelor_rate"]},
    order_by="n",
)
MOST_DIVORCED = RateReport(
    "occupation",
    lambda: {"divorced_rate": equals("marital_status", " Divorced")},
    order_by="divorced_rate",
    top=5,
)
MOST_BACHELORS = RateReport(
    "education",
    lambda: {"bachelor_rate": equals("marital_status", " Never-married")},
    order_by="bachelor_rate",
    top=5,
)
HIGH_INCOME_RATES = RateReport(
    "occupation",
    lambda: {"plus_50k": census.is_high_income()},
    order_by="plus_50k",
    digits=None,
)
REPORTS = {
    "marital_rates_by_occupation": MARITAL_RATES,
    "bachelor_rate_by_education": BACHELOR_RATES,
    "top_divorced_occupations": MOST_DIVORCED,
    "top_bachelor_educations": MOST_BACHELORS,
    "high_income_by_occupation": HIGH_INCOME_RATES,
}


def pre_aggregate(df: DataFrame) -> DataFrame:
    """Count rows by the four columns the reports use, so all reports share a single scan."""
    grouped = df.groupBy("occupation", "education", "marital_status", "income")
    return checkpoint_df(grouped.agg(F.count("*").alias(WEIGHT_COLUMN)))


def union_reports(df: DataFrame) -> DataFrame:
    """Union the five reports in long format, with one row per report, group and measure."""

    def to_common_schema(name: str, report: RateReport) -> DataFrame:
        report_df = report.rows(df)
        measures = ", ".join(
            f"'{c}', double({c})" for c in report_df.columns if c != report.by
        )
        return report_df.selectExpr(
            f"'{name}' AS report",
            f"{report.by} AS group_value",
            f"double({report.order_by}) AS standing",
            f"map({measures}) AS measures",
        )

    combined_df = reduce(
        DataFrame.union, (to_common_schema(*item) for item in REPORTS.items())
    )
    sort_cols = [F.desc("standing"), "group_value"]
    return with_row_number(
        combined_df, ["report"], sort_cols, "position", start=1
    ).selectExpr(
        "report",
        "group_value",
        "position",
        "explode(measures) AS (measure, measure_value)",
    )


def summarize_high_income(df: DataFrame) -> DataFrame:
    """Compute unweighted summary statistics and exact quartiles of occupation high-income rates."""
    rates_df = checkpoint_df(HIGH_INCOME_RATES.rows(df).select("plus_50k"))
    stats_df = describe(rates_df, ["plus_50k"]).select(
        "column_name", "mean_value", "stddev_value"
    )
    return (
        exact_quantiles(rates_df, ["plus_50k"])
        .join(stats_df, "column_name")
        .selectExpr(
            "n",
            "mean_value AS mean_rate",
            "stddev_value AS stddev_rate",
            "min_value AS min_rate",
            "q25",
            "q50",
            "q75",
            "max_value AS max_rate",
        )
    )
