from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from math import inf, nan

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tallyfit.functions import predicates
from tallyfit.functions.dates import utc_date, utc_week_start
from tallyfit.functions.fractions import fraction_sort_key, ratio
from tallyfit.functions.sql_text import (
    balanced_sum,
    double_literal,
    identifier,
    text_literal,
)
from tallyfit.functions.vectors import nonzero_indices, nonzero_values
from tallyfit.sources.tables import create_local_df
from tests.support import column


def test_string_predicates_handle_whitespace_and_case(spark):
    texts = [" Wed", "Wed", "  Wed", " Wed ", "\tWed", " wed", " Wed-long", None]
    df = create_local_df(spark, zip(texts), "s string")

    def collect_flags(condition):
        return column(df.select(predicates.indicator(condition)))

    assert collect_flags(predicates.equals("s", " Wed")) == [1, 0, 0, 0, 0, 0, 0, 0]
    assert collect_flags(predicates.equals_trimmed("s", "Wed")) == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert collect_flags(predicates.starts_with_trimmed("s", "Wed")) == [
        1,
        1,
        1,
        1,
        0,
        0,
        1,
        0,
    ]
    assert collect_flags(predicates.contains_ignore_case("s", "WED")) == [
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        0,
    ]


def test_is_finite_excludes_nan_infinity_and_null(spark):
    df = create_local_df(spark, zip([0.0, -1.7e308, nan, inf, -inf, None]), "x double")
    assert column(df.filter(predicates.is_finite("x"))) == [0.0, -1.7e308]


def test_ratios_round_half_up_exactly(spark):
    just_below_half = (145 * 10**14 - 1, 10**17)
    pairs = [(29, 200), (57, 200), (1, 8), (23, 40), just_below_half, (1, 0)]
    df = create_local_df(spark, pairs, "a bigint, b bigint")
    assert column(df.select(ratio("a", "b", 2))) == [0.15, 0.29, 0.13, 0.58, 0.14, None]
    assert column(df.select(ratio("a", "b")))[2::3] == [0.125, None]


@pytest.mark.parametrize("digits", [18, 26])
def test_fraction_sort_key_is_exact_beyond_double_precision(spark, digits):
    large_int = 10**digits - 5
    pairs = [(large_int - i - 1, large_int - i) for i in range(4)] + [
        (1, 3),
        (0, 7),
        (large_int, large_int),
    ]
    schema = "a decimal(38, 0), b decimal(38, 0)"
    df = create_local_df(
        spark, [map(Decimal, pair) for pair in [*pairs, (0, 0)]], schema
    )
    sorted_rows = [
        tuple(row) for row in df.orderBy(fraction_sort_key("a", "b", digits)).collect()
    ]
    assert sorted_rows == [(0, 0), *sorted(pairs, key=lambda pair: Fraction(*pair))]


def test_equal_fractions_have_equal_keys(spark):
    keys_equal = fraction_sort_key("1", "3") == fraction_sort_key(
        "333333333333", "999999999999"
    )
    assert column(spark.range(1).select(keys_equal)) == [True]


def test_date_functions_use_utc(spark):
    instants = [(2024, 3, 3, 23, 59, 59, 999_999), (2024, 3, 4), (1969, 12, 31, 23)]
    rows = [[datetime(*instant, tzinfo=timezone.utc)] for instant in instants] + [
        [None]
    ]
    df = create_local_df(spark, rows, "t timestamp")
    expected_dates = [date(2024, 3, 3), date(2024, 3, 4), date(1969, 12, 31), None]
    expected_week_starts = [
        date(2024, 2, 26),
        date(2024, 3, 4),
        date(1969, 12, 29),
        None,
    ]
    assert column(df.select(utc_date("t"))) == expected_dates
    assert column(df.select(utc_week_start("t"))) == expected_week_starts


def test_generated_sql_parses_and_evaluates_correctly(spark):
    values = ["", 'it\'s \\n ${x} "é" \U0001f600\x00', 1e-7, -2.5e300, 0.1 + 0.2]
    literals = [
        text_literal(v) if isinstance(v, str) else double_literal(v) for v in values
    ]
    assert list(spark.range(1).selectExpr(*literals).first()) == values
    special_char_name = "a.b `c`"
    assert column(
        spark.range(1).toDF(special_char_name).selectExpr(identifier(special_char_name))
    ) == [0]
    assert column(spark.range(1).select(F.expr(balanced_sum(["1"] * 3000)))) == [3000]


def test_dense_and_sparse_vectors_have_same_nonzero_entries(spark):
    vectors = [Vectors.dense(0, 2, 0, -3), Vectors.sparse(4, {1: 2, 3: -3})]
    df = spark.createDataFrame(zip(vectors), ["v"])
    rows = df.select(nonzero_indices("v"), nonzero_values("v")).collect()
    assert [tuple(row) for row in rows] == [([1, 3], [2.0, -3.0])] * 2
