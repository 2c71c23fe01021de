from math import inf, nan

import numpy as np
import pytest

from tallyfit.operators.profile import describe, profile_columns, rows_at_max
from tallyfit.operators.quantiles import approximate_quantiles, exact_quantiles
from tallyfit.sources.tables import create_local_df
from tests.support import assert_same_rows, column


def test_describe_ignores_non_finite_values(spark):
    rows = zip([1.0, 2.0, 3.0, 4.0, 5.0, nan, inf, None], [7, *[None] * 7])
    df = create_local_df(spark, rows, "`x.1` double, y int")
    expected = [("x.1", 5, 3.0, 2.5**0.5, 1.0, 5.0), ("y", 1, 7.0, None, 7.0, 7.0)]
    assert_same_rows(describe(df, ["x.1", "y"]).collect(), expected)


def test_profile_counts_nan_and_empty_strings_as_non_null(spark):
    df = create_local_df(
        spark, [(nan, ""), (None, " ?")], "`it's` double, `a.b` string"
    )
    expected = [(1, "it's", "double", 2, 1), (2, "a.b", "string", 2, 2)]
    assert_same_rows(profile_columns(df).collect(), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([2.0, inf, 2.0, nan, None, 1.0], [2.0, 2.0]), ([nan, None], [])],
)
def test_rows_at_max_keeps_ties_and_ignores_non_finite_values(spark, values, expected):
    assert (
        column(rows_at_max(create_local_df(spark, zip(values), "x double"), "x"))
        == expected
    )


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(5)
    columns = {
        "value": rng.normal(size=501),
        "tied": rng.choice([0.0, 0.0, 0.0, 1.0, 50.0, nan, -inf], 501),
        "four": np.array([1.0, 2.0, 3.0, 4.0] + [nan] * 497),
    }
    df = create_local_df(
        spark, zip(*columns.values()), "value double, tied double, four double"
    )
    probabilities = {"low": 0.0, "p01": 0.01, "q25": 0.25, "p77": 0.777, "high": 1.0}
    expected = []
    for name, values in columns.items():
        finite_values = values[np.isfinite(values)]
        quantiles = np.quantile(finite_values, [0, *probabilities.values(), 1]).tolist()
        expected.append((name, len(finite_values), *quantiles))
    assert_same_rows(
        exact_quantiles(df, list(columns), probabilities).collect(), expected
    )


def test_quantiles_are_null_for_column_without_finite_values(spark):
    df = create_local_df(spark, zip([nan, None]), "x double")
    assert tuple(exact_quantiles(df, ["x"]).first()) == ("x", 0, *[None] * 5)
    assert tuple(approximate_quantiles(df, ["x"]).first()) == ("x", 0, *[None] * 3)
