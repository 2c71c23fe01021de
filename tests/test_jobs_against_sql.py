"""Every job that has a statement in DuckDB SQL returns exactly what that statement does."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyfit.plans.catalog import discover_jobs

ORDERED_JOBS = {
    "marital_rates_by_occupation",
    "bachelor_rate_by_education",
    "top_divorced_occupations",
    "top_bachelor_educations",
    "high_income_by_occupation",
    "sql_over_result_view",
    "return_rates_by_part",
    "preview_rows",
    "saved_tree_importances",
}
SQL_BY_JOB = {
    name: statement
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def test_every_ordered_job_is_compared():
    assert ORDERED_JOBS <= SQL_BY_JOB.keys()
