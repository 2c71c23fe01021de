"""Tests for the cross-validation jobs and the end-to-end study, using full parameter grids."""

import numpy as np
import pytest

from tallyfit.plans import loading_sql, rate_reports_sql, study
from tallyfit.plans.census_sql import HAS_FINITE_NUMERICS, CATEGORICAL_COLUMNS
from tallyfit.sources.versions import VersionedFolder
from tests.plain_models import income_arrays
from tests.support import assert_same_table, reference_roc_auc, run_sql


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def arrays(data_dir):
    return income_arrays(data_dir)


def assert_best_candidate_flagged(candidates):
    np.testing.assert_allclose(
        candidates.mean_auc, (candidates.auc_fold_1 + candidates.auc_fold_2) / 2
    )
    assert list(candidates.index[candidates.is_best]) == [candidates.mean_auc.idxmax()]


@pytest.mark.slow
def test_study_publishes_consistent_tables(spark, medium_dir, tmp_path):
    valid_features_sql = " AND ".join(
        [HAS_FINITE_NUMERICS, *(f"{name} IS NOT NULL" for name in CATEGORICAL_COLUMNS)]
    )
    census_pdf = run_sql(
        f"SELECT *, coalesce({valid_features_sql} AND income IN (' >50K', ' <=50K'), false) AS usable "
        f"FROM ({loading_sql.LOAD_CENSUS_TABLE})",
        medium_dir,
    ).to_pandas()
    usable_pdf = census_pdf[census_pdf.usable]

    metrics = (
        study.income_study(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("model")
    )
    assert set(metrics.index) == {"lr", "gbt", "lr_tuned", "gbt_tuned"}
    assert (
        set(metrics.n_usable)
        == set(metrics.n_train + metrics.n_test)
        == {len(usable_pdf)}
    )
    assert (metrics.tn + metrics.fp + metrics.fn + metrics.tp == metrics.n_test).all()
    assert (
        abs(metrics.n_train.lr - 0.7 * len(usable_pdf)) <= 2.5 * len(usable_pdf) ** 0.5
    )
    baseline_auc = reference_roc_auc(
        usable_pdf.income == " >50K", usable_pdf.education_num
    )
    assert metrics.auc_roc.min() >= baseline_auc + 0.06

    results = VersionedFolder(spark, str(tmp_path))
    summary = results.read("training_summary").first()
    assert (
        summary.n_set_aside
        == results.read("set_aside").count()
        == len(census_pdf) - len(usable_pdf)
    )
    assert summary.positive_rate == metrics.threshold.lr == metrics.threshold.lr_tuned
    assert 0 < summary.best_threshold < 1
    rates_sql = rate_reports_sql.MARITAL_RATES.format(
        people=f"({loading_sql.LOAD_CENSUS_TABLE})"
    )
    assert_same_table(
        results.read("marital_rates_by_occupation"), run_sql(rates_sql, medium_dir)
    )
    for candidates_table in ("lr_candidates", "gbt_candidates"):
        assert results.read(candidates_table).where("is_best").count() == 1
    num_features = results.read("lr_coefficients").count() - 1
    for importances_table in ("gbt_importances", "rf_importances"):
        assert results.read(importances_table).count() == num_features
