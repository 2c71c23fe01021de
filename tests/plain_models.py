"""The income dataset as NumPy arrays and a reference solver, both independent of Spark."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from tallyfit.plans import features_sql
from tests.support import log_loss, reference_roc_auc, run_sql, sigmoid


@dataclass(frozen=True)
class Arrays:
    """Features and labels for one dataset split, sorted by ``ids``."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    schooling: np.ndarray

    @property
    def schooling_area(self) -> float:
        """Baseline ROC AUC using education level alone, which every model should clearly beat."""
        return reference_roc_auc(self.y, self.schooling)

    @property
    def base_log_odds(self) -> float:
        """Log-odds of the positive rate, i.e. the margin of an intercept-only model."""
        return np.log(self.y.mean() / (1 - self.y.mean()))

    @property
    def signals(self) -> np.ndarray:
        """Boolean mask of features whose absolute correlation with the label exceeds 0.1."""
        covariance = (self.x - self.x.mean(axis=0)).T @ self.y / len(self.y)
        return np.abs(covariance) > 0.1 * self.x.std(axis=0) * self.y.std()


@cache
def income_arrays(data_dir: str) -> tuple[Arrays, Arrays]:
    """Return the train and test splits, with features encoded by DuckDB."""
    features_pdf = run_sql(
        f"FROM ({features_sql.BUILD_FEATURE_TABLE}) JOIN ({features_sql.KEYED_SPLIT}) "
        "USING (row_id) ORDER BY row_id",
        data_dir,
    ).to_pandas()
    x = np.zeros((len(features_pdf), features_pdf.n_slots[0]))
    for i, (indices, values) in enumerate(
        zip(features_pdf.slots, features_pdf.slot_values)
    ):
        x[i, indices] = values
    columns = (
        features_pdf.row_id.to_numpy(),
        x,
        features_pdf.label.to_numpy(),
        features_pdf.education_num.to_numpy(),
    )
    split_masks = [
        (features_pdf.split == split).to_numpy() for split in ("train", "test")
    ]
    return tuple(Arrays(*(column[mask] for column in columns)) for mask in split_masks)


def solve_logistic(x, y, reg_param: float, l1_ratio: float = 0.0):
    """Fit regularized logistic regression and return (intercept, unscaled coefficients, objective).

    Uses Newton's method. If ``l1_ratio`` is nonzero, each step is solved by coordinate descent.
    """
    std = x.std(axis=0, ddof=1)
    non_constant = std > 0
    mean = x[:, non_constant].mean(axis=0)
    z = np.column_stack(
        [np.ones(len(x)), (x[:, non_constant] - mean) / std[non_constant]]
    )
    penalty_mask = np.arange(z.shape[1]) > 0
    l1 = reg_param * l1_ratio * penalty_mask
    l2 = reg_param * (1 - l1_ratio) * penalty_mask
    beta = np.zeros(z.shape[1])
    for _ in range(15):
        p = sigmoid(z @ beta)
        gradient = z.T @ (p - y) / len(y) + l2 * beta
        hessian = (z.T * (p * (1 - p))) @ z / len(y) + np.diag(l2)
        if not l1_ratio:
            beta = beta - np.linalg.solve(hessian, gradient)
            continue
        for j in list(range(len(beta))) * 40:
            rho = hessian[j, j] * beta[j] - gradient[j]
            new_coef = np.sign(rho) * max(abs(rho) - l1[j], 0) / hessian[j, j]
            gradient += hessian[:, j] * (new_coef - beta[j])
            beta[j] = new_coef
    coefficients = np.zeros(x.shape[1])
    coefficients[non_constant] = beta[1:] / std[non_constant]
    objective = log_loss(y, z @ beta) + l1 @ np.abs(beta) + l2 @ beta**2 / 2
    return beta[0] - coefficients[non_constant] @ mean, coefficients, objective


def predict_leaves(nodes: dict, x: np.ndarray) -> np.ndarray:
    """Return each row's leaf node ID for a tree given as ``{node_no: node}``."""
    row_node_ids = np.ones(len(x), dtype=int)
    for node_id, node in sorted(nodes.items()):
        if node.idx is not None:
            node_mask = row_node_ids == node_id
            row_node_ids[node_mask] = 2 * node_id + (x[node_mask, node.idx] > node.cut)
    return row_node_ids
