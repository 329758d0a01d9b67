"""Ordinary least squares regression on a single series."""

import numpy as np
from pyspark.sql import Column

from vitalshift.operators.series import series_udf


def centered_qr_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition of the mean-centered ``[regressors, response]`` matrix.

    Entry ``i`` of the last column measures what regressor ``i`` explains beyond the preceding regressors.
    The bottom-right entry squared is the residual sum of squares, so one factor covers all nested models.
    """
    shifted = matrix - matrix[0]
    return np.linalg.qr(shifted - shifted.mean(axis=0), mode="r")


def has_full_rank(r_factor: np.ndarray) -> bool:
    """Return whether the regressors and the intercept are linearly independent, regardless of scale."""
    regressors = r_factor[:-1, :-1]
    norms = np.linalg.norm(regressors, axis=0)
    return (
        bool(norms.all())
        and np.linalg.svd(regressors / norms, compute_uv=False)[-1] > 1e-12
    )


def _fit_ols(response: np.ndarray, *regressors: np.ndarray) -> tuple | None:
    matrix = np.column_stack([*regressors, response]).astype(float)
    if len(response) <= len(regressors):
        return None
    r_factor = centered_qr_factor(matrix)
    if not has_full_rank(r_factor):
        return None
    weights = np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1])
    means = matrix.mean(axis=0)
    return (
        means[-1] - means[:-1] @ weights,
        weights,
        abs(r_factor[-1, -1]) / np.sqrt(len(response)),
    )


def fit_least_squares(response: Column | str, *regressors: Column | str) -> Column:
    """Regress one array column on others with an intercept; return null if the regressors are collinear."""
    return series_udf(_fit_ols, "intercept double, weights array<double>, rmse double")(
        response, *regressors
    )
