"""The minimum covariance determinant (MCD) estimator of location and scatter (Rousseeuw and Van Driessen, 1999)."""

from statistics import NormalDist

import numpy as np

MAX_STEPS = 100
REWEIGHTING_QUANTILE = 0.975


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3


def squared_mahalanobis_distances(
    points: np.ndarray, location: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    deviations = points - location
    return ((deviations @ np.linalg.inv(covariance)) * deviations).sum(axis=1)


def fit_mcd(
    points: np.ndarray, support_fraction: float, variance_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate mean and covariance from the ``support_fraction`` of points with the smallest covariance determinant.

    Concentration steps run to convergence from three deterministic initial estimates. The best fit is then reweighted,
    that is, re-estimated from all of its inliers. ``variance_floor`` is added to the diagonal of every covariance
    estimate, so that a feature that is constant across most points does not make the matrix singular.
    """
    support_size = max(1, int(np.ceil(support_fraction * len(points))))
    median = np.median(points, axis=0)
    robust_variance = np.median(np.abs(points - median), axis=0) ** 2 + variance_floor
    initial_fits = [
        (median, np.diag(robust_variance)),
        (median, np.diag(variance_floor)),
        _mean_and_covariance(points, variance_floor),
    ]
    fits = [
        _run_concentration_steps(points, initial_fit, support_size, variance_floor)
        for initial_fit in initial_fits
    ]
    best_fit = min(fits, key=lambda fit: np.linalg.slogdet(fit[1])[1])

    distances = squared_mahalanobis_distances(points, *best_fit)
    consistency_factor = max(
        1.0, np.median(distances) / chi_square_quantile(0.5, points.shape[1])
    )
    return _mean_and_covariance(
        points[
            distances / consistency_factor
            <= chi_square_quantile(REWEIGHTING_QUANTILE, points.shape[1])
        ],
        variance_floor,
    )


def _run_concentration_steps(
    points: np.ndarray, fit: tuple, support_size: int, variance_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refit on the ``support_size`` points closest to the previous fit until that subset stops changing."""
    subset = None
    for _ in range(MAX_STEPS):
        closest = np.sort(
            np.argpartition(
                squared_mahalanobis_distances(points, *fit), support_size - 1
            )[:support_size]
        )
        if np.array_equal(closest, subset):
            break
        subset = closest
        fit = _mean_and_covariance(points[closest], variance_floor)
    return fit


def _mean_and_covariance(
    points: np.ndarray, variance_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = points.mean(axis=0)
    deviations = points - mean
    return mean, deviations.T @ deviations / len(points) + np.diag(variance_floor)
