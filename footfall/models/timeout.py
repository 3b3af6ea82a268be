"""Estimate the session timeout that separates within-session gaps from between-session gaps.

The logarithms of the gaps are modelled as a mixture of two normal distributions, following
Halfaker et al., "User Session Identification Based on Strong Regularities in Inter-activity Time"
(2015).
"""

from math import exp, log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import as_seconds
from footfall.operators.timeline import distinct_gaps
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize, scratch_scope

ITERATIONS = 30
INITIAL_MEANS = (log(60), log(86_400))
MIN_STDDEV = 0.01

_EPSILON = 1e-250
_RESULT_SCHEMA = """
    gaps bigint, short_weight double, short_mean double, short_sd double,
    long_mean double, long_sd double, timeout_minutes double
"""


class Mixture(NamedTuple):
    """Two-component Gaussian mixture. Each field is ordered as (short gaps, long gaps)."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def log_densities(self, x: Column) -> list[Column]:
        """Return the log of each component's weighted density at ``x``, up to a constant."""
        return [
            log(weight / stddev) - F.pow((x - mean) / stddev, 2) / 2
            for weight, mean, stddev in np.transpose(self).tolist()
        ]

    def crossing(self) -> float | None:
        """Return the unique intersection of the weighted densities between the means, or None."""
        precisions = self.deviations**-2
        intercepts = (
            np.log(self.weights / self.deviations) - self.means**2 * precisions / 2
        )
        coefficients = np.diff(
            [-precisions / 2, self.means * precisions, intercepts]
        ).ravel()
        roots = [root.real for root in np.roots(coefficients) if root.imag == 0]
        roots_in_range = {
            root for root in roots if self.means.min() <= root <= self.means.max()
        }
        return float(roots_in_range.pop()) if len(roots_in_range) == 1 else None


def fit_mixture(values: DataFrame) -> Mixture:
    """Fit the mixture by expectation-maximization over values ``x`` weighted by ``count``."""
    mixture = Mixture(np.full(2, 0.5), np.array(INITIAL_MEANS), np.ones(2))
    for _ in range(ITERATIONS):
        mixture = _run_em_step(values, mixture)
    return mixture


def _run_em_step(values: DataFrame, mixture: Mixture) -> Mixture:
    """Run an EM step in one aggregation, centring moments on the previous means for precision."""
    x = F.col("x")
    log_short, log_long = mixture.log_densities(x)
    moments = [
        F.sum(F.col("count") / (1 + F.exp(neg_log_odds)) * F.pow(x - mean, power))
        for neg_log_odds, mean in zip(
            (log_long - log_short, log_short - log_long),
            mixture.means.tolist(),
            strict=True,
        )
        for power in range(3)
    ]
    sizes, first_moments, second_moments = np.reshape(
        values.select(F.array(*moments)).first()[0], (2, 3)
    ).T
    # Avoid division by zero so that an empty component keeps its mean.
    sizes = sizes.clip(min=_EPSILON)
    shifts = first_moments / sizes
    variances = (second_moments / sizes - shifts**2).clip(min=MIN_STDDEV**2)
    return Mixture(sizes / sizes.sum(), mixture.means + shifts, np.sqrt(variances))


@scratch_scope()
def learn_timeout(events: DataFrame) -> DataFrame:
    """Return one row with the fitted parameters (in log seconds) and ``timeout_minutes``.

    The events are scanned once to count each distinct positive gap. With fewer than two distinct
    gaps, fitting is skipped and the fitted columns are null.
    """
    gaps = distinct_gaps(events).where(F.col("gap_us") > 0).groupBy("gap_us").count()
    values = materialize(gaps.select(F.log(as_seconds("gap_us")).alias("x"), "count"))
    n_distinct, n_gaps = values.select(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    fitted = [None] * 6
    if n_distinct > 1:
        mixture = fit_mixture(values)
        (weight, short_mean, short_sd), (_, long_mean, long_sd) = np.transpose(
            mixture
        ).tolist()
        log_threshold = mixture.crossing()
        timeout = None if log_threshold is None else exp(log_threshold) / 60
        fitted = [weight, short_mean, short_sd, long_mean, long_sd, timeout]
    return create_literal_df(events.sparkSession, [(n_gaps, *fitted)], _RESULT_SCHEMA)
