"""Exact tail probabilities and confidence bounds of the binomial distribution."""

import numpy as np

_BISECTION_STEPS = 50


def binomial_cdf(max_successes: int, trials: int, p: float) -> np.ndarray:
    """Return P(X <= k) for k = 0..``max_successes``, with X ~ Binomial(trials, p) and 0 < p < 1."""
    k = np.arange(1, max_successes + 1)
    log_ratios = np.log((trials - k + 1) / k) + np.log(p) - np.log1p(-p)
    log_pmf = trials * np.log1p(-p) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return np.minimum(np.exp(np.logaddexp.accumulate(log_pmf)), 1.0)


def successes_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= ``alpha``, with X ~ Binomial(trials, p)."""
    if p >= 1:
        return trials
    return int(np.count_nonzero(binomial_cdf(trials, trials, p) <= alpha))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    if successes >= trials:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if binomial_cdf(successes, trials, mid)[-1] > alpha:
            low = mid
        else:
            high = mid
    return high
