"""Long-only minimum-variance allocation over each portfolio's tickers, based on daily returns."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from markbook.analytics.series import apply_with_returns
from markbook.schemas import PORTFOLIO_KEY

SCHEMA = "investor_id string, portfolio_id string, ticker string, weight double, min_variance double"

# Added to the covariance diagonal, so the solution is unique even for constant or identical series.
RIDGE = 1e-6


def minimum_variance_weights(
    returns: DataFrame, holdings: DataFrame, min_days: int = 60
) -> DataFrame:
    """Compute each position's weight, for portfolios whose tickers share at least `min_days` return dates."""
    positions = holdings.select(*PORTFOLIO_KEY, "ticker")
    kernel = partial(_optimize_portfolios, min_days=min_days)
    return apply_with_returns(
        positions, PORTFOLIO_KEY, ["ticker"], returns, kernel, SCHEMA
    )


def solve_min_variance(covariance: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimize w'Cw.

    They are the rescaled solution of min x'Cx / 2 - sum(x) over x >= 0. The Lawson-Hanson active-set method
    solves this exactly: add the ticker with the most negative gradient, then drop any whose weight turns negative.
    """
    x = np.zeros(len(covariance))
    while (neg_gradient := np.where(x > 0, 0.0, 1 - covariance @ x)).max() > 1e-6:
        support = x > 0
        support[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(x)
            candidate[support] = np.linalg.solve(
                covariance[np.ix_(support, support)], np.ones(support.sum())
            )
            negative_indices = np.flatnonzero(candidate < 0)
            if not len(negative_indices):
                break
            step_sizes = x[negative_indices] / (
                x[negative_indices] - candidate[negative_indices]
            )
            x += step_sizes.min() * (candidate - x)
            support[negative_indices[step_sizes.argmin()]] = False
        x = candidate
    return x / x.sum()


def _optimize_portfolios(
    positions: pd.DataFrame, returns: pd.DataFrame, min_days: int
) -> pd.DataFrame:
    return_matrix = returns.reindex(positions["ticker"]).to_numpy()
    weights, variances = np.full((2, len(positions)), np.nan)
    for row_indices in positions.groupby(PORTFOLIO_KEY).indices.values():
        ticker_returns = return_matrix[row_indices]
        ticker_returns = ticker_returns[:, ~np.isnan(ticker_returns).any(axis=0)]
        if ticker_returns.shape[1] >= min_days:
            covariance = np.cov(ticker_returns) + RIDGE * np.eye(len(row_indices))
            weights[row_indices] = optimal_weights = solve_min_variance(covariance)
            variances[row_indices] = optimal_weights @ covariance @ optimal_weights
    return positions.assign(weight=weights, min_variance=variances).dropna(
        subset="weight"
    )
