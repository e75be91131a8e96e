"""Return correlations between tickers held in the same portfolio."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from markbook.analytics.series import apply_with_returns
from markbook.operators.skew import salted_join
from markbook.schemas import PORTFOLIO_KEY

PAIR_KEY = ["ticker_a", "ticker_b"]
SCHEMA = "ticker_a string, ticker_b string, portfolio_count bigint, common_days bigint, correlation double"

# A large portfolio's pairs are partitioned into blocks of about BLOCK_SIZE x BLOCK_SIZE tickers.
BLOCK_SIZE = 64


def find_coheld_pairs(holdings: DataFrame) -> DataFrame:
    """Return each pair of tickers that share a portfolio, with the number of portfolios holding both.

    Only co-held pairs are needed, so no others are generated. Each pair is assigned to a `block`
    from one of its portfolios; a block contains many pairs but few distinct tickers.
    """
    num_splits = ceil(count("*").over(Window.partitionBy(*PORTFOLIO_KEY)) / BLOCK_SIZE)
    left, right = (
        holdings.select(*PORTFOLIO_KEY, col("ticker").alias(name)) for name in PAIR_KEY
    )
    pairs = salted_join(
        left, right.withColumn("cuts", num_splits), PORTFOLIO_KEY
    ).where("ticker_a < ticker_b")
    block_id = xxhash64(
        *PORTFOLIO_KEY, *(pmod(xxhash64(name), col("cuts")) for name in PAIR_KEY)
    )
    return pairs.groupBy(*PAIR_KEY).agg(
        count("*").alias("portfolio_count"), F.min(block_id).alias("block")
    )


def compute_coheld_correlations(
    returns: DataFrame, holdings: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of each co-held pair over the dates on which both have a return.

    The result is null with fewer than `min_days` such dates, or if either ticker's returns on them are constant.
    Pairs are co-located by block, so a ticker's returns are shuffled about once per position instead of per pair.
    """
    kernel = partial(_correlate, min_days=min_days)
    return apply_with_returns(
        find_coheld_pairs(holdings), ["block"], PAIR_KEY, returns, kernel, SCHEMA
    )


def _correlate(
    pairs: pd.DataFrame, returns: pd.DataFrame, min_days: int
) -> pd.DataFrame:
    matrices = [returns.reindex(pairs[name]).to_numpy() for name in PAIR_KEY]
    overlap = ~np.isnan(matrices[0] + matrices[1])
    common_days = overlap.sum(axis=1)
    valid = common_days >= min_days
    demeaned = []
    for matrix in matrices:
        valid &= matrix.min(axis=1, where=overlap, initial=np.inf) < matrix.max(
            axis=1, where=overlap, initial=-np.inf
        )
        mean = matrix.sum(axis=1, where=overlap) / np.maximum(common_days, 1)
        demeaned.append(np.where(overlap, matrix - mean[:, None], 0.0))
    a, b = demeaned
    norm_product = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
    correlation = np.divide(
        np.vecdot(a, b), norm_product, out=np.full(len(pairs), np.nan), where=valid
    )
    return pairs.drop(columns="block").assign(
        common_days=common_days, correlation=correlation.clip(-1, 1)
    )
