"""Time series of returns packed into one row per ticker, for analyses that run linear algebra within tasks.

The number of tickers is unbounded, so the data is partitioned by ticker. The length of a series is bounded
by the number of dates.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from markbook.operators.skew import get_shuffle_partitions
from markbook.sources.scratch import checkpoint

# Target number of input rows per kernel call, which bounds the number of series held in memory.
ROWS_PER_BUCKET = 2_000

# Target number of buckets per task, low enough to sort their series without spilling.
BUCKETS_PER_TASK = 16


def pack_series(returns: DataFrame) -> DataFrame:
    """Return `(ticker, days, returns)` with aligned arrays in date order and days counted from the Unix epoch."""
    points = expr(
        "sort_array(collect_list(struct(unix_date(trade_date) as day, log_return))) as points"
    )
    packed = returns.groupBy("ticker").agg(points)
    return packed.selectExpr(
        "ticker", "points.day as days", "points.log_return as returns"
    )


def collect_distinct_days(series: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days on which any ticker has a return."""
    days = series.select(explode("days").alias("day")).agg(
        sort_array(collect_set("day"))
    )
    return np.array(days.first()[0], dtype=np.int32)


def to_matrix(
    series: pd.DataFrame, days: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Unpack series into one row per ticker and one column for each of `days`."""
    matrix = np.full((len(series), len(days)), fill_value)
    for row, ticker_days, returns in zip(matrix, series["days"], series["returns"]):
        row[np.searchsorted(days, ticker_days)] = returns
    return matrix


def apply_with_returns(
    df: DataFrame,
    group_cols: Sequence[str],
    ticker_cols: Sequence[str],
    returns: DataFrame,
    kernel: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply `kernel(rows, returns_by_ticker)` to evenly sized hash buckets of `df`.

    Rows with equal `group_cols` go to the same bucket. The kernel receives the returns of the tickers
    referenced in `ticker_cols`, indexed by ticker, with NaN for missing values. A series is shuffled
    once per bucket, however many rows reference it, so popular tickers do not cause skew.
    """
    df = checkpoint(df)
    num_buckets = math.ceil(max(df.count(), 1) / ROWS_PER_BUCKET)
    bucket_id = pmod(xxhash64(*group_cols), lit(num_buckets))
    bucket_tickers = df.select(
        bucket_id.alias("needed_in"), explode(array(*ticker_cols)).alias("ticker")
    ).distinct()

    def apply_kernel(rows_pdf: pd.DataFrame, series_pdf: pd.DataFrame) -> pd.DataFrame:
        days = np.unique(np.concatenate([np.empty(0, np.int32), *series_pdf["days"]]))
        returns_by_ticker = pd.DataFrame(
            to_matrix(series_pdf, days, np.nan), index=series_pdf["ticker"]
        )
        return kernel(rows_pdf.drop(columns="bucket"), returns_by_ticker)

    num_partitions = max(get_shuffle_partitions(df), num_buckets // BUCKETS_PER_TASK)
    grouped_rows = (
        df.withColumn("bucket", bucket_id)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
    )
    grouped_series = (
        pack_series(returns)
        .join(bucket_tickers, "ticker")
        .repartition(num_partitions, "needed_in")
        .groupBy("needed_in")
    )
    return grouped_rows.cogroup(grouped_series).applyInPandas(apply_kernel, schema)
