"""Risk measures from each portfolio's own NAV history, which has at most one row per date."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    floor,
    lag,
    last,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from markbook.functions.money import NAV_MEASURE, from_cents, percent_of, to_cents
from markbook.operators.skew import repartition_by_keys
from markbook.schemas import PORTFOLIO_KEY, PORTFOLIO_DAY_KEY


def compute_rolling_statistics(nav: DataFrame) -> DataFrame:
    """Compute the NAV's 20-row rolling mean and standard deviation, and its 52-week high and low.

    Spark recomputes a sliding frame for every row, which is slow for a year of rows. The high and low are
    instead taken from a slice of an array with one NAV per calendar day. Missing days are backfilled from
    the next row. This is safe because any window that covers such a day and ends on a row includes that next row.
    """
    date_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
    rolling_window = date_window.rowsBetween(-19, 0)
    is_full_window = row_number().over(date_window) >= 20
    rolling_stats = nav.withColumn("cents", to_cents("nav_per_share")).withColumns(
        {
            "mean_20": when(is_full_window, avg("cents").over(rolling_window) / 100),
            "stddev_20": when(
                is_full_window, stddev_samp("cents").over(rolling_window) / 100
            ),
            "days_covered": coalesce(
                datediff("as_of", lag("as_of").over(date_window)), lit(1)
            ),
        }
    )
    point = struct("as_of", "cents", "days_covered", "mean_20", "stddev_20")
    return (
        rolling_stats.groupBy(*PORTFOLIO_KEY)
        .agg(
            sort_array(collect_list(point)).alias("points"),
            F.min("as_of").alias("first_date"),
        )
        .withColumn(
            "daily",
            expr(
                "flatten(transform(points, row -> array_repeat(row.cents, row.days_covered)))"
            ),
        )
        .selectExpr(*PORTFOLIO_KEY, "daily", "first_date", "inline(points)")
        .withColumn("day", expr("datediff(as_of, first_date) + 1"))
        .withColumn(
            "weeks", expr("slice(daily, greatest(day - 363, 1), least(day, 364))")
        )
        .select(
            *PORTFOLIO_DAY_KEY,
            "mean_20",
            "stddev_20",
            from_cents(array_max("weeks"), NAV_MEASURE).alias("high_52w"),
            from_cents(array_min("weeks"), NAV_MEASURE).alias("low_52w"),
        )
    )


def compute_ewma_volatility(nav: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the square root of the EWMA `variance = decay * previous variance + (1 - decay) * change ** 2`.

    The variance is seeded with the first squared change. Dividing row n's term by decay ** n turns the
    recurrence into a running sum. That would overflow on a very long history, so rows are split into blocks
    over which the weight decays to 1e-250, and each block continues from the previous block's variance.
    """
    block_size = int(-250 / math.log10(decay))
    date_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
    row_index = col("row")
    weight = F.pow(lit(decay), row_index % block_size)
    term = when(row_index == 0, 1.0).otherwise(1 - decay) * F.pow("daily_change_pct", 2)
    block_window = Window.partitionBy(
        *PORTFOLIO_KEY, floor(row_index / block_size)
    ).orderBy("as_of")
    block_end_variance = when(
        row_index % block_size == block_size - 1, col("own_variance")
    )
    prev_block_variance = last(block_end_variance, ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    variance = col("own_variance") + zeroifnull(prev_block_variance) * decay * weight
    return (
        repartition_by_keys(nav.filter("daily_change_pct is not null"), *PORTFOLIO_KEY)
        .withColumn("row", row_number().over(date_window) - 1)
        .withColumn("own_variance", weight * F.sum(term / weight).over(block_window))
        .select(*PORTFOLIO_DAY_KEY, sqrt(variance).alias("volatility_pct"))
    )


def compute_max_drawdowns(nav: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown from a positive peak, with peak, trough and recovery dates."""
    date_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pct_from_peak = percent_of(col("nav_per_share") - col("peak"), col("peak"))
    return (
        nav.withColumn("peak", F.max("nav_per_share").over(date_window))
        .filter("peak > 0")
        .withColumn(
            "trough",
            F.min(struct(pct_from_peak.alias("rise"), "as_of", "peak")).over(
                unbounded_window
            ),
        )
        .groupBy(*PORTFOLIO_KEY, "trough")
        .agg(
            expr("min(as_of) filter (where nav_per_share = trough.peak) as peak_date"),
            expr(
                "min(as_of) filter (where as_of > trough.as_of and nav_per_share >= trough.peak) as recovery"
            ),
        )
        .selectExpr(
            *PORTFOLIO_KEY,
            "-trough.rise as max_drawdown_pct",
            "trough.peak as peak_nav",
            "peak_date",
            "trough.as_of as trough_date",
            "recovery as recovery_date",
        )
    )


def compute_value_at_risk(nav: DataFrame, tail_denominator: int = 20) -> DataFrame:
    """Compute historical VaR and expected shortfall, in percent, over the worst `1 / tail_denominator` of days."""
    rank_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("daily_change_pct")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        nav.filter("daily_change_pct is not null")
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "observations": count("*").over(unbounded_window),
            }
        )
        .filter(
            f"observations >= {tail_denominator} and (place - 1) * {tail_denominator} < observations"
        )
        .groupBy(*PORTFOLIO_KEY, "observations")
        .agg(
            expr("count(*) as tail_days"),
            expr("-max(daily_change_pct) as var_pct"),
            expr(
                f"cast(-sum(daily_change_pct) / count(*) as {NAV_MEASURE}) as shortfall_pct"
            ),
        )
    )


def compute_market_betas(
    nav: DataFrame, returns: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Fit a least-squares regression of each portfolio's percent changes on the mean return of all tickers."""
    market_returns = returns.groupBy(col("trade_date").alias("as_of")).agg(
        expr("100 * avg(log_return) as move")
    )
    # Market returns have one row per date, so they are small enough to broadcast.
    return (
        nav.filter("daily_change_pct is not null")
        .join(broadcast(market_returns), "as_of")
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            count("*").alias("observations"),
            regr_slope("daily_change_pct", "move").alias("beta"),
            regr_intercept("daily_change_pct", "move").alias("alpha"),
            expr("min(move) < max(move) as market_moved"),
        )
        .filter(f"observations >= {min_observations} and market_moved")
        .drop("market_moved")
    )
