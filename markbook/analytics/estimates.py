"""Approximate aggregates from mergeable sketches, using one scan and a shuffle size independent of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
    year,
)

from markbook.functions.calendar import month_start
from markbook.schemas import PORTFOLIO_KEY

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_change_quantiles(nav: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of daily percent changes per year, with a relative rank error of at most 1 / `accuracy`."""
    estimates = percentile_approx(
        "daily_change_pct", list(QUANTILES.values()), accuracy
    )
    return (
        nav.filter("daily_change_pct is not null")
        .groupBy(year("as_of").alias("nav_year"))
        .agg(
            count("*").alias("observations"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_portfolios(nav: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct investors and portfolios valued per month and per year, typically within 1%.

    Yearly HyperLogLog sketches are merged from the monthly ones, so the history is scanned once.
    """
    monthly_sketches = nav.groupBy(month_start("as_of")).agg(
        count("*").alias("nav_rows"),
        hll_sketch_agg(xxhash64("investor_id"), precision_bits).alias("investors"),
        hll_sketch_agg(xxhash64(*PORTFOLIO_KEY), precision_bits).alias("portfolios"),
    )
    periods_expr = "stack(2, 'month', month_start, 'year', trunc(month_start, 'year')) as (grain, period_start)"
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("nav_rows").alias("nav_rows"),
            hll_sketch_estimate(hll_union_agg("investors")).alias("investor_estimate"),
            hll_sketch_estimate(hll_union_agg("portfolios")).alias(
                "portfolio_estimate"
            ),
        )
    )


def find_frequent_tickers(ticks: DataFrame, support: float = 0.01) -> DataFrame:
    """Return each month's tickers with at least a `support` fraction of its rows, and none below half of that.

    The frequent-items sketch is sized for an error under a tenth of `support`, so a threshold at three
    quarters of `support` gives no false negatives or false positives with respect to those bounds.
    """
    top_k = expr(f"approx_top_k(ticker, {round(2 / support)}, {round(50 / support)})")
    return (
        ticks.filter("ticker is not null and trade_date is not null")
        .groupBy(month_start("trade_date"))
        .agg(count("*").alias("month_rows"), top_k.alias("frequent"))
        .select("month_start", "month_rows", inline("frequent"))
        .filter(col("count") >= 0.75 * support * col("month_rows"))
        .selectExpr(
            "month_start", "item as ticker", "month_rows", "count as row_estimate"
        )
    )
