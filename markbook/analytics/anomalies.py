"""Detect days on which a portfolio deviates from its peers, which usually indicates a valuation error."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    expr,
    regr_intercept,
    regr_slope,
    stddev_samp,
    try_divide,
)

from markbook.schemas import PORTFOLIO_KEY, PORTFOLIO_DAY_KEY


def compute_peer_moves(nav: DataFrame) -> DataFrame:
    """Return the exact median percent change per date as `(as_of, peer_move)`.

    Changes have two decimal places, so the median is computed from counts per distinct value.
    """
    cumulative_window = Window.partitionBy("as_of").orderBy("daily_change_pct")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        nav.filter("daily_change_pct is not null")
        .groupBy("as_of", "daily_change_pct")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(cumulative_window),
                "total": F.sum("count").over(full_window),
            }
        )
        .filter("2 * up_to >= total and 2 * (up_to - count) <= total")
        .groupBy("as_of")
        .agg(avg("daily_change_pct").cast("double").alias("peer_move"))
    )


def detect_anomalous_days(
    nav: DataFrame,
    min_rows: int = 60,
    min_residual: float = 1.0,
    min_score: float = 5.0,
) -> DataFrame:
    """Regress each portfolio's percent changes on the peer median and return the days with outlier residuals.

    `score` is the residual divided by the standard deviation of the portfolio's residuals.
    """
    portfolio_window = Window.partitionBy(*PORTFOLIO_KEY)
    regression_cols = {
        "slope": regr_slope("daily_change_pct", "peer_move").over(portfolio_window),
        "intercept": regr_intercept("daily_change_pct", "peer_move").over(
            portfolio_window
        ),
        "has_model": (count("*").over(portfolio_window) >= min_rows)
        & (
            F.min("peer_move").over(portfolio_window)
            < F.max("peer_move").over(portfolio_window)
        ),
    }
    # Safe to broadcast: the peer moves have only one row per date.
    return (
        nav.filter("daily_change_pct is not null")
        .join(broadcast(compute_peer_moves(nav)), "as_of")
        .withColumns(regression_cols)
        .filter("has_model")
        .withColumn(
            "residual", expr("daily_change_pct - (intercept + slope * peer_move)")
        )
        .withColumn(
            "score",
            try_divide("residual", stddev_samp("residual").over(portfolio_window)),
        )
        .filter((F.abs("residual") > min_residual) & (F.abs("score") > min_score))
        .select(*PORTFOLIO_DAY_KEY, "daily_change_pct", "residual", "score")
    )
