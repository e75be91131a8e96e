"""Join positions to the daily data of their tickers.

Positions times dates is the largest intermediate result in the library. It is shuffled once, as one row
per position and month with the daily data in an array, and exploded only in the task that aggregates it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, inline, sort_array, struct

from markbook.functions.calendar import month_start
from markbook.functions.money import AMOUNT, to_cents
from markbook.operators.prices import get_closing_prices
from markbook.operators.skew import fan_out, repartition_by_keys, get_shuffle_partitions
from markbook.schemas import PORTFOLIO_KEY


def pack_months(daily_df: DataFrame) -> DataFrame:
    """Group one row per ticker and `trade_date` into `(ticker, month_start, days)`, with at most 31 days each."""
    day_struct = struct(*(name for name in daily_df.columns if name != "ticker"))
    return daily_df.groupBy("ticker", month_start("trade_date")).agg(
        collect_list(day_struct).alias("days")
    )


def pack_monthly_prices(daily_closes: DataFrame) -> DataFrame:
    """Pack closes into `(ticker, month_start, priced_days, cents)`, with a day bitmask and prices in date order."""
    day_struct = struct(
        expr("shiftleft(1, dayofmonth(trade_date) - 1) as bit"),
        to_cents("price").alias("cents"),
    )
    ticker_months = repartition_by_ticker(daily_closes).groupBy(
        "ticker", month_start("trade_date")
    )
    # Derive the bitmask and the prices from the same array so that plans needing either share one scan.
    return (
        ticker_months.agg(sort_array(collect_list(day_struct)).alias("days"))
        .filter("month_start is not null")
        .selectExpr(
            "ticker",
            "month_start",
            "aggregate(days.bit, 0, (mask, bit) -> mask | bit) as priced_days",
            "days.cents",
        )
    )


def repartition_by_ticker(daily_df: DataFrame) -> DataFrame:
    """Repartition by ticker so that daily rows are aggregated into arrays once, not on both sides of a shuffle."""
    return repartition_by_keys(daily_df, "ticker")


def join_position_months(holdings: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each position to its ticker's daily data, packed as one row per month."""
    return fan_out(holdings, pack_months(daily_df), ["ticker"], holdings)


def aggregate_per_day(
    position_months: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    only: Column | None = None,
) -> DataFrame:
    """Explode position months into days, apply the optional `only` filter, and aggregate by `group_cols` and `as_of`."""
    position_days = position_months.repartition(
        get_shuffle_partitions(position_months), *group_cols, "month_start"
    ).select("*", inline("days"))
    return (
        (position_days if only is None else position_days.filter(only))
        .groupBy(*group_cols, "month_start", col("trade_date").alias("as_of"))
        .agg(*agg_exprs)
        .drop("month_start")
    )


def market_value(price_col: str = "price") -> Column:
    """Return an aggregate expression for the exact sum of quantity times `price_col`."""
    return expr(f"sum(quantity * {price_col})")


def compute_position_values(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the exact `position_value` of each position on every date its ticker has a closing price."""
    position_days = join_position_months(
        holdings, repartition_by_ticker(get_closing_prices(quotes))
    ).select(*holdings.columns, inline("days"))
    position_value = expr("quantity * price").try_cast(AMOUNT).alias("position_value")
    return position_days.select(
        *PORTFOLIO_KEY, "ticker", "trade_date", "quantity", "price", position_value
    )
