"""Price completeness checks per investor and date.

An investor's valuations for a date are released together, once every ticker that the investor holds,
in any portfolio and any quantity, has a price. Days are processed as one bitmask per month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    count,
    count_distinct,
    expr,
)

from markbook.functions import day_masks
from markbook.functions.calendar import month_start
from markbook.operators.prices import filter_complete_quotes
from markbook.operators.skew import fan_out, salted_join

INVESTOR_MONTH_KEY = ["investor_id", "month_start"]


def get_required_tickers(holdings: DataFrame) -> DataFrame:
    """Return one row per investor and ticker, with the consolidated position and the investor's ticker count."""
    positions = holdings.groupBy("investor_id", "ticker").agg(
        count("*").alias("portfolio_count"), F.sum("quantity").alias("total_quantity")
    )
    ticker_counts = positions.groupBy("investor_id").agg(
        count("*").alias("required_count")
    )
    return salted_join(positions, ticker_counts, ["investor_id"], like=holdings)


def get_subscriptions(holdings: DataFrame) -> DataFrame:
    """Return `(investor_id, ticker, required_count)` for each ticker that an investor needs a price for."""
    return get_required_tickers(holdings).select(
        "investor_id", "ticker", "required_count"
    )


def deliver(holdings: DataFrame, ticker_df: DataFrame) -> DataFrame:
    """Fan out each row of `ticker_df` to one row per investor who holds its ticker."""
    return fan_out(get_subscriptions(holdings), ticker_df, ["ticker"], holdings)


def compute_priced_days(quotes: DataFrame) -> DataFrame:
    """Return `(ticker, month_start, priced_days)`, with a bitmask of the days on which the ticker has a price."""
    ticker_months = filter_complete_quotes(quotes).groupBy(
        "ticker", month_start("trade_date")
    )
    return ticker_months.agg(
        day_masks.build_day_mask("trade_date").alias("priced_days")
    )


def compute_complete_days(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return `(investor_id, month_start, complete_days)` for each non-empty bitmask of fully priced days."""
    return compute_complete_days_from_masks(compute_priced_days(quotes), holdings)


def compute_complete_days_from_masks(
    ticker_months: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Return the same result as `compute_complete_days`, given each ticker's monthly `priced_days` bitmasks."""
    return (
        deliver(holdings, ticker_months.select("ticker", "month_start", "priced_days"))
        .groupBy(*INVESTOR_MONTH_KEY, "required_count")
        .agg(
            count("*").alias("quoted_count"),
            bit_and("priced_days").alias("complete_days"),
        )
        .filter("quoted_count = required_count and complete_days != 0")
        .select(*INVESTOR_MONTH_KEY, "complete_days")
    )


def compute_daily_completeness(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Count required and available prices for each investor and date with at least one required price available."""
    return day_masks.explode_days(
        _count_priced_tickers(quotes, holdings), "active_days", "trade_date"
    ).selectExpr(
        "investor_id",
        "trade_date",
        "required_count",
        "priced_counts[dayofmonth(trade_date) - 1] as priced_count",
        "priced_count = required_count as is_complete",
    )


def blocking_tickers(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """For each ticker, summarize the partially priced investor-days on which its price was missing."""
    investor_months = _count_priced_tickers(quotes, holdings).select(
        *INVESTOR_MONTH_KEY,
        "active_days",
        day_masks.mask_where_count_equals("priced_counts", "required_count - 1").alias(
            "one_short_days"
        ),
    )
    held_tickers = holdings.select("investor_id", "ticker").distinct()
    blocked_df = (
        fan_out(held_tickers, investor_months, ["investor_id"], holdings)
        .join(compute_priced_days(quotes), ["ticker", "month_start"], "left")
        .withColumn("blocked", day_masks.subtract_mask("active_days", "priced_days"))
        .filter("blocked != 0")
    )
    return blocked_df.groupBy("ticker").agg(
        F.sum(bit_count("blocked")).alias("blocked_investor_days"),
        F.sum(expr("bit_count(blocked & one_short_days)")).alias("sole_cause_days"),
        count_distinct("investor_id").alias("investor_count"),
        F.min(day_masks.first_day("blocked")).alias("first_date"),
        F.max(day_masks.last_day("blocked")).alias("last_date"),
    )


def _count_priced_tickers(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """For each investor and month, return a bitmask of days with any required price and the price count per day."""
    return (
        deliver(holdings, compute_priced_days(quotes))
        .groupBy(*INVESTOR_MONTH_KEY, "required_count")
        .agg(
            bit_or("priced_days").alias("active_days"),
            day_masks.count_per_day("priced_days").alias("priced_counts"),
        )
    )
