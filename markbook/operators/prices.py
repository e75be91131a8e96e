"""Derive closing prices and returns from quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, ln, max_by, struct

from markbook.functions.money import to_cents
from markbook.operators.sequences import latest_per_key
from markbook.operators.skew import repartition_by_keys
from markbook.schemas import TICKER_DAY_KEY


def filter_complete_quotes(ticks: DataFrame) -> DataFrame:
    """Return the quotes with a non-null ticker, date and price."""
    return ticks.filter(
        "ticker is not null and trade_date is not null and price is not null"
    )


def get_closing_prices(ticks: DataFrame) -> DataFrame:
    """Return `(ticker, trade_date, price)` with the last price received per ticker and date, from any exchange."""
    return latest_per_key(
        filter_complete_quotes(ticks).select(*TICKER_DAY_KEY, "seq", "price"),
        TICKER_DAY_KEY,
    ).drop("seq")


def get_closing_quotes(ticks: DataFrame) -> DataFrame:
    """Return each closing price with its quote's `seq` and exchange, and that day's distinct quote count."""
    # Deduplication includes `seq` in the shuffle key, which spreads a hot ticker across all tasks.
    return (
        filter_complete_quotes(ticks)
        .distinct()
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            max_by("price", "seq").alias("price"),
            F.max("seq").alias("seq"),
            max_by("exchange_id", "seq").alias("exchange_id"),
            count("*").alias("quote_count"),
        )
    )


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return `(ticker, last_price)` with each ticker's latest closing price, regardless of age."""
    latest_price = max_by("price", struct("trade_date", "seq"))
    return (
        filter_complete_quotes(ticks)
        .groupBy("ticker")
        .agg(latest_price.alias("last_price"))
    )


def compute_price_moves(daily_closes: DataFrame) -> DataFrame:
    """Pair each positive close with the prior positive close as `previous_price`, dropping each ticker's first."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return (
        repartition_by_keys(daily_closes.filter("price > 0"), "ticker")
        .withColumn("previous_price", lag("price").over(ticker_window))
        .filter("previous_price is not null")
    )


def compute_log_returns(daily_closes: DataFrame) -> DataFrame:
    """Compute `(ticker, trade_date, log_return)` between consecutive positive closes, regardless of date gaps."""
    # Whole cents are exact as doubles, so equal price ratios give exactly equal returns.
    log_return = ln(to_cents("price") / to_cents("previous_price"))
    return compute_price_moves(daily_closes).select(
        *TICKER_DAY_KEY, log_return.alias("log_return")
    )


def compare_closes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the `price`, `old_price` and `outcome` per key for an upsert of `incoming_df` into `existing_df`."""
    outcome = """case when new_price is null then 'kept'
                      when old_price is null then 'inserted'
                      when new_price = old_price then 'unchanged'
                      else 'updated' end"""
    return (
        existing_df.withColumnRenamed("price", "old_price")
        .join(
            incoming_df.withColumnRenamed("price", "new_price"), TICKER_DAY_KEY, "full"
        )
        .selectExpr(
            *TICKER_DAY_KEY,
            "coalesce(new_price, old_price) as price",
            "old_price",
            f"{outcome} as outcome",
        )
    )
