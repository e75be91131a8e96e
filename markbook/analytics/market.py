"""Market-wide aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, exp, max_by, min_by, struct

from markbook.functions.calendar import month_start
from markbook.operators.prices import filter_complete_quotes


def compute_monthly_bars(ticks: DataFrame) -> DataFrame:
    """Compute monthly OHLC bars per ticker from all distinct quotes, including superseded ones."""
    sort_key = struct("trade_date", "seq")
    return (
        filter_complete_quotes(ticks)
        .select("seq", "ticker", "trade_date", "price")
        .distinct()
        .groupBy("ticker", month_start("trade_date"))
        .agg(
            min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", sort_key).alias("close_price"),
            count("*").alias("quote_count"),
        )
    )


def compute_exchange_indexes(
    returns: DataFrame, instruments: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted daily index of each exchange's listed tickers."""
    # The window runs over one row per exchange and date, regardless of how many tickers the exchange lists.
    cumulative_window = Window.partitionBy("exchange_id").orderBy("trade_date")
    return (
        returns.join(instruments, "ticker")
        .groupBy("exchange_id", "trade_date")
        .agg(count("*").alias("ticker_count"), avg("log_return").alias("move"))
        .withColumn(
            "index_level", base_level * exp(F.sum("move").over(cumulative_window))
        )
        .drop("move")
    )
