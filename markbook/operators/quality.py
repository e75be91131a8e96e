"""Data quality checks that catch errors in the quote archive and NAV history before they reach a report."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    trim,
    upper,
    when,
    zeroifnull,
)

from markbook.functions.calendar import (
    HOLIDAYS,
    Holidays,
    is_trading_day,
    trading_day_range,
)
from markbook.functions.money import PRICE, from_cents, percent_change, to_cents
from markbook.operators.positions import repartition_by_ticker
from markbook.schemas import PORTFOLIO_KEY, PORTFOLIO_DAY_KEY


def compute_daily_feed_quality(ticks: DataFrame) -> DataFrame:
    """Count duplicates, incomplete quotes, requotes and non-positive prices per exchange and date.

    Rows with a null exchange or date are included.
    """
    distinct_quotes = ticks.groupBy(*ticks.columns).agg(count("*").alias("copies"))
    is_usable = "ticker is not null and price is not null"
    daily_counts = distinct_quotes.groupBy("exchange_id", "trade_date").agg(
        expr("sum(copies) as row_count"),
        expr("count(*) as quote_count"),
        expr(f"count_if({is_usable}) as usable_count"),
        expr(f"count(distinct if({is_usable}, ticker, null)) as ticker_count"),
        expr(f"count_if({is_usable} and price <= 0) as non_positive_prices"),
    )
    return daily_counts.selectExpr(
        "exchange_id",
        "trade_date",
        "row_count",
        "row_count - quote_count as repeated_rows",
        "quote_count - usable_count as incomplete_quotes",
        "ticker_count",
        "usable_count - ticker_count as requotes",
        "non_positive_prices",
    )


def find_price_spikes(
    closes: DataFrame, lookback: int = 21, tolerance: Decimal = Decimal("0.30")
) -> DataFrame:
    """Find closes whose relative deviation from the median of the previous `lookback` closes exceeds `tolerance`."""
    # Slicing one array per ticker, bounded by the number of dates, is much faster than collecting a window frame per row.
    price_history = sort_array(
        collect_list(struct("trade_date", "price", to_cents("price").alias("cents")))
    )
    median_expr = f"if(pos >= {lookback}, sort_array(slice(cents, pos - {lookback} + 1, {lookback}))[{lookback // 2}], null)"
    return (
        repartition_by_ticker(closes)
        .groupBy("ticker")
        .agg(price_history.alias("days"))
        .withColumn("cents", transform("days", lambda day: zeroifnull(day["cents"])))
        .select("ticker", "cents", posexplode("days"))
        .select(
            "ticker",
            "col.trade_date",
            "col.price",
            from_cents(expr(median_expr), PRICE).alias("median_price"),
        )
        .filter(
            F.abs(col("price") - col("median_price"))
            > F.abs("median_price") * tolerance
        )
    )


def frozen_prices(closes: DataFrame, min_closes: int = 3) -> DataFrame:
    """Find runs of at least `min_closes` consecutive closes in which a ticker's price is unchanged."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    # Nearly all runs have length 1, so derive each run from its last row instead of using a groupBy.
    run_markers = {
        "number": row_number().over(ticker_window).cast("bigint"),
        "starts": coalesce(col("price") != lag("price").over(ticker_window), lit(True)),
        "ends": coalesce(col("price") != lead("price").over(ticker_window), lit(True)),
    }
    run_start_date, run_start_row = (
        F.max(when(col("starts"), col(name))) for name in ("trade_date", "number")
    )
    return (
        repartition_by_ticker(closes)
        .withColumns(run_markers)
        .withColumns(
            {
                "first_date": run_start_date.over(ticker_window),
                "first_number": run_start_row.over(ticker_window),
            }
        )
        .withColumn("close_count", expr("number - first_number + 1"))
        .filter(f"ends and close_count >= {min_closes}")
        .selectExpr(
            "ticker", "first_date", "trade_date as last_date", "close_count", "price"
        )
    )


def unlisted_tickers(
    ticks: DataFrame, holdings: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Find quoted or held tickers that are not listed on any exchange, with their row counts.

    `likely_ticker` is the listed ticker that differs only in case and padding, if there is exactly one.
    """
    normalized_ticker = upper(trim("ticker")).alias("spelling")
    listed_tickers = instruments.groupBy(normalized_ticker).agg(
        expr("if(count(*) = 1, min(ticker), null) as likely_ticker")
    )
    return (
        ticks.selectExpr("ticker", "true as is_quote")
        .union(holdings.selectExpr("ticker", "false"))
        .filter("ticker is not null")
        .groupBy("ticker")
        .agg(
            expr("count_if(is_quote) as quote_rows"),
            expr("count_if(not is_quote) as position_count"),
        )
        .join(instruments, "ticker", "left_anti")
        .select("*", normalized_ticker)
        .join(listed_tickers, "spelling", "left")
        .drop("spelling")
    )


def lagging_portfolios(
    nav: DataFrame,
    portfolios: DataFrame,
    holdings: DataFrame,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """Find the `portfolios` whose history is empty or ends before the latest trading day in `nav`.

    Their reports are missing or stale. A portfolio without positions is not expected to catch up.
    """
    latest_trading_day = (
        nav.filter(is_trading_day("as_of", holidays)).agg(F.max("as_of")).scalar()
    )
    last_dates = nav.groupBy(*PORTFOLIO_KEY).agg(F.max("as_of").alias("last_date"))
    position_counts = holdings.groupBy(*PORTFOLIO_KEY).count()
    return (
        portfolios.join(last_dates, PORTFOLIO_KEY, "left")
        .withColumn("days_behind", datediff(latest_trading_day, "last_date"))
        .filter("last_date is null or days_behind > 0")
        .join(position_counts, PORTFOLIO_KEY, "left")
        .select(
            *PORTFOLIO_KEY,
            "last_date",
            "days_behind",
            zeroifnull("count").alias("position_count"),
        )
    )


def find_history_gaps(nav: DataFrame, holidays: Holidays = HOLIDAYS) -> DataFrame:
    """Find ranges of missing trading days between consecutive rows of each portfolio."""
    previous_date = lag("as_of").over(
        Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
    )
    missing_dates = trading_day_range(
        date_add("previous", 1), date_sub("as_of", 1), holidays
    )
    return (
        nav.withColumn("previous", previous_date)
        .filter("datediff(as_of, previous) > 1")
        .withColumn("missing", missing_dates)
        .filter("size(missing) > 0")
        .selectExpr(
            *PORTFOLIO_KEY,
            "array_min(missing) as gap_start",
            "array_max(missing) as gap_end",
            "size(missing) as missing_days",
        )
    )


def find_inconsistent_changes(
    nav: DataFrame, tolerance: Decimal = Decimal("0.25")
) -> DataFrame:
    """Find rows whose stored percent change is null or differs from the NAV-implied change by more than `tolerance`."""
    previous_nav = lag("nav_per_share").over(
        Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
    )
    abs_error = F.abs(col("daily_change_pct") - col("implied_pct"))
    return (
        nav.withColumn("previous_nav", previous_nav)
        .filter("previous_nav > 0")
        .withColumn(
            "implied_pct", percent_change(col("nav_per_share"), col("previous_nav"))
        )
        .filter(isnull("daily_change_pct") | (abs_error > tolerance))
        .select(
            *PORTFOLIO_DAY_KEY,
            "nav_per_share",
            "previous_nav",
            "daily_change_pct",
            "implied_pct",
        )
    )
