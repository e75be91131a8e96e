"""Exposure of current positions at the latest prices and under historical price scenarios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    last,
)

from markbook.functions.money import AMOUNT, TOTAL, to_cents
from markbook.operators.positions import join_position_months, aggregate_per_day
from markbook.operators.prices import compute_price_moves
from markbook.operators.skew import salted_join
from markbook.schemas import PORTFOLIO_KEY, TICKER_DAY_KEY


def compute_concentration(latest_prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's gross exposure, largest position and Herfindahl index. Shorts use absolute value."""
    totals = (
        salted_join(holdings, latest_prices, ["ticker"], "left")
        .withColumn("exposure", expr("abs(quantity * last_price)"))
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            expr("count(*) as position_count"),
            expr("count_if(exposure is null) as unpriced_count"),
            expr("coalesce(sum(exposure), 0) as gross"),
            expr("sum(pow(exposure, 2)) as squares"),
            expr(
                "min(struct(-exposure as size, ticker)) filter (where exposure > 0) as top"
            ),
        )
    )
    return totals.selectExpr(
        *PORTFOLIO_KEY,
        "position_count",
        "unpriced_count",
        f"try_cast(gross as {AMOUNT}) as gross_exposure",
        "top.ticker as top_ticker",
        "try_divide(-top.size, cast(gross as double)) as top_weight",
        "try_divide(squares, pow(gross, 2)) as herfindahl",
    )


def compute_exposure_by_ticker(
    latest_prices: DataFrame, holdings: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Sum long and short quantities per held ticker across investors, with net value and gain over base price."""
    ticker_totals = holdings.groupBy("ticker").agg(
        count_distinct("investor_id").alias("investor_count"),
        expr("sum(greatest(quantity, 0)) as long_quantity"),
        expr("sum(least(quantity, 0)) as short_quantity"),
    )
    priced = ticker_totals.join(latest_prices, "ticker", "left").join(
        instruments, "ticker", "left"
    )
    return priced.selectExpr(
        "ticker",
        "exchange_id",
        "investor_count",
        "long_quantity",
        "short_quantity",
        "last_price",
        f"cast((long_quantity + short_quantity) * last_price as {TOTAL}) as net_value",
        f"cast((long_quantity + short_quantity) * (last_price - base_price) as {TOTAL}) as gain_over_base",
    )


def stress_test(closes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Apply historical price moves to current positions and return each portfolio's worst day and losing-day count.

    A date on which none of a portfolio's tickers moved still counts as a scenario, with a gain of 0.
    """
    moves = compute_price_moves(closes)
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    ticker_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    moves_cents = moves.select(
        *TICKER_DAY_KEY,
        last(to_cents("price")).over(ticker_window).alias("newest"),
        (to_cents("price") - to_cents("previous_price")).alias("rise"),
        to_cents("previous_price").alias("base"),
    )
    gains = aggregate_per_day(
        join_position_months(holdings, moves_cents),
        PORTFOLIO_KEY,
        [F.sum(_gain_in_cents()).alias("gain")],
    )
    portfolio_stats = gains.groupBy(*PORTFOLIO_KEY).agg(
        expr("min(struct(gain, as_of)) as worst"),
        expr("count_if(gain < 0) as losing_days"),
        collect_list("as_of").alias("moved_on"),
    )
    scenario_dates = moves.agg(collect_set("trade_date")).scalar()
    first_unchanged_date = array_min(
        array_except("scenarios", coalesce("moved_on", array()))
    )
    worst_scenario = expr(
        "least(worst, if(still_day is null, null, struct(0 as gain, still_day as as_of)))"
    )
    return (
        holdings.select(*PORTFOLIO_KEY)
        .distinct()
        .join(portfolio_stats, PORTFOLIO_KEY, "left")
        .withColumn("scenarios", scenario_dates)
        .withColumn("still_day", first_unchanged_date)
        .withColumn("worst", worst_scenario)
        .filter("worst is not null")
        .selectExpr(
            *PORTFOLIO_KEY,
            "worst.as_of as worst_date",
            f"cast(worst.gain * 0.01 as {TOTAL}) as worst_gain",
            "coalesce(losing_days, 0) as losing_days",
        )
    )


def _gain_in_cents() -> Column:
    """Compute `quantity * newest * rise / base` in exact arithmetic, rounded half-up to an integer.

    Decimal division is slow, so longs are used unless the product could overflow.
    """
    long_expr = "quantity * rise * newest * 2"
    decimal_expr = "cast(quantity as decimal(20,0)) * rise * newest * 2"
    long_expr, decimal_expr = (
        f"({doubled} + if({doubled} < 0, -base, base))"
        for doubled in (long_expr, decimal_expr)
    )
    return expr(
        f"""if(abs(cast(quantity as double) * rise * newest) < 4e18,
               {long_expr} div (2 * base),
               cast(({decimal_expr} - {decimal_expr} % (2 * base)) / (2 * base) as decimal(32,0)))"""
    )
