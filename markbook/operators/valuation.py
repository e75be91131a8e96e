"""Portfolio valuation using the latest quote per ticker and date.

Values that overflow `decimal(18,2)` become null, so a single outlier price can't fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    map_from_entries,
    when,
    zeroifnull,
)

from markbook.functions import day_masks
from markbook.functions.calendar import HOLIDAYS, Holidays, date_range, is_trading_day
from markbook.functions.money import AMOUNT, PRICE, daily_changes, from_cents
from markbook.operators.completeness import (
    INVESTOR_MONTH_KEY,
    compute_complete_days_from_masks,
    compute_complete_days,
)
from markbook.operators.positions import (
    repartition_by_ticker,
    market_value,
    pack_months,
    join_position_months,
    pack_monthly_prices,
    aggregate_per_day,
)
from markbook.operators.prices import (
    get_closing_prices,
    compare_closes,
    filter_complete_quotes,
)
from markbook.operators.skew import fan_out, repartition_by_keys
from markbook.schemas import PORTFOLIO_KEY, PORTFOLIO_DAY_KEY, TICKER_DAY_KEY


def value_portfolios(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's `total_value` and daily changes on every date that is fully priced for its investor.

    One missing price excludes that date for all of the investor's portfolios. Changes are relative to the
    portfolio's previous valuation date, however far back that is.
    """
    monthly_prices = pack_monthly_prices(get_closing_prices(quotes))
    return with_changes(
        compute_daily_values(
            monthly_prices,
            holdings,
            compute_complete_days_from_masks(monthly_prices, holdings),
        )
    )


def compute_daily_values(
    monthly_prices: DataFrame,
    holdings: DataFrame,
    complete_days: DataFrame,
    group_keys: Sequence[str] = tuple(PORTFOLIO_KEY),
) -> DataFrame:
    """Compute each group's `total_value` on its investor's `complete_days`, from `pack_monthly_prices` output."""
    positions = fan_out(holdings, complete_days, ["investor_id"], holdings)
    priced_positions = fan_out(
        positions, monthly_prices, ["ticker", "month_start"], holdings
    )
    repartitioned = repartition_by_keys(priced_positions, *group_keys)
    cents = expr(
        "cents[bit_count(priced_days & (shiftleft(1, datediff(as_of, month_start)) - 1))]"
    )
    return (
        day_masks.explode_days(repartitioned, "complete_days", "as_of")
        .withColumn("price", from_cents(cents, PRICE))
        .groupBy(*group_keys, "as_of")
        .agg(market_value().try_cast(AMOUNT).alias("total_value"))
    )


def with_changes(
    valuations: DataFrame, group_keys: Sequence[str] = tuple(PORTFOLIO_KEY)
) -> DataFrame:
    """Add the changes since each group's previous date. With one row per date, window partitions stay bounded."""
    previous_value = lag("total_value", default=0).over(
        Window.partitionBy(*group_keys).orderBy("as_of")
    )
    changes = daily_changes(col("total_value"), col("previous"))
    return (
        valuations.withColumn("previous", previous_value)
        .withColumns(changes)
        .drop("previous")
    )


def value_investors(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the same valuations as `value_portfolios`, consolidated across each investor's portfolios."""
    consolidated = holdings.groupBy("investor_id", "ticker").agg(
        F.sum("quantity").alias("quantity")
    )
    portfolio_counts = holdings.groupBy("investor_id").agg(
        count_distinct("portfolio_id").alias("portfolio_count")
    )
    monthly_prices = pack_monthly_prices(get_closing_prices(quotes))
    valuations = compute_daily_values(
        monthly_prices,
        consolidated,
        compute_complete_days_from_masks(monthly_prices, holdings),
        ["investor_id"],
    )
    return (
        with_changes(valuations, ["investor_id"])
        .join(portfolio_counts, "investor_id")
        .select(
            "investor_id",
            "as_of",
            "portfolio_count",
            "total_value",
            "daily_change",
            "daily_change_pct",
        )
    )


def value_with_stale_prices(
    quotes: DataFrame,
    holdings: DataFrame,
    max_age_days: int = 7,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """Value each portfolio on the trading days when all of its own tickers have a close at most `max_age_days` old.

    Closing prices are forward-filled, which turns the as-of join into an equi-join.
    """
    next_close_date = lead("trade_date").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    valid_until = least(
        date_add("trade_date", max_age_days),
        date_sub("next_close", 1),
        _latest_trade_date(quotes),
    )
    filled_prices = (
        get_closing_prices(quotes)
        .withColumn("next_close", next_close_date)
        .withColumn("until", valid_until)
        .withColumn("day", explode(date_range(col("trade_date"), col("until"))))
        .filter(is_trading_day("day", holidays))
        .selectExpr(
            "ticker", "price", "datediff(day, trade_date) as age", "day as trade_date"
        )
    )
    position_counts = holdings.groupBy(*PORTFOLIO_KEY).agg(
        count("*").alias("position_count")
    )
    aggregations = [
        market_value().try_cast(AMOUNT).alias("total_value"),
        expr("count_if(age > 0) as stale_positions"),
        expr("max(age) as max_age_days"),
        expr("count(*) = max(position_count) as is_complete"),
    ]
    position_months = join_position_months(
        holdings.join(position_counts, PORTFOLIO_KEY), filled_prices
    )
    return (
        aggregate_per_day(position_months, PORTFOLIO_KEY, aggregations)
        .filter("is_complete")
        .drop("is_complete")
    )


def attribute_monthly_changes(quotes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each position's `contribution` to its portfolio's change in value, for each month with a valuation.

    Daily contributions sum to the net change over the month, so two closes per position and month are enough.
    """
    price_by_date = map_from_entries("days")
    boundary_prices = _get_released_position_months(
        get_closing_prices(quotes), holdings, compute_complete_days(quotes, holdings)
    ).select(
        *holdings.columns,
        "month_start",
        price_by_date[day_masks.first_day("complete_days")].alias("first_price"),
        price_by_date[day_masks.last_day("complete_days")].alias("last_price"),
    )
    month_window = Window.partitionBy(*PORTFOLIO_KEY, "ticker").orderBy("month_start")
    price_change = col("last_price") - coalesce(
        lag("last_price").over(month_window), "first_price"
    )
    contribution = (
        (col("quantity") * price_change).try_cast(AMOUNT).alias("contribution")
    )
    return boundary_prices.select(*PORTFOLIO_KEY, "ticker", "month_start", contribution)


def compute_restated_values(
    quotes: DataFrame, corrections: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Return the valuations changed or added by back-dated `corrections` (one close per ticker and date).

    Corrections dated after the latest close are new data rather than restatements, and are excluded. Old and
    new values are computed in one pass over the positions: a correction never removes a price, so every
    previously valued date still has a valuation.
    """
    back_dated = corrections.filter(col("trade_date") <= _latest_trade_date(quotes))
    old_days = compute_complete_days(quotes, holdings).withColumnRenamed(
        "complete_days", "old_days"
    )
    new_days = compute_complete_days(
        quotes.unionByName(back_dated, allowMissingColumns=True), holdings
    )
    complete_days = new_days.join(old_days, INVESTOR_MONTH_KEY, "left")
    prices = compare_closes(get_closing_prices(quotes), back_dated).select(
        *TICKER_DAY_KEY, "price", "old_price"
    )
    was_valued = bool_and(day_masks.has_day("old_days", "trade_date"))
    totals = {
        "old_value": when(was_valued, market_value("old_price")),
        "new_value": market_value(),
    }
    valuations = aggregate_per_day(
        _get_released_position_months(prices, holdings, complete_days),
        PORTFOLIO_KEY,
        [total.try_cast(AMOUNT).alias(name) for name, total in totals.items()],
        only=day_masks.has_day("complete_days", "trade_date"),
    )
    date_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy("as_of")
    previous_old_value = last("old_value", ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    old_change = daily_changes(col("old_value"), zeroifnull(previous_old_value))[
        "daily_change"
    ]
    new_change = daily_changes(
        col("new_value"), lag("new_value", default=0).over(date_window)
    )["daily_change"]
    return valuations.select(
        *PORTFOLIO_DAY_KEY,
        "old_value",
        "new_value",
        when(col("old_value").isNotNull(), old_change).alias("old_change"),
        new_change.alias("new_change"),
    ).filter("not (old_value <=> new_value and old_change <=> new_change)")


def reconcile(live: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return mismatches between live and recomputed valuations. Each input must have one row per portfolio and day."""
    stream_df, batch_df = (
        valuations.selectExpr(
            *PORTFOLIO_DAY_KEY,
            f"total_value as {side}_value",
            f"daily_change as {side}_change",
        )
        for side, valuations in (("stream", live), ("batch", recomputed))
    )
    return (
        stream_df.join(batch_df, PORTFOLIO_DAY_KEY, "full")
        .filter("not (stream_value <=> batch_value and stream_change <=> batch_change)")
        .select(
            *PORTFOLIO_DAY_KEY,
            "stream_value",
            "batch_value",
            "stream_change",
            "batch_change",
        )
    )


def _latest_trade_date(quotes: DataFrame) -> Column:
    return filter_complete_quotes(quotes).agg(F.max("trade_date")).scalar()


def _get_released_position_months(
    daily_prices: DataFrame, holdings: DataFrame, complete_days: DataFrame
) -> DataFrame:
    """Return position months, restricted to the investor months in `complete_days` before prices are joined."""
    positions = fan_out(holdings, complete_days, ["investor_id"], holdings)
    return fan_out(
        positions,
        pack_months(repartition_by_ticker(daily_prices)),
        ["ticker", "month_start"],
        holdings,
    )
