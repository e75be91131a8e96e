"""Build the trading calendar table and validate quotes against it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
    weekday,
    when,
)

from markbook.functions import day_masks
from markbook.functions.calendar import (
    FEED_START,
    HOLIDAYS,
    Holidays,
    is_trading_day,
    is_weekend,
    month_start,
    trading_day_range,
)
from markbook.operators.completeness import compute_priced_days


def filter_trading_days(ticks: DataFrame, holidays: Holidays = HOLIDAYS) -> DataFrame:
    """Keep the rows whose `trade_date` is a trading day."""
    return ticks.filter(is_trading_day("trade_date", holidays))


def build_trading_calendar(
    ticks: DataFrame,
    start: date | None = FEED_START,
    end: date | None = None,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """Return one numbered row per trading day. A bound of None falls back to the earliest or latest date in `ticks`."""
    date_bounds = ticks.agg(
        coalesce(lit(start), F.min("trade_date")).alias("first"),
        coalesce(lit(end), F.max("trade_date")).alias("last"),
    )
    return (
        date_bounds.select(
            trading_day_range(col("first"), col("last"), holidays).alias("days")
        )
        .selectExpr(
            "posexplode(transform(days, (day, i) -> struct(day, get(days, i - 1) as before)))"
        )
        .select(
            col("col.day").alias("trade_date"),
            expr("pos + 1").alias("day_number"),
            weekday("col.day").alias("weekday_number"),
            month_start("col.day"),
            col("col.before").alias("previous_trade_date"),
        )
    )


def find_off_calendar_quotes(
    ticks: DataFrame, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Return the distinct quotes dated on a non-trading day, with `weekend` or `holiday` as the reason."""
    reason = when(is_weekend("trade_date"), "weekend").otherwise("holiday")
    return (
        ticks.filter(~is_trading_day("trade_date", holidays))
        .distinct()
        .withColumn("reason", reason)
    )


def missing_quotes(
    ticks: DataFrame, instruments: DataFrame, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Return each listed ticker and trading day that has no price, within the date range of `ticks`."""
    instrument_months = _build_instrument_months(ticks, instruments, holidays).join(
        compute_priced_days(ticks), ["ticker", "month_start"], "left"
    )
    gaps = instrument_months.withColumn(
        "missing", day_masks.subtract_mask("open_days", "priced_days")
    ).filter("missing != 0")
    return day_masks.explode_days(gaps, "missing", "trade_date").select(
        "ticker", "trade_date", "exchange_id"
    )


def quote_grid(
    ticks: DataFrame, instruments: DataFrame, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Return the expected quotes: one row per listed ticker and trading day in the date range of `ticks`."""
    instrument_days = day_masks.explode_days(
        _build_instrument_months(ticks, instruments, holidays),
        "open_days",
        "trade_date",
    )
    return instrument_days.select("ticker", "trade_date", "exchange_id")


def _build_instrument_months(
    ticks: DataFrame, instruments: DataFrame, holidays: Holidays
) -> DataFrame:
    """Return one row per instrument and month, with a bitmask of the month's trading days as `open_days`."""
    monthly_masks = (
        build_trading_calendar(ticks, None, None, holidays)
        .groupBy("month_start")
        .agg(day_masks.build_day_mask("trade_date").alias("open_days"))
        .agg(collect_list(struct("month_start", "open_days")))
    )
    instruments_with_months = instruments.select(
        "ticker", "exchange_id", monthly_masks.scalar().alias("months")
    )
    return instruments_with_months.select("ticker", "exchange_id", inline("months"))
