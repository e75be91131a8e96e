"""Tests for the money, calendar and day mask functions, checked against exact arithmetic in Python."""

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from markbook.functions import day_masks, money
from markbook.functions.calendar import month_start
from markbook.operators.trading_days import build_trading_calendar
from markbook.schemas import TICKS_SCHEMA
from tests.support import make_df, collect_sorted


def round_half_up(value: Fraction, precision: int) -> str | None:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return (
        str(Decimal(cents if value > 0 else -cents).scaleb(-2))
        if cents < 10**precision
        else None
    )


def test_division_rounds_correctly_near_ties():
    rng, pairs = random.Random(3), []
    for _ in range(1_000):
        divisor = rng.randint(1, 10 ** rng.randint(1, 12))
        tie_numerator = divisor * (2 * rng.randint(-500, 500) + 1)
        pairs += [
            (tie_numerator // scale + offset, divisor)
            for scale in (2, 20_000)
            for offset in (-1, 0, 1)
        ]
    rows = [
        (n, Decimal(cents).scaleb(-2), Decimal(denom).scaleb(-2), denom)
        for n, (cents, denom) in enumerate(pairs)
    ]
    result_df = make_df(
        "n int, part decimal(18,2), whole decimal(18,2), shares bigint", rows
    ).select(
        "n",
        money.percent_of(col("part"), col("whole")).alias("percent"),
        money.per_share(col("part"), col("shares")).alias("each"),
    )
    assert collect_sorted(result_df) == [
        (
            n,
            round_half_up(Fraction(100 * cents, denom), 18),
            round_half_up(Fraction(cents, 100 * denom), 10),
        )
        for n, (cents, denom) in enumerate(pairs)
    ]


def test_daily_changes_are_zero_when_previous_value_is_not_positive():
    df = make_df(
        "previous decimal(18,2), value decimal(18,2)", [(-5, 3), (0, 3), (8, -1)]
    )
    changes_df = df.withColumns(money.daily_changes(col("value"), col("previous")))
    assert [row[2:] for row in collect_sorted(changes_df)] == [
        ("0.00", "0.00"),
        ("0.00", "0.00"),
        ("-9.00", "-112.50"),
    ]


def test_format_money_rounds_half_to_even():
    df = make_df(
        "amount decimal(14,6)", [(None,), ("10.125",), ("10.135",), ("1234567.5",)]
    )
    formatted_df = df.withColumn("text", money.format_money(col("amount"), "%"))
    assert [text for _, text in collect_sorted(formatted_df)] == [
        "n/a",
        "10.12%",
        "10.14%",
        "1234567.50%",
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (date(2000, 1, 1), date(2000, 12, 31), (255, "2000-01-03", "2000-12-29")),
        (date(2020, 1, 1), date(2024, 12, 31), (1278, "2020-01-02", "2024-12-31")),
        (date(2000, 1, 1), date(2024, 12, 31), (6380, "2000-01-03", "2024-12-31")),
        (date(2024, 1, 9), date(2024, 1, 2), (0, None, None)),
        (date(2024, 1, 9), None, (0, None, None)),
    ],
)
def test_trading_calendar_date_ranges(start, end, expected):
    calendar_df = build_trading_calendar(make_df(TICKS_SCHEMA, []), start, end)
    assert collect_sorted(
        calendar_df.agg(count("*"), F.min("trade_date"), F.max("trade_date"))
    ) == [expected]


def test_holidays_are_configurable():
    calendar_args = (make_df(TICKS_SCHEMA, []), date(2024, 1, 1), date(2024, 1, 2))
    assert collect_sorted(
        build_trading_calendar(*calendar_args, holidays=[(1, 2)]), "trade_date"
    ) == [("2024-01-01",)]
    assert build_trading_calendar(*calendar_args, holidays=[]).count() == 2


def test_day_masks_round_trip():
    days = sorted(
        date(2023, 12, 1) + timedelta(n)
        for n in {0, 30, *random.Random(5).sample(range(400), 90)}
    )
    by_month = make_df("day date", [(day,) for day in days * 2]).groupBy(
        month_start("day")
    )
    masks_df = by_month.agg(
        day_masks.build_day_mask("day").alias("mask"),
        F.min("day").alias("a"),
        F.max("day").alias("z"),
    )
    assert collect_sorted(day_masks.explode_days(masks_df, "mask", "day"), "day") == [
        (str(day),) for day in days
    ]
    assert collect_sorted(
        masks_df.select(day_masks.first_day("mask"), day_masks.last_day("mask"))
    ) == collect_sorted(masks_df, "a", "z")
