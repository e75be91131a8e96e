"""Sets of days within one month, encoded as int bitmasks: bit 0 is the 1st and bit 30 the 31st.

Finding the days on which a set of tickers was fully priced then becomes a `bit_and` over one row per ticker
and month, which is a twentieth of the rows that a count per day would have to join and shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, explode, expr

_BITS = range(31)


def build_day_mask(date_col: str) -> Column:
    """Aggregate a group's dates into a bitmask. All dates must be in the same month."""
    return expr(f"bit_or(shiftleft(1, dayofmonth({date_col}) - 1))")


def count_per_day(mask: str) -> Column:
    """Aggregate a group's masks into an array that counts the masks containing each day of the month."""
    return expr(
        "array({})".format(", ".join(f"sum(getbit({mask}, {bit}))" for bit in _BITS))
    )


def mask_where_count_equals(counts: str, expected_count: str) -> Column:
    """Return the mask of days whose entry in the `count_per_day` array equals `expected_count`."""
    return expr(
        " + ".join(
            f"if({counts}[{bit}] = {expected_count}, {1 << bit}, 0)" for bit in _BITS
        )
    )


def has_day(mask: str, date_col: str) -> Column:
    return expr(f"getbit({mask}, dayofmonth({date_col}) - 1) = 1")


def value_on_day(values: str, mask: str, date_col: str) -> Column:
    """Look up a date in the array `values`, which has one element per day of `mask`, in date order."""
    return expr(
        f"get({values}, bit_count({mask} & ~shiftleft(-1, datediff({date_col}, month_start))))"
    )


def subtract_mask(mask: str, other: str) -> Column:
    """Return the mask of days in `mask` but not in `other`. A null `other` is treated as empty."""
    return expr(f"{mask} & ~coalesce({other}, 0)")


def first_day(mask: str) -> Column:
    """Return the earliest date in a non-empty mask, using the row's `month_start`."""
    return expr(f"date_add(month_start, bit_count(({mask} & -{mask}) - 1))")


def last_day(mask: str) -> Column:
    """Return the latest date in a non-empty mask, using the row's `month_start`."""
    return expr(f"date_add(month_start, length(bin({mask})) - 1)")


def explode_days(df: DataFrame, mask: str, date_col: str) -> DataFrame:
    """Explode each row into one row per day of its `mask`, with the date in a new column `date_col`."""
    return (
        df.withColumn("bit", explode(expr(f"sequence({_BITS[0]}, {_BITS[-1]})")))
        .filter(f"getbit({mask}, bit) = 1")
        .withColumn(date_col, date_add("month_start", "bit"))
        .drop("bit")
    )
