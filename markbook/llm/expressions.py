"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

SHUFFLE_ROUNDS = 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def permute_index(index: Column, count: Column, seed: Column) -> Column:
    """Map `index` to its position in a seeded pseudorandom permutation of 0 to `count - 1`.

    The swap-or-not shuffle (Hoang, Morris and Rogaway, 2012) works for any count and needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_number), count) - position, count)
        return when(
            xxhash64(seed, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )
