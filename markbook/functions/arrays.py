"""Lookups in sorted arrays of boundary values."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this passes the list to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def rank_among(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are <= `value`, using binary search."""
    steps = array_literal(
        [1 << bit for bit in reversed(range(max_length.bit_length()))], "int"
    )

    def advance(rank: Column, step: Column) -> Column:
        return when(get(sorted_array, rank + step - 1) <= value, rank + step).otherwise(
            rank
        )

    return aggregate(steps, lit(0), advance)
