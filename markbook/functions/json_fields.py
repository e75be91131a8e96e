"""Strict parsing of JSON payloads with built-in expressions.

Spark's JSON reader is lenient in ways that would accept malformed messages: it stops after the first
value, and it coerces between numbers and strings. Fields are therefore read as variants, which preserve their
JSON type and decimal precision, and strings are validated against a regex before they are cast.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    inline_outer,
    regexp_replace,
    when,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_NUMBER = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_DATE = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"

# JSON values whose text needs no decoding: strings without escapes, and numbers without an exponent.
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?)"


def evaluate_once(
    df: DataFrame, passthrough_cols: Sequence[str], struct_expr: Column
) -> DataFrame:
    """Select `passthrough_cols` and the fields of `struct_expr`, so that later filters do not re-evaluate it.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    parse a payload once per predicate. Using a generator blocks this predicate pushdown.
    """
    return df.select(*passthrough_cols, inline_outer(array(struct_expr)))


def extract_raw_fields(
    messages: DataFrame,
    field_names: Sequence[str],
    numeric_fields: Collection[str],
    string_only_fields: Collection[str],
) -> DataFrame:
    """Add `texts`, an array of the top-level values of `field_names`; null unless the payload is one JSON object.

    An element is null if its field is missing or null, or is in `string_only_fields` and not a JSON string.
    Nearly all payloads have exactly these fields in this order, with `numeric_fields` as plain numbers and the
    rest as plain strings. A regex fast path reads those several times faster than the fallback JSON parser.
    """
    field_patterns = (
        f'"{re.escape(name)}": ?{_PLAIN_NUMBER if name in numeric_fields else _PLAIN_STRING}'
        for name in field_names
    )
    fast_path_pattern = r"^\{" + ", ?".join(field_patterns) + r"\}\z"
    replacement = '"'.join(f"${group + 1}" for group in range(len(field_names)))
    df = messages.withColumn(
        "bare", regexp_replace("payload", fast_path_pattern, replacement)
    )
    df = df.withColumn("parsed", when(expr("bare = payload"), _parse(field_names)))

    def build_field_sql(name: str) -> str:
        field = f"parsed.items[0].`{name}`"
        has_valid_type = (
            f"schema_of_variant({field}) = 'STRING'"
            if name in string_only_fields
            else "true"
        )
        return f"if({has_valid_type}, try_cast({field} as string), null)"

    raw_fields_sql = f"""case when bare != payload then split(bare, '"')
                     when parsed.corrupt is null and size(parsed.items) = 2 and get(parsed.items, 0) is not null
                         and try_cast(get(parsed.items, 1)._end as bigint) = xxhash64(payload)
                     then array({", ".join(map(build_field_sql, field_names))}) end"""
    return df.withColumn("texts", expr(raw_fields_sql)).drop("bare", "parsed")


def is_invalid_number(text_expr: str) -> Column:
    """Return true if the string expression is not a finite numeric literal, and false for null."""
    return expr(f"coalesce({text_expr} not rlike r'{_NUMBER}', false)")


def to_amount(text_expr: str, decimal_type: str) -> Column:
    """Parse a string expression as a number rounded to `decimal_type`; null on invalid input or overflow."""
    # An extreme exponent makes even try_cast fail, so the magnitude is checked as a double first.
    return expr(
        f"""case when {text_expr} rlike r'^{_PLAIN_NUMBER}\\z' then try_cast({text_expr} as {decimal_type})
                 when {text_expr} not rlike r'{_NUMBER}' then null
                 when abs(cast({text_expr} as double)) < 1e-9 then cast(0 as {decimal_type})
                 when abs(cast({text_expr} as double)) < 1e38 then try_cast({text_expr} as {decimal_type}) end"""
    )


def parse_date(text_expr: str) -> Column:
    """Parse a string expression as a yyyy-M-d date; null if it is invalid or has surrounding characters."""
    return expr(
        f"case when {text_expr} rlike r'{_DATE}' then try_cast({text_expr} as date) end"
    )


def _parse(field_names: Sequence[str]) -> Column:
    """Parse the payload as the first of two `items`, followed by a sentinel that holds the payload's hash.

    The sentinel is parsed as the second item only if the payload has no trailing content after its object.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in [*field_names, "_end"])
    wrapped_payload = expr(
        """concat('{"items":[', payload, ',{"_end":', xxhash64(payload), '}]}')"""
    )
    return from_json(
        wrapped_payload,
        f"items array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON,
    )
