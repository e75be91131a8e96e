"""Encode and decode the JSON messages of the tick and valuation feeds.

Decoding never drops a message. It adds the typed columns and a `reason`, which is null for a valid
message and otherwise the first of `bad_json`, `missing_field`, `bad_number`, `bad_date` and `overflow`
that applies. Field names are case-sensitive, unknown fields are ignored, and whitespace is not trimmed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    struct,
    to_json,
    when,
)

from markbook.functions import json_fields
from markbook.functions.labels import portfolio_key
from markbook.functions.money import AMOUNT, PRICE


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON field to a column. `type` is `string`, `date` or a decimal type."""

    column: str
    type: str
    required: bool = True

    @property
    def is_number(self) -> bool:
        return self.type.startswith("decimal")


# Schemas of the two message types, keyed by JSON field name and listed in serialization order.
TICK_FIELDS = {
    "TICK": Field("ticker", "string"),
    "PRICE": Field("price", PRICE),
    "DATE": Field("trade_date", "date"),
    "EXCHANGE": Field("exchange_id", "string", required=False),
}
VALUATION_FIELDS = {
    "investor_id": Field("investor_id", "string"),
    "portfolio_id": Field("portfolio_id", "string"),
    "date": Field("as_of", "date"),
    "value": Field("total_value", AMOUNT),
    "change": Field("daily_change", AMOUNT, required=False),
    "change_pct": Field("daily_change_pct", AMOUNT, required=False),
}


def decode_ticks(messages: DataFrame) -> DataFrame:
    return _decode(messages, TICK_FIELDS)


def decode_valuations(messages: DataFrame) -> DataFrame:
    return _decode(messages, VALUATION_FIELDS)


def encode_ticks(quotes: DataFrame) -> DataFrame:
    """Encode quotes as `(seq, key, payload)`, keyed by ticker."""
    return _encode(quotes, TICK_FIELDS, col("ticker"))


def encode_valuations(valuations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode valuations as `(seq, key, payload)`, keyed by portfolio, followed by any `passthrough_cols`."""
    return _encode(valuations, VALUATION_FIELDS, portfolio_key(), *passthrough_cols)


def decode_trusted(messages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Add the typed columns to messages encoded by this module, skipping the expensive validation."""
    parsed_payload = from_json(
        "payload", ", ".join(f"`{name}` {field.type}" for name, field in fields.items())
    )
    columns = (field.column for field in fields.values())
    return json_fields.evaluate_once(messages, messages.columns, parsed_payload).toDF(
        *messages.columns, *columns
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`, dropping the `reason` and `payload` columns."""
    return validated_df.filter("reason is null").drop("reason", "payload")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason is not null")


def _encode(
    df: DataFrame, fields: Mapping[str, Field], key: Column, *passthrough_cols: str
) -> DataFrame:
    body = struct(*(col(field.column).alias(name) for name, field in fields.items()))
    payload = to_json(body, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return df.select(
        "seq", key.alias("key"), payload.alias("payload"), *passthrough_cols
    )


def _decode(messages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    numeric_fields = [name for name, field in fields.items() if field.is_number]
    string_fields = [name for name, field in fields.items() if field.type == "string"]
    fields_by_expr = {
        f"texts[{index}]": field for index, field in enumerate(fields.values())
    }
    typed_cols = {
        field.column: _cast_field(raw_expr, field)
        for raw_expr, field in fields_by_expr.items()
    }
    parsed_df = json_fields.extract_raw_fields(
        messages, list(fields), numeric_fields, string_fields
    ).withColumns(typed_cols)
    return json_fields.evaluate_once(
        parsed_df,
        messages.columns,
        struct(*typed_cols, _rejection_reason(fields_by_expr).alias("reason")),
    )


def _cast_field(raw_expr: str, field: Field) -> Column:
    if field.is_number:
        return json_fields.to_amount(raw_expr, field.type)
    return json_fields.parse_date(raw_expr) if field.type == "date" else expr(raw_expr)


def _rejection_reason(fields_by_expr: Mapping[str, Field]) -> Column:
    numeric_null_checks = {
        raw_expr: isnull(field.column)
        for raw_expr, field in fields_by_expr.items()
        if field.is_number
    }
    conditions_by_reason = {
        "bad_json": [isnull("texts")],
        "missing_field": [
            expr(
                f"{raw_expr} is null"
                if field.is_number
                else f"coalesce({raw_expr}, '') = ''"
            )
            for raw_expr, field in fields_by_expr.items()
            if field.required
        ],
        "bad_number": [
            is_null & json_fields.is_invalid_number(raw_expr)
            for raw_expr, is_null in numeric_null_checks.items()
        ],
        "bad_date": [
            isnull(field.column)
            for field in fields_by_expr.values()
            if field.type == "date"
        ],
        "overflow": [
            is_null & expr(f"{raw_expr} is not null")
            for raw_expr, is_null in numeric_null_checks.items()
        ],
    }
    return coalesce(
        *(
            when(reduce(or_, conditions), reason)
            for reason, conditions in conditions_by_reason.items()
        )
    )
