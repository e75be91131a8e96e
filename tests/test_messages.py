"""Tests for message decoding and encoding. All payloads are synthetic, and most are deliberately malformed."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from markbook.operators import messages
from markbook.schemas import TICKS_SCHEMA
from markbook.sources.feeds import KafkaFeed, from_kafka_records, to_kafka_records
from tests.support import make_df, collect_sorted

SEQ_PAYLOAD_SCHEMA = "seq bigint, payload string"


def make_tick_payload(ticker='"X"', price="1.5", day='"2020-01-05"', more=""):
    return f'{{"TICK": {ticker}, "PRICE": {price}, "DATE": {day}{more}}}'


def make_valuation_payload(value="100", change="1", investor='"I"', day='"2020-1-5"'):
    return f'{{"investor_id": {investor}, "portfolio_id": "P", "date": {day}, "value": {value}, "change": {change}}}'


def test_invalid_ticks_get_first_matching_rejection_reason():
    cases = {
        "bad_json": [
            None,
            "",
            " ",
            "null",
            "5",
            f"[{make_tick_payload()}]",
            make_tick_payload()[:-1],
            make_tick_payload().replace('"', "'"),
        ]
        + [
            make_tick_payload(price="NaN"),
            make_tick_payload(price="01"),
            make_tick_payload(more=","),
        ]
        + [
            make_tick_payload() + suffix
            for suffix in (
                " x",
                make_tick_payload(),
                ",",
                "}",
                "]}",
                ',{"_end":1}',
                ',{"_end":1}]}',
            )
        ],
        "missing_field": [
            "{}",
            make_tick_payload('""'),
            make_tick_payload("5"),
            make_tick_payload(price="null"),
            make_tick_payload(day='""'),
            make_tick_payload().lower(),
        ]
        + [f'{{"inner": {make_tick_payload()}}}', make_tick_payload("null", '"n/a"')],
        "bad_number": [
            make_tick_payload(price=text)
            for text in ('"NaN"', '"1,5"', '" 1.5"', '""', "true", "[1]", '"1.5\\n"')
        ]
        + [make_tick_payload(price='"tbd"', day='"soon"')],
        "bad_date": [
            make_tick_payload(day=f'"{text}"')
            for text in ("2020-02-30", "2020-01-05 10:00", "5/1/2020", "0000-1-1")
        ]
        + [
            make_tick_payload(day="20200105"),
            make_tick_payload(day='"2020-001-05"'),
            make_tick_payload(price="1e12", day='"2020"'),
        ],
        "overflow": [
            make_tick_payload(price=text)
            for text in ("1e10", "9999999999.995", '"1e999999999"', "9" * 60)
        ],
        None: [
            make_tick_payload(),
            f" {make_tick_payload()}\n",
            make_tick_payload(more=', "PRICE": 2, "x": {"TICK": 5, "k": 1, "k": 2}'),
        ],
    }
    expected = [
        (payload, reason) for reason, payloads in cases.items() for payload in payloads
    ]
    decoded_df = messages.decode_ticks(
        make_df(SEQ_PAYLOAD_SCHEMA, enumerate(payload for payload, _ in expected))
    )
    assert [
        row[1:] for row in collect_sorted(decoded_df, "seq", "payload", "reason")
    ] == expected


def test_prices_keep_full_precision_until_rounded_half_up():
    prices = {
        "1.505": "1.51",
        '"1.5"': "1.50",
        "-2.675": "-2.68",
        "1.00499999999999999999": "1.00",
        "1e2": "100.00",
    }
    prices |= {'"1e-999999999"': "0.00", "9999999999.994": "9999999999.99", "0": "0.00"}
    decoded_df = messages.decode_ticks(
        make_df(
            SEQ_PAYLOAD_SCHEMA,
            enumerate(make_tick_payload(price=text) for text in prices),
        )
    )
    assert [price for _, price in collect_sorted(decoded_df, "seq", "price")] == list(
        prices.values()
    )


def parse_tick_in_python(payload: str):
    """Return `(ticker, price, date, exchange)` parsed with the standard library, or None if the payload is invalid."""
    try:
        body = json.loads(payload, parse_float=Decimal)
        price, day, exchange = str(body["PRICE"]), body["DATE"], body.get("EXCHANGE")
        assert isinstance(body["TICK"], str) and body["TICK"] and " " not in day
        assert re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", price)
        price = Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        assert abs(price) < 10**10
        day = datetime.strptime(day, "%Y-%m-%d").date()
        return (
            body["TICK"],
            str(price),
            str(day),
            exchange if isinstance(exchange, str) else None,
        )
    except (ValueError, KeyError, TypeError, ArithmeticError, AssertionError):
        return None


def test_decoding_fuzzed_ticks_matches_stdlib_parser():
    rng, payloads = random.Random(1), []
    for _ in range(20_000):
        payload = make_tick_payload(
            price=rng.choice(["12.345", '"-0.5"']),
            more=', "EXCHANGE": "E", "x": [1, {"y": null}]',
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *'{}[]",:\\ -+.e019n\n'])
                + payload[pos + rng.randint(0, 2) :]
            )
        payloads.append(payload)
    expected = [
        (seq, *parsed)
        for seq, payload in enumerate(payloads)
        if (parsed := parse_tick_in_python(payload))
    ]
    decoded_df = messages.filter_accepted(
        messages.decode_ticks(make_df(SEQ_PAYLOAD_SCHEMA, enumerate(payloads)))
    )
    assert 1_000 < len(expected) < 19_000
    assert collect_sorted(decoded_df) == expected


def test_tick_encoding_round_trips():
    quotes_df = make_df(
        TICKS_SCHEMA,
        [
            (1, ' q"\\\nØ', "-9999999999.99", "0001-01-01", None),
            (2, "X", 0, "2024-02-29", ""),
        ],
    )
    encoded_df = messages.encode_ticks(quotes_df)
    assert collect_sorted(
        messages.filter_accepted(messages.decode_ticks(encoded_df)), *quotes_df.columns
    ) == collect_sorted(quotes_df)
    assert collect_sorted(
        messages.decode_trusted(encoded_df, messages.TICK_FIELDS), *quotes_df.columns
    ) == collect_sorted(quotes_df)


def test_kafka_seq_uses_header_and_falls_back_to_offset(spark):
    produced_df = to_kafka_records(
        make_df("seq bigint, key string, payload string", [(2**40, "K", "Ø")])
    )
    source_exprs = [
        "cast(value as binary) as value",
        "7L as offset",
        "current_timestamp() as timestamp",
    ]
    consumed_df = produced_df.selectExpr(
        *source_exprs, "explode(array(headers, null)) as headers"
    )
    assert collect_sorted(from_kafka_records(consumed_df), "seq", "payload") == [
        (7, "Ø"),
        (2**40, "Ø"),
    ]
    assert collect_sorted(from_kafka_records(consumed_df, by_offset=True), "seq") == [
        (7,),
        (7,),
    ]
    assert (
        KafkaFeed(spark, "broker.invalid:9092", "ticks").read_options["startingOffsets"]
        == "earliest"
    )
