"""Tests for repeated completions under skew, where two widely held tickers account for most quotes."""

import random

import pytest

from markbook.operators.completeness import get_subscriptions
from markbook.schemas import HOLDINGS_SCHEMA, QUOTES_SCHEMA
from markbook.sources.scratch import checkpoint
from markbook.streaming import buffers, refills
from tests.support import make_df, collect_sorted

DAY = "2024-10-01"
REQUIRED_TICKERS = {
    "a": "H",
    "b": "HX",
    "c": "HXY",
    "d": "XY",
    "e": "GHXYZ",
    "f": "GHX",
    "g": "GH",
}


@pytest.fixture(scope="module")
def flood():
    """Build skewed input: variable-length (possibly empty) runs of hot tickers G and H between other quotes."""
    rng = random.Random(9)
    runs = (
        "".join(rng.choices("GHH", k=rng.choice([0, 0, 0, 1, 2, 3, 600])))
        for _ in range(80)
    )
    tickers = "".join(run + rng.choice("XYZ") for run in runs) + "HH"
    quotes_df = make_df(
        QUOTES_SCHEMA,
        [(seq, ticker, DAY, 1) for seq, ticker in enumerate(tickers, -500)],
    )
    holdings_df = make_df(
        HOLDINGS_SCHEMA,
        [
            (investor, "P", ticker, 1)
            for investor, required in REQUIRED_TICKERS.items()
            for ticker in required
        ],
    )
    prior_quotes_df = make_df(QUOTES_SCHEMA, [])
    prior_completions_df = make_df(buffers.COMPLETIONS_SCHEMA, [])
    subscriptions_df = checkpoint(get_subscriptions(holdings_df))
    first_completions_df = buffers.first_completions(
        buffers.summarise_quotes(quotes_df, prior_quotes_df),
        prior_quotes_df,
        prior_completions_df,
        subscriptions_df,
    )
    return checkpoint(first_completions_df), quotes_df, subscriptions_df


@pytest.mark.parametrize("max_folded", [0, 150, refills.MAX_FOLDED])
def test_completions_match_reference_buffer(flood, monkeypatch, max_folded):
    monkeypatch.setattr(refills, "MAX_FOLDED", max_folded)
    first_completions_df, quotes_df, _ = flood
    expected = []
    arrivals = collect_sorted(quotes_df, "seq", "ticker")
    for investor, required in REQUIRED_TICKERS.items():
        missing = set(required)
        for seq, ticker in arrivals:
            missing.discard(ticker)
            if not missing:
                expected.append((investor, DAY, seq))
                missing = set(required)
    assert (
        collect_sorted(
            refills.find_subsequent_completions(*flood).union(
                first_completions_df.select(*buffers.COMPLETION_KEY)
            )
        )
        == expected
    )


def test_hot_ticker_fan_out_is_bounded_for_investors_awaiting_other_tickers(flood):
    counts = dict(
        collect_sorted(
            refills.get_relevant_arrivals(*flood).groupBy("investor_id").count()
        )
    )
    hot_quote_count = flood[1].filter("ticker = 'H'").count()
    assert counts.pop("a") == hot_quote_count - 1
    assert counts.pop("g") > 1000
    assert max(counts.values()) <= 3 * 80
