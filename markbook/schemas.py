"""Keys and explicit schemas for the data model. Reads never rely on schema inference."""

# A portfolio id can have several owners, so portfolios are identified by a composite key.
PORTFOLIO_KEY = ["investor_id", "portfolio_id"]
PORTFOLIO_DAY_KEY = [*PORTFOLIO_KEY, "as_of"]
TICKER_DAY_KEY = ["ticker", "trade_date"]
INVESTOR_DAY_KEY = ["investor_id", "trade_date"]

NAV_MEASURES = ["nav_per_share", "daily_change", "daily_change_pct"]

# `seq` is the arrival order within one table or feed. It may have gaps.
MESSAGES_SCHEMA = "seq bigint, payload string, sent_at timestamp"
QUOTES_SCHEMA = "seq bigint, ticker string, trade_date date, price decimal(12,2)"
TICKS_SCHEMA = "seq bigint, ticker string, price decimal(12,2), trade_date date, exchange_id string"
VALUATIONS_SCHEMA = (
    "seq bigint, investor_id string, portfolio_id string, as_of date, "
    "total_value decimal(18,2), daily_change decimal(18,2), daily_change_pct decimal(18,2)"
)
REJECTED_MESSAGES_SCHEMA = "seq bigint, reason string, payload string"

# `daily_change` applies to the whole portfolio and is not per share.
NAV_HISTORY_SCHEMA = (
    "investor_id string, portfolio_id string, as_of date, "
    "nav_per_share decimal(10,2), daily_change decimal(10,2), daily_change_pct decimal(10,2)"
)

HOLDINGS_SCHEMA = (
    "investor_id string, portfolio_id string, ticker string, quantity bigint"
)
PORTFOLIO_SHARES_SCHEMA = "investor_id string, portfolio_id string, share_count bigint"
INSTRUMENTS_SCHEMA = "ticker string, exchange_id string, base_price decimal(12,2)"

INVESTORS_SCHEMA = "investor_id string, investor_name string, city string"
PORTFOLIOS_SCHEMA = "portfolio_id string, portfolio_name string, cumulative boolean"
INVESTOR_PORTFOLIOS_SCHEMA = "investor_id string, portfolio_id string"
REGISTRY_UPDATES_SCHEMA = (
    "seq bigint, entity string, investor_id string, portfolio_id string, "
    "entity_name string, city string, cumulative boolean"
)
REPORT_REQUESTS_SCHEMA = "request_id bigint, investor_id string, portfolio_id string, period_start date, period_end date"

# Outbound message feeds from independent exchanges, each with its own `seq` numbering.
EXCHANGE_FEEDS = ["feed_exa", "feed_exb", "feed_exc", "feed_rest"]

INPUT_TABLE_SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "tick_messages": MESSAGES_SCHEMA,
    **dict.fromkeys(EXCHANGE_FEEDS, MESSAGES_SCHEMA),
    "valuation_messages": MESSAGES_SCHEMA,
    "nav_history": NAV_HISTORY_SCHEMA,
    "holdings": HOLDINGS_SCHEMA,
    "portfolio_shares": PORTFOLIO_SHARES_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "investors": INVESTORS_SCHEMA,
    "portfolios": PORTFOLIOS_SCHEMA,
    "investor_portfolios": INVESTOR_PORTFOLIOS_SCHEMA,
    "registry_updates": REGISTRY_UPDATES_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}

# Upsert keys for the input tables that this library's jobs can maintain.
UPSERT_KEYS = {
    "nav_history": PORTFOLIO_DAY_KEY,
    "investors": ["investor_id"],
    "portfolios": ["portfolio_id"],
    "investor_portfolios": PORTFOLIO_KEY,
}
