select exchange_id, trade_date, count(*) as row_count, count(*) - count(distinct seq) as repeated_rows,
    count(distinct seq) filter (not usable) as incomplete_quotes,
    count(distinct ticker) filter (usable) as ticker_count,
    count(distinct seq) filter (usable) - ticker_count as requotes,
    count(distinct seq) filter (usable and price <= 0) as non_positive_prices
from (select *, ticker is not null and price is not null as usable from ticks)
group by exchange_id, trade_date
