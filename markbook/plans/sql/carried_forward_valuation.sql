-- uses: calendar, closes
select investor_id, portfolio_id, as_of, sum(quantity * price)::decimal(18, 2) as total_value,
    count(*) filter (trade_date < as_of) as stale_positions, max(as_of - trade_date)::int as max_age_days
from (
    select holdings.*, trade_date as as_of from holdings, calendar
    where trade_date between (select min(trade_date) from closes) and (select max(trade_date) from closes)
) wanted
asof left join closes on closes.ticker = wanted.ticker and as_of >= trade_date
group by all
having bool_and(coalesce(as_of - trade_date <= 7, false))
