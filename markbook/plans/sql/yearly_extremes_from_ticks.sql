-- uses: calendar, trading_closes, required, valuations
select investor_id, portfolio_id, year(as_of)::int as nav_year, count(*) as valued_days,
    max(daily_change) as max_change, min(daily_change) as min_change,
    max(daily_change_pct) as max_change_pct, min(daily_change_pct) as min_change_pct
from valuations
group by all
