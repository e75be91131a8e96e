-- uses: closes, required, valuations
select investor_id, portfolio_id, ticker, date_trunc('month', as_of)::date as month_start,
    coalesce(sum(gain), 0)::decimal(18, 2) as contribution
from (
    select *, quantity * (price - lag(price) over by_date) as gain
    from valued join holdings using (investor_id, portfolio_id) join closes using (ticker)
    where trade_date = as_of
    window by_date as (partition by investor_id, portfolio_id, ticker order by as_of)
)
group by all
