-- uses: closes, returns
with pairs as (
    select a.ticker as ticker_a, b.ticker as ticker_b, count(*) as portfolio_count
    from holdings a join holdings b using (investor_id, portfolio_id)
    where a.ticker < b.ticker
    group by all
),
points as (
    select ticker_a, ticker_b, a.log_return as x, b.log_return as y
    from pairs
    join returns a on a.ticker = ticker_a
    join returns b on b.ticker = ticker_b and b.trade_date = a.trade_date
)
select ticker_a, ticker_b, portfolio_count, count(x) as common_days,
    if(count(x) >= 30 and min(x) < max(x) and min(y) < max(y), corr(x, y), null) as correlation
from pairs left join points using (ticker_a, ticker_b)
group by all
