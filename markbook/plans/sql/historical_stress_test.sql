-- uses: closes, returns
with moves as (
    select investor_id, portfolio_id, trade_date, (previous_price * 100)::hugeint as base,
        quantity * (newest * 100)::hugeint * ((price - previous_price) * 100)::hugeint as product
    from holdings
    join returns using (ticker)
    join (select ticker, arg_max(price, trade_date) as newest from closes where price > 0 group by all)
        using (ticker)
),
gains as (
    select investor_id, portfolio_id, trade_date,
        coalesce(sum(sign(product) * ((2 * abs(product) + base) // (2 * base))), 0) * 0.01 as gain
    from (select distinct investor_id, portfolio_id from holdings)
    cross join (select distinct trade_date from returns)
    left join moves using (investor_id, portfolio_id, trade_date)
    group by all
)
select investor_id, portfolio_id, first(trade_date order by gain, trade_date) as worst_date,
    min(gain)::decimal(38, 2) as worst_gain, count(*) filter (gain < 0) as losing_days
from gains
group by all
