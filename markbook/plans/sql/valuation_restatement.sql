-- uses: closes, required, valuations, valid_ticks
with corrections as (
    select ticker, trade_date, arg_max(price, seq) as price from valid_ticks
    where trade_date <= (select max(trade_date) from closes)
    group by all
),
new_closes as (from corrections union all from closes anti join corrections using (ticker, trade_date)),
new_values as (
    select investor_id, portfolio_id, trade_date as as_of, sum(quantity * price)::decimal(18, 2) as new_value,
        lag(new_value) over (partition by investor_id, portfolio_id order by trade_date) as base
    from holdings
    join new_closes using (ticker)
    semi join (
        select investor_id, trade_date from required join new_closes using (ticker)
        group by all having count(*) = max(required_count)
    ) using (investor_id, trade_date)
    group by investor_id, portfolio_id, trade_date
)
select investor_id, portfolio_id, as_of, total_value as old_value, new_value, daily_change as old_change,
    if(base > 0, new_value - base, 0)::decimal(18, 2) as new_change
from new_values left join valuations using (investor_id, portfolio_id, as_of)
where old_value is distinct from new_value or old_change is distinct from new_change
