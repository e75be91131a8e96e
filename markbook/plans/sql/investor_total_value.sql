-- uses: closes, required, valuations
select investor_id, as_of, portfolio_count, total::decimal(18, 2) as total_value,
    if(base > 0, total - base, 0)::decimal(18, 2) as daily_change,
    if(base > 0, sign(total - base) * 0.01
        * ((abs(total - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint),
        0)::decimal(18, 2) as daily_change_pct
from (
    select investor_id, as_of, count(*) as portfolio_count, sum(total_value) as total,
        lag(total) over (partition by investor_id order by as_of) as base
    from valued
    group by investor_id, as_of
)
