select investor_id, portfolio_id, observations, tail_days, -changes[tail_days] as var_pct,
    (-sign(total) * 0.01 * (((abs(total) * 200)::hugeint + tail_days) // (2 * tail_days)))::decimal(10, 2)
        as shortfall_pct
from (
    select investor_id, portfolio_id, count(*) as observations, ceil(count(*) / 20)::bigint as tail_days,
        list_sort(list(daily_change_pct)) as changes, list_sum(changes[1:tail_days]) as total
    from nav_history
    where daily_change_pct is not null
    group by investor_id, portfolio_id
    having count(*) >= 20
)
