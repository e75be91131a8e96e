select investor_id, portfolio_id, as_of, nav_per_share, base as previous_nav, daily_change_pct,
    (sign(nav_per_share - base) * 0.01
        * ((abs(nav_per_share - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint)
    )::decimal(18, 2) as implied_pct
from (
    select *, lag(nav_per_share) over (partition by investor_id, portfolio_id order by as_of) as base
    from nav_history
    qualify base > 0
)
where daily_change_pct is null or abs(daily_change_pct - implied_pct) > 0.25
