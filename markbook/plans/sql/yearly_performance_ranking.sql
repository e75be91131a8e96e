with years as (
    select investor_id, portfolio_id, year(as_of)::int as nav_year,
        arg_min(nav_per_share, as_of) as base, arg_max(nav_per_share, as_of) as closing
    from nav_history group by all having count(*) >= 2 and base > 0
)
select investor_id, portfolio_id, nav_year,
    (sign(closing - base) * 0.01
        * ((abs(closing - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint)
    )::decimal(18, 2) as return_pct,
    rank() over (partition by nav_year order by return_pct desc) as year_rank,
    count(*) over (partition by nav_year) as peer_count,
    (1 + 4 * (year_rank - 1) // peer_count)::int as quartile
from years
