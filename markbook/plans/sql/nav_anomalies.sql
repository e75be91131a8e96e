with days as (
    select *, median((daily_change_pct * 100)::bigint) over (partition by as_of) / 100 as peer
    from nav_history where daily_change_pct is not null
),
models as (
    select investor_id, portfolio_id,
        regr_slope(daily_change_pct, peer) as slope, regr_intercept(daily_change_pct, peer) as intercept
    from days group by all having count(*) >= 60 and count(distinct peer) > 1
)
select investor_id, portfolio_id, as_of, daily_change_pct, daily_change_pct - intercept - slope * peer as residual,
    residual / stddev_samp(residual) over (partition by investor_id, portfolio_id) as score
from days join models using (investor_id, portfolio_id)
qualify abs(residual) > 1 and abs(score) > 5
