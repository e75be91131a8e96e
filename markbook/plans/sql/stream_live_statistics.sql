-- uses: checked_valuations, nav_rows
select investor_id, portfolio_id, count(*) as nav_days,
    max(daily_change) as max_change, min(daily_change) as min_change,
    max(daily_change_pct) as max_change_pct, min(daily_change_pct) as min_change_pct,
    avg(nav_per_share) as mean_nav, stddev_samp(nav_per_share) as stddev_nav
from latest_nav
group by all
