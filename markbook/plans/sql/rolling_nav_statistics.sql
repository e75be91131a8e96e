select investor_id, portfolio_id, as_of,
    if(count(*) over recent = 20, avg(nav_per_share) over recent, null) as mean_20,
    if(count(*) over recent = 20, stddev_samp(nav_per_share) over recent, null) as stddev_20,
    max(nav_per_share) over weeks as high_52w, min(nav_per_share) over weeks as low_52w
from nav_history
window recent as (partition by investor_id, portfolio_id order by as_of rows 19 preceding),
    weeks as (partition by investor_id, portfolio_id order by as_of range interval 363 days preceding)
