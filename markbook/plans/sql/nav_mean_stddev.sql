select investor_id, portfolio_id,
    count(nav_per_share) as nav_days, avg(nav_per_share) as mean_nav, stddev_samp(nav_per_share) as stddev_nav
from nav_history
group by all
