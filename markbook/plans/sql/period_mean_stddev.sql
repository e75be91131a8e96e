-- uses: requests
select r.*,
    count(nav_per_share) as nav_days, avg(nav_per_share) as mean_nav, stddev_samp(nav_per_share) as stddev_nav
from requests r
left join nav_history n
    on n.investor_id = r.investor_id and n.portfolio_id = r.portfolio_id
    and as_of between period_start and period_end
group by all
