select investor_id, portfolio_id, date_trunc('month', as_of)::date as month_start,
    row_number() over (partition by investor_id, portfolio_id order by month_start desc)::int as month_position,
    count(*) as nav_days, avg(nav_per_share) as mean_nav
from nav_history
group by investor_id, portfolio_id, month_start
