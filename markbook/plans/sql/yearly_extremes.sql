select investor_id, portfolio_id, year(as_of)::int as nav_year,
    row_number() over (partition by investor_id, portfolio_id order by nav_year)::int as year_position,
    max(daily_change) as max_change, min(daily_change) as min_change,
    max(daily_change_pct) as max_change_pct, min(daily_change_pct) as min_change_pct
from nav_history
group by investor_id, portfolio_id, nav_year
