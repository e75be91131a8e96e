select investor_id, portfolio_id,
    max(daily_change) as max_change, min(daily_change) as min_change,
    max(daily_change_pct) as max_change_pct, min(daily_change_pct) as min_change_pct
from nav_history
group by all
