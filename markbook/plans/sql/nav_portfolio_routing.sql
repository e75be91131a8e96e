select investor_id, portfolio_id, investor_id || '_' || portfolio_id as portfolio_key, count(*) as row_count,
    min(as_of) as first_date, max(as_of) as last_date, sum(nav_per_share)::decimal(18, 2) as nav_total
from nav_history
group by all
